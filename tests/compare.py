"""Helpers for collecting results and comparing them with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sluicebox.jobs.expected import expected_sql


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def expected_result(data_dir: str | Path, query_name: str) -> pa.Table:
    """Return the result of the named reference query."""
    return run_sql(data_dir, expected_sql(query_name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last, since rounding differences in sums could change the row order.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    found_columns, expected_columns = (
        [(field.name, field.type.id) for field in table.schema]
        for table in (found, expected)
    )
    assert found_columns == expected_columns, f"{found_columns} != {expected_columns}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert found_row == expected_row or all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def rows_of(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted ascending with nulls first."""
    return [value for (value,) in rows_of(df, column)]
