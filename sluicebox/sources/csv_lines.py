"""Parse CSV lines into columns using each file's own header.

Spark's CSV reader maps fields by position to one fixed schema, so a file with reordered or added columns
would silently load incorrectly. This module works on files read as lines, which lets Spark split a large file
across tasks, and joins each line to its file's header. Multiline records are not supported.

``lines_df`` arguments have the columns ``file_path``, ``line_no`` (any value that increases within the file)
and ``line_text``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from sluicebox.functions.text import column_named
from sluicebox.operators.joins import lookup_join

RESCUED_DATA_COLUMN = "_rescued_data"
LINEAGE_COLUMNS = ("file_name", "file_path", "file_timestamp", "landed_at")

# Metadata columns added during ingestion. They are not propagated to the silver tables.
INGEST_COLUMNS = (RESCUED_DATA_COLUMN, *LINEAGE_COLUMNS)

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_SOURCE_COLUMN_PREFIX = "sent:"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted field values. Commas inside double quotes are not delimiters."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def is_non_blank() -> Column:
    """Return whether the line contains anything other than spaces."""
    return trim("line_text") != ""


def first_non_blank_line() -> Column:
    """Return an aggregate expression for the first non-blank line's ``line_no`` and ``line_text`` (null if none)."""
    return F.min(when(is_non_blank(), struct("line_no", "line_text")))


def file_headers(lines_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per file with its trimmed, lowercase ``header`` names and its ``header_line_no``.

    Both are null for a blank file. ``file_columns`` are additional columns that are constant within a file.
    """
    files_df = lines_df.groupBy("file_path", *file_columns).agg(
        first_non_blank_line().alias("first")
    )
    names = transform(
        split_fields(col("first.line_text")),
        lambda name: lower(trim(unquote(trim(name)))),
    )
    return files_df.withColumns(
        {"header": names, "header_line_no": col("first.line_no")}
    ).drop("first")


def evolve_schema(
    existing_names: Sequence[str], headers: Iterable[Sequence[str]]
) -> list[str]:
    """Return ``existing_names`` followed by the sorted new names in ``headers``. Columns are never dropped."""
    return [
        *existing_names,
        *sorted(
            {name for header in headers for name in header}.difference(existing_names)
        ),
    ]


def data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after each header, with their parsed ``fields`` and the ``header_fields`` count."""
    files_df = headers_df.withColumn("header_fields", size("header")).drop("header")
    data_df = lookup_join(lines_df, files_df, "file_path").filter(
        is_non_blank() & (col("line_no") > col("header_line_no"))
    )
    return data_df.withColumn("fields", split_fields(col("line_text")))


def has_field_count_mismatch() -> Column:
    """Return whether a row of ``data_lines`` has more or fewer fields than its header."""
    return size("fields") != col("header_fields")


def parse_by_header(
    lines_df: DataFrame,
    headers_df: DataFrame,
    names: Sequence[str],
    *extra_columns: Column | str,
) -> DataFrame:
    """Parse each data line into a string column for each of ``names``, ``RESCUED_DATA_COLUMN`` and ``extra_columns``.

    Empty fields and columns missing from the file are null. If a line's field count differs from its header's,
    fields are mapped from left to right and the raw line is preserved in ``RESCUED_DATA_COLUMN``.
    """

    def get_field_value(index: int) -> Column:
        field = get("fields", get("places", index))
        return when(field != "", field)

    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in names)
    )
    return data_lines(lines_df, headers_df.withColumn("places", positions)).select(
        *(
            get_field_value(index).alias(stored_name(name))
            for index, name in enumerate(names)
        ),
        when(has_field_count_mismatch(), col("line_text")).alias(RESCUED_DATA_COLUMN),
        *extra_columns,
    )


def stored_name(header_name: str) -> str:
    """Return the stored column name for a header name, prefixed if it could collide with an internal column."""
    needs_prefix = (
        not header_name
        or header_name.startswith(("_", _SOURCE_COLUMN_PREFIX))
        or header_name in INGEST_COLUMNS
    )
    return _SOURCE_COLUMN_PREFIX + header_name if needs_prefix else header_name


def header_names(df: DataFrame) -> list[str]:
    """Return the source header names of a raw table's columns; the inverse of ``stored_name``."""
    return [
        name.removeprefix(_SOURCE_COLUMN_PREFIX)
        for name in df.columns
        if name not in INGEST_COLUMNS
    ]


def added_values(df: DataFrame, declared_columns: Sequence[str]) -> Column:
    """Format non-null undeclared columns as ``name=value;...``, sorted by name, or null if there are none."""
    extra_columns = sorted(set(header_names(df)) - set(declared_columns))
    formatted = concat_ws(
        ";",
        *(
            concat(lit(f"{name}="), column_named(stored_name(name)))
            for name in extra_columns
        ),
    )
    return when(formatted != "", formatted)
