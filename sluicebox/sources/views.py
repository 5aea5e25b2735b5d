"""Register stored tables as views in the Spark catalog, visible to every session that shares it.

Each view selects from the table's current directories. Replacing it switches all readers atomically, no session
keeps a stale file listing, and the catalog never owns or deletes any data.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sluicebox.functions.text import MASK_EMAIL_SQL, quote_identifier
from sluicebox.sources.tables import Table

_CUSTOMERS_FOR_READER = f"""
SELECT customer_id, customer_name, region, signup_date,
    if({{reader}} IN (SELECT email FROM {{database}}.access), email, {MASK_EMAIL_SQL}) AS email
FROM {{database}}.dim_customer
"""


def publish_table(table: Table, view_name: str, as_of: int | None = None) -> None:
    """Create or replace a view over the table's current snapshot, or its snapshot after update ``as_of``."""
    folders = table.folders(as_of)
    latest_schema = table.schema_of(folders[-1])
    escaped_root = re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", table.path)

    def build_select(schema: StructType, group: Sequence[str]) -> str:
        exprs = (
            ("" if column in schema.names else "NULL AS ") + quote_identifier(column)
            for column in latest_schema.names
        )
        return f"SELECT {', '.join(exprs)} FROM parquet.{quote_identifier(escaped_root + '/{' + ','.join(group) + '}')}"

    selects = (
        build_select(schema, group)
        for schema, group in _group_folders_by_schema(table, folders)
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(selects)}"
    )


def publish_customers_by_reader(spark: SparkSession, database: str) -> None:
    """Expose ``dim_customer`` with emails masked unless the reader is in ``access`` at query time.

    The ``customers`` view checks the session user. The ``customers_for(reader)`` table function is for
    applications that handle their own authentication; Spark resolves it only in the current database.
    """
    view_sql, function_sql = (
        _CUSTOMERS_FOR_READER.format(reader=expr, database=database)
        for expr in ("user()", "reader")
    )
    spark.sql(f"CREATE OR REPLACE VIEW {database}.customers AS {view_sql}")
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS {database}.customers_for(reader STRING) RETURNS TABLE RETURN {function_sql}"
    )


def _group_folders_by_schema(
    table: Table, folders: Sequence[str]
) -> Iterator[tuple[StructType, Sequence[str]]]:
    """Group consecutive directories by schema. Schemas only grow, so binary search avoids reading every one."""
    start = 0
    while start < len(folders):
        schema = table.schema_of(folders[start])
        end = bisect_right(
            folders, len(schema), start, key=lambda folder: len(table.schema_of(folder))
        )
        yield schema, folders[start:end]
        start = end
