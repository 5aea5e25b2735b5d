"""Erase customer PII (names and email addresses) from every layer, keeping the rows so that KPIs are unaffected.

Landing files are not modified, so a full refresh restores the PII unless those files are purged too.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from sluicebox.functions.parsing import read_id
from sluicebox.operators.dedup import distinct_keys
from sluicebox.operators.joins import flag_matching_ids, union_all
from sluicebox.plans.feeds import CUSTOMERS, ORDERS
from sluicebox.plans.silver import CURRENT_CUSTOMERS, SilverFeed
from sluicebox.session import run_in_parallel, materialize
from sluicebox.sources.warehouse import BRONZE, GOLD, SILVER, STATE, Warehouse

# Tables that contain PII: the published datasets, followed by the intermediate and optional tables.
_DATASETS = (
    (BRONZE, CUSTOMERS.raw_table),
    (SILVER, CUSTOMERS.clean_table),
    (SILVER, CUSTOMERS.rejected_table),
    (SILVER, CURRENT_CUSTOMERS),
    (GOLD, "dim_customer"),
    (GOLD, "masked_customers"),
)
_OTHER_TABLES = (
    (STATE, CUSTOMERS.verdict_table),
    (SILVER, "customers_latest"),
    (SILVER, "customer_history"),
)
# Rescued data holds the raw line, which also contains the name and email address.
_PII_COLUMNS = ("customer_name", "email", "_rescued_data")


def inactive_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return the ingested customer ids with no customer or order row, valid or not, landed on or after ``cutoff``."""
    customers_df, orders_df = (
        warehouse.table(BRONZE, feed.raw_table).read().select(_typed_id(), "landed_at")
        for feed in (CUSTOMERS, ORDERS)
    )
    recent_df = customers_df.union(orders_df).filter(
        col("landed_at") >= lit(cutoff).cast("timestamp_ntz")
    )
    all_ids_df, active_ids_df = (
        distinct_keys(df.dropna(), CUSTOMERS.key) for df in (customers_df, recent_df)
    )
    return all_ids_df.join(active_ids_df, CUSTOMERS.key, "left_anti")


def erase_inactive(warehouse: Warehouse, cutoff: date) -> None:
    """Set the PII of ``inactive_customers`` to null in all versions of all tables that contain it.

    No rows are dropped or revalidated, rows with an unparseable id are left unchanged, and later updates resume
    where the last one ended. The operation is idempotent, and rerunning it completes an interrupted run.

    Original files from earlier runs, failed writes and earlier generations are not deleted. The PII is physically
    removed only once the directories listed by ``Warehouse.superseded`` have been purged.
    """
    tables = [warehouse.table(*table) for table in _DATASETS + _OTHER_TABLES]
    with warehouse.update():
        for table in tables:
            table.finish_rewrite()
        # Validate pending rows first, as they would be rejected once their name is null.
        SilverFeed(warehouse, CUSTOMERS).judge_new_rows(
            warehouse.table(BRONZE, CUSTOMERS.raw_table).stream()
        )
        erase_fn = partial(
            _erase_pii,
            materialize(inactive_customers(warehouse, cutoff), "inactive-customers"),
        )
        run_in_parallel(warehouse.spark, lambda table: table.rewrite(erase_fn), tables)


def personal_data(warehouse: Warehouse) -> DataFrame:
    """Count rows, non-null names and non-null email addresses per published ``dataset`` and customer id."""

    def read_pii(layer: str, name: str) -> DataFrame:
        return warehouse.read(layer, name).select(
            lit(name).alias("dataset"), _typed_id(), "customer_name", "email"
        )

    pii_df = union_all(read_pii(*dataset) for dataset in _DATASETS)
    return pii_df.groupBy("dataset", CUSTOMERS.key).agg(
        count("*").alias("row_count"),
        count("customer_name").alias("name_rows"),
        count("email").alias("email_rows"),
    )


def _typed_id() -> Column:
    """Parse the customer id as a number, from either raw or typed rows."""
    return read_id(col(CUSTOMERS.key).cast("string")).alias(CUSTOMERS.key)


def _erase_pii(ids: DataFrame, rows: DataFrame) -> DataFrame | None:
    """Return ``rows`` with the PII columns set to null for ``ids``, or None if there is nothing to erase."""
    pii_cols = [name for name in _PII_COLUMNS if name in rows.columns]
    target_ids_df = ids.select(col(CUSTOMERS.key).alias("_typed_id"))
    flagged_df = flag_matching_ids(
        rows.withColumn("_typed_id", _typed_id()), target_ids_df, "_typed_id", "_erase"
    )
    if flagged_df.filter(col("_erase") & coalesce(*pii_cols).isNotNull()).isEmpty():
        return None
    redacted_cols = {name: when(~col("_erase"), col(name)) for name in pii_cols}
    return flagged_df.withColumns(redacted_cols).drop("_typed_id", "_erase")
