"""Keyed tables that treat a duplicate key as an update, whereas the clean tables reject it."""

from pyspark.sql import DataFrame

from sluicebox.operators.prepare import prepare
from sluicebox.operators.upsert import merge_history, upsert_latest
from sluicebox.operators.validate import filter_valid
from sluicebox.plans.feeds import CUSTOMERS, ORDERS
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import SILVER, Warehouse
from sluicebox.streaming.trigger import update_table_from_stream


def upsert_customers(table: Table, changes_df: DataFrame, batch_no: int | None) -> None:
    """Upsert customers, keeping each one's row with the latest signup date regardless of arrival order."""
    upsert_latest(table, changes_df, [CUSTOMERS.key], ["signup_date"], batch_no)


def update_latest_customers(warehouse: Warehouse, raw_customers: DataFrame) -> Table:
    """Upsert every new valid customer row."""
    changes_df = filter_valid(prepare(raw_customers, CUSTOMERS), CUSTOMERS).select(
        *CUSTOMERS.raw_columns
    )
    return update_table_from_stream(
        warehouse, SILVER, "customers_latest", changes_df, upsert_customers
    )


def update_latest_orders(warehouse: Warehouse, raw_orders: DataFrame) -> Table:
    """Upsert every new order row with a non-null id. The latest row by ``landed_at`` overwrites all columns."""

    def upsert_batch(table: Table, batch_df: DataFrame, batch_no: int | None) -> None:
        upsert_latest(table, batch_df, [ORDERS.key], ["landed_at"], batch_no)

    changes_df = (
        prepare(raw_orders, ORDERS)
        .dropna(subset=ORDERS.key)
        .select(*ORDERS.columns, "landed_at")
    )
    return update_table_from_stream(
        warehouse, SILVER, "orders_latest", changes_df, upsert_batch
    )


def update_customer_history(warehouse: Warehouse, raw_customers: DataFrame) -> Table:
    """Merge new valid customer rows into a history table sequenced by ``landed_at``. Read it with ``read_history``.

    If a customer has several rows with the same ``landed_at``, the one with the latest signup date is used.
    """

    def merge_batch(table: Table, batch_df: DataFrame, batch_no: int | None) -> None:
        merge_history(table, batch_df, CUSTOMERS.key, "landed_at", batch_no)

    valid_df = filter_valid(prepare(raw_customers, CUSTOMERS), CUSTOMERS)
    changes_df = valid_df.select(
        CUSTOMERS.key, "signup_date", "customer_name", "email", "region", "landed_at"
    )
    return update_table_from_stream(
        warehouse, SILVER, "customer_history", changes_df, merge_batch
    )
