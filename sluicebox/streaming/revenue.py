"""Revenue aggregates updated incrementally from newly accepted payments, avoiding a full recompute.

Clean rows are never updated or deleted, so a payment's contribution to a total is final.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sluicebox.functions.measures import month_key, stable_sum
from sluicebox.operators.aggregates import sum_by
from sluicebox.operators.pruning import prune_to_batch_keys
from sluicebox.operators.upsert import merge_ranges
from sluicebox.plans import kpis
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.sources.tables import Table, stored_in_update
from sluicebox.sources.warehouse import GOLD, SILVER, STATE, Warehouse
from sluicebox.streaming.trigger import update_table_from_stream


def update_revenue_kpis(warehouse: Warehouse) -> Table:
    """Publish the five revenue KPIs as one table, joining only the payments that are new in the clean table.

    The metrics match the gold tables, so those need not be rebuilt every time a feed lands. In the
    running totals, only the key ranges of customers with new payments are rewritten.
    """

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return sum_by(
            existing_df.unionByName(new_df), *kpis.REVENUE_GRAINS, revenue="revenue"
        )

    def aggregate_batch(
        table: Table, payments: DataFrame, batch_no: int | None
    ) -> None:
        revenue_df = kpis.revenue_rollup(
            _read_candidate_orders(payments, warehouse), payments
        )
        merge_ranges(table, revenue_df, CUSTOMERS.key, merge_totals, batch_no)

    clean_payments = (
        warehouse.table(SILVER, PAYMENTS.clean_table)
        .stream()
        .select("order_id", "amount", "payment_status")
    )
    rollup_df = update_table_from_stream(
        warehouse, STATE, "running_revenue", clean_payments, aggregate_batch
    ).read()
    kpi_table = warehouse.table(GOLD, "revenue_kpis")
    kpi_table.replace(
        kpis.unpivot_kpis(
            kpis.revenue_kpis(
                rollup_df, warehouse.table(SILVER, PRODUCTS.clean_table).read()
            )
        )
    )
    return kpi_table


def update_monthly_revenue(warehouse: Warehouse) -> Table:
    """Add new clean payments to the totals for their order month. Every month stays open to late payments.

    Each month also records the first and last update that accepted a payment for it.
    """

    def aggregate_batch(
        table: Table, payments: DataFrame, batch_no: int | None
    ) -> None:
        paid_orders = _aggregate_totals(payments, "order_id", "amount").join(
            _read_candidate_orders(payments, warehouse), "order_id"
        )
        metrics_df = paid_orders.select(
            month_key("order_date").alias("month"),
            "payment_count",
            (col("amount") * col("quantity")).alias("total_revenue"),
            "first_update",
            "last_update",
        )
        if table.exists():
            metrics_df = metrics_df.unionByName(table.read())
        table.replace(_aggregate_totals(metrics_df, "month", "total_revenue"), batch_no)

    clean_payments = warehouse.table(SILVER, PAYMENTS.clean_table).stream()
    payments = clean_payments.select(
        "order_id",
        "amount",
        lit(1).alias("payment_count"),
        stored_in_update().alias("first_update"),
        stored_in_update().alias("last_update"),
    )
    return update_table_from_stream(
        warehouse, GOLD, "monthly_revenue", payments, aggregate_batch
    )


def _read_candidate_orders(payments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read clean orders, pruned to those that may match ``payments``."""
    orders = warehouse.table(SILVER, ORDERS.clean_table).read().select(*ORDERS.columns)
    return prune_to_batch_keys(orders, payments, ORDERS.key)


def _aggregate_totals(metrics_df: DataFrame, key: str, amount_col: str) -> DataFrame:
    return metrics_df.groupBy(key).agg(
        F.sum("payment_count").alias("payment_count"),
        stable_sum(amount_col).alias(amount_col),
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
    )
