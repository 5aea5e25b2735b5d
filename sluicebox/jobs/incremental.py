"""Upsert and streaming jobs. Each processes three incremental updates, with a separate streaming run per update."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluicebox.functions.measures import round_money
from sluicebox.jobs.common import UPDATE_CUTOFFS, build_incrementally, open_warehouse
from sluicebox.operators.joins import union_all
from sluicebox.operators.prepare import Feed
from sluicebox.operators.upsert import read_history
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS
from sluicebox.sources.archive import Archive
from sluicebox.sources.tables import Table, stored_in_update
from sluicebox.streaming import changes, payments
from sluicebox.streaming.revenue import update_monthly_revenue, update_revenue_kpis


def _run_updates(
    spark: SparkSession, data_dir: str, update_fn: Callable[..., Table], *feeds: Feed
) -> Table:
    """Call ``update_fn`` with a warehouse and the streams of ``feeds`` after each batch lands."""
    replay = Archive(spark, data_dir).replay_rows(feeds, UPDATE_CUTOFFS)
    warehouse = open_warehouse(spark)
    for _ in replay:
        with warehouse.update():
            table = update_fn(
                warehouse, *(replay.landing.stream(spark, feed) for feed in feeds)
            )
    return table


def _with_update_no(table: Table) -> DataFrame:
    return table.read().withColumn("update_no", stored_in_update())


def upsert_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid customer rows, keeping the one with the latest signup date regardless of arrival order."""
    return _run_updates(
        spark, data_dir, changes.update_latest_customers, CUSTOMERS
    ).read()


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders by latest arrival, so that a status correction updates the order instead of rejecting it."""
    return _run_updates(spark, data_dir, changes.update_latest_orders, ORDERS).read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history: each version of a customer with its validity period."""
    history = read_history(
        _run_updates(spark, data_dir, changes.update_customer_history, CUSTOMERS)
    )
    return history.select(*CUSTOMERS.raw_columns, "valid_from", "valid_to")


def stream_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent rows in the payment stream, tagging each row with the update in which it first arrived."""
    return _with_update_no(
        _run_updates(spark, data_dir, payments.update_distinct_payments, PAYMENTS)
    )


def stream_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw payments into attempts, failures and amount collected per day and method, including late data."""
    daily = _run_updates(
        spark, data_dir, payments.update_daily_payments, PAYMENTS
    ).read()
    return daily.withColumn("collected", round_money(col("collected")))


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the payment and order streams, allowing either side to arrive up to 30 days after the other."""
    return _run_updates(
        spark, data_dir, payments.update_payment_matches, ORDERS, PAYMENTS
    ).read()


def stream_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders against customers and products known on arrival, tagging accepted rows with their update."""
    *_, pipeline = build_incrementally(spark, data_dir, ORDERS.clean_table)
    return _with_update_no(pipeline.table(ORDERS.clean_table))


def stream_payment_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payments based on the orders known on arrival, tagging each with the first update that rejected it."""
    *_, pipeline = build_incrementally(spark, data_dir, PAYMENTS.rejected_table)
    return _with_update_no(pipeline.table(PAYMENTS.rejected_table))


def stream_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly revenue from newly accepted payments. Late data can revise earlier months."""
    for pipeline in build_incrementally(spark, data_dir, PAYMENTS.clean_table):
        monthly_table = update_monthly_revenue(pipeline.warehouse)
    return monthly_table.read()


def stream_revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all five revenue KPIs from newly accepted payments, without rebuilding the star schema."""
    for pipeline in build_incrementally(spark, data_dir, PAYMENTS.clean_table):
        kpi_table = update_revenue_kpis(pipeline.warehouse)
    return kpi_table.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess and list the orders and payments that were rejected only because a parent record arrived late."""
    tables = [
        name
        for feed in (ORDERS, PAYMENTS)
        for name in (feed.clean_table, feed.rejected_table)
    ]
    *_, pipeline = build_incrementally(spark, data_dir, *tables)
    update_no = pipeline.readmit_orphans()
    return union_all(
        pipeline.read(feed.clean_table)
        .filter(stored_in_update() == update_no)
        .select(lit(feed.name).alias("feed"), col(feed.key).alias("id"), "order_id")
        for feed in (ORDERS, PAYMENTS)
    )
