"""Standalone KPI jobs. Each builds its gold table from the feeds in one plan, without storing intermediate layers."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import load_feed_star, publish
from sluicebox.plans import kpis


def total_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the sum of payment amount times order quantity over all clean payments."""
    paid_orders = load_feed_star(spark, data_dir).paid_orders()
    return publish("total_revenue", kpis.total_revenue(paid_orders), root)


def total_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the number of clean orders, regardless of status."""
    orders = load_feed_star(spark, data_dir).orders()
    return publish("total_orders", kpis.total_orders(orders), root)


def total_quantity_sold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the total quantity across all clean orders, paid or unpaid."""
    orders = load_feed_star(spark, data_dir).orders()
    return publish("total_quantity_sold", kpis.total_quantity_sold(orders), root)


def total_revenue_by_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish revenue per order month."""
    paid_orders = load_feed_star(spark, data_dir).paid_orders()
    return publish("total_revenue_by_month", kpis.revenue_by_month(paid_orders), root)


def total_revenue_by_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish revenue per product category (not per product, despite the table name)."""
    star = load_feed_star(spark, data_dir)
    return publish(
        "total_revenue_by_product",
        kpis.revenue_by_category(star.paid_orders(), star.products()),
        root,
    )


def top_10_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the top ten customers by revenue."""
    paid_orders = load_feed_star(spark, data_dir).paid_orders()
    return publish(
        "top_10_customers", kpis.top_by_revenue(paid_orders, "customer_id"), root
    )


def top_10_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the top ten products by revenue."""
    paid_orders = load_feed_star(spark, data_dir).paid_orders()
    return publish(
        "top_10_products", kpis.top_by_revenue(paid_orders, "product_id"), root
    )


def payment_success_rate(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    label: str = kpis.PUBLISHED_SUCCESS_LABEL,
) -> DataFrame:
    """Publish the share of clean payments with status ``label``. The default matches no rows, so its rate is 0."""
    payments = load_feed_star(spark, data_dir).payments()
    return publish(
        "payment_success_rate", kpis.payment_success_rate(payments, label), root
    )
