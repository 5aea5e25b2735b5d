"""Revenue, payment and customer reports on the star schema built from the full feeds."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import load_feed_star, publish, load_full_feeds
from sluicebox.plans.star import LatestCopyStar
from sluicebox.reports import customers, payments, prices, revenue, sketches


def payment_success_rate_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate overall and per payment method, using a status label that matches the data."""
    return payments.success_rate_by_method(load_feed_star(spark, data_dir))


def revenue_measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published revenue with order value and amount collected, by month."""
    return revenue.measures_by_month(load_feed_star(spark, data_dir))


def latest_copy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, keeping the last record to arrive for each duplicate id instead of dropping them all."""
    return revenue.activity_by_month(LatestCopyStar(load_full_feeds(spark, data_dir)))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region, category and month with all subtotals, for drill-down."""
    return revenue.revenue_cube(load_feed_star(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category, with their share of category revenue."""
    return revenue.top_products_per_category(load_feed_star(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's price with the amount collected for it."""
    return payments.order_settlement(load_feed_star(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges that id checks miss: the same order and amount charged again within ten minutes."""
    return payments.double_charges(load_feed_star(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers by iterative three-sigma clipping of log amounts within each category."""
    return payments.amount_outliers(load_feed_star(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per payment method, as a baseline for amount validation."""
    return sketches.amount_quantiles(load_feed_star(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with orders, revenue, favourite category and masked email."""
    return customers.customer_value(load_feed_star(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention: how many customers in each monthly signup cohort order in each later month."""
    return customers.signup_cohorts(load_feed_star(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers registered under multiple ids by linking shared emails across record versions."""
    return customers.identity_groups(load_full_feeds(spark, data_dir))


def approx_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store a distinct-buyer sketch per month and category, and estimate all subtotals from the sketches."""
    sketches_df = publish(
        "buyer_sketches", sketches.buyer_sketches(load_feed_star(spark, data_dir)), root
    )
    return sketches.buyers_with_subtotals(sketches_df)


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order as of its order date, so that a price change does not drop a product's orders."""
    return prices.point_in_time_prices(load_full_feeds(spark, data_dir))
