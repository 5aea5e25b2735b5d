"""Models trained on the star schema of the full feeds, with later or held-out rows reserved for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import load_feed_star
from sluicebox.models.categories import suggest_categories
from sluicebox.models.demand import forecast_demand
from sluicebox.models.failures import score_failures
from sluicebox.models.recommendations import recommend_products
from sluicebox.models.segments import segment_customers


def category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product categories with a model trained on the names and prices of categorised products."""
    return suggest_categories(load_feed_star(spark, data_dir))


def payment_failure_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Train a payment failure model and score later attempts, to explain and monitor the success rate."""
    return score_failures(load_feed_star(spark, data_dir), train_before)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(load_feed_star(spark, data_dir), as_of)


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 3)
) -> DataFrame:
    """Forecast four weeks of daily orders per category, alongside the actuals."""
    return forecast_demand(load_feed_star(spark, data_dir), start)


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Recommend ten products that each buyer has not yet ordered, based on the order history of all buyers."""
    return recommend_products(load_feed_star(spark, data_dir), train_before)
