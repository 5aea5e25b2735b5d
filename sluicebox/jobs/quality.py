"""Data-quality reports on the full feeds."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import publish, load_full_feeds
from sluicebox.reports import quality, sketches, values
from sluicebox.sources.warehouse import SILVER


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that fail to cast and become null, per feed and column."""
    return values.cast_failures(load_full_feeds(spark, data_dir))


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that cleaning trims, case-normalises or fills, and those left blank or padded."""
    return values.cleaning_effects(load_full_feeds(spark, data_dir))


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email and price validation failures by reason, to distinguish bad data from overly strict rules."""
    return values.failed_checks(load_full_feeds(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in each feed, distinguishing harmless redeliveries from conflicting versions."""
    return quality.duplicate_keys(load_full_feeds(spark, data_dir))


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each foreign key value that has no clean parent, with the cause and the number of referencing rows."""
    return quality.missing_parents(load_full_feeds(spark, data_dir))


def orders_rejected_any_parent(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every non-clean order with its rejection reasons, so orders missing only one parent are not lost."""
    rejected_df = quality.refused_with_reasons(load_full_feeds(spark, data_dir))
    return publish("orders_rejected_any_parent", rejected_df, root, SILVER)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each rule of each feed, and those that fail only that rule."""
    return quality.reject_reasons(load_full_feeds(spark, data_dir))


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace validation failures back to their source files."""
    return quality.file_quality(load_full_feeds(spark, data_dir))


def reject_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rejected customers and products by the orders, payments and revenue they block, to prioritise fixes."""
    return quality.reject_cascade(load_full_feeds(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order and payment arrival delays, to decide how long to wait before treating a row as an orphan."""
    return quality.late_arrivals(load_full_feeds(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before loading: null count, maximum length and approximate distinct count."""
    return sketches.feed_profile(load_full_feeds(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder ids and hot keys in orders and payments.

    Every key in at least 0.5% of the rows is reported, and no key in fewer than 0.4%.
    """
    return sketches.hot_ids(load_full_feeds(spark, data_dir))
