"""Run individual pipeline steps on a full feed, to inspect the effect of a rule before changing it.

Unlike the silver tables, the results keep each row's ``file_name``, so issues can be reported to the data provider.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.jobs.common import build, load_feed_star, load_full_feeds
from sluicebox.operators import dedup, prepare, validate
from sluicebox.operators.prepare import Feed
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS
from sluicebox.sources.catalog import register_views

_MASK_GROUP_SIZES_SQL = """
SELECT group_size, count(*) AS masked_addresses, sum(group_size) AS customers
FROM (
    SELECT count(*) AS group_size
    FROM (SELECT mask_email(email) AS masked_email FROM prod_gold_dim_customer)
    GROUP BY masked_email
)
GROUP BY group_size
"""


def _select_with_file_name(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(*feed.columns, "file_name")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments after casting, before defaults replace missing or unparseable values."""
    return _select_with_file_name(
        prepare.cast_columns(load_full_feeds(spark, data_dir).raw(PAYMENTS), PAYMENTS),
        PAYMENTS,
    )


def keep_valid(spark: SparkSession, data_dir: str, feed: Feed = CUSTOMERS) -> DataFrame:
    """Return rows that have all required values and pass validation, including duplicates."""
    return _select_with_file_name(
        validate.filter_valid(load_full_feeds(spark, data_dir).prepared(feed), feed),
        feed,
    )


def keep_invalid(
    spark: SparkSession, data_dir: str, feed: Feed = CUSTOMERS
) -> DataFrame:
    """Return rows that are missing a required value or fail validation, independently of any other rows."""
    return _select_with_file_name(
        validate.filter_invalid(load_full_feeds(spark, data_dir).prepared(feed), feed),
        feed,
    )


def exclude_duplicates(
    spark: SparkSession, data_dir: str, feed: Feed = ORDERS
) -> DataFrame:
    """Return rows with a unique or null id, regardless of validity."""
    return _select_with_file_name(
        dedup.exclude_duplicates(
            load_full_feeds(spark, data_dir).prepared(feed), feed.key
        ),
        feed,
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, feed: Feed = ORDERS
) -> DataFrame:
    """Return all rows with a duplicate id, so the data provider can confirm which version is correct."""
    return _select_with_file_name(
        dedup.get_duplicate_rows(
            load_full_feeds(spark, data_dir).prepared(feed), feed.key
        ),
        feed,
    )


def enforce_references(
    spark: SparkSession, data_dir: str, feed: Feed = ORDERS
) -> DataFrame:
    """Return rows whose foreign keys all match a clean parent, even if they fail other checks."""
    feeds = load_full_feeds(spark, data_dir)
    return _select_with_file_name(
        validate.enforce_references(
            feeds.prepared(feed), feeds.parents(feed), feeds.keys(feed)
        ),
        feed,
    )


def orphans(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = PAYMENTS,
    missing: validate.Missing = "any",
) -> DataFrame:
    """Return rows that are missing a clean parent: by default, payments without a clean order."""
    feeds = load_full_feeds(spark, data_dir)
    return _select_with_file_name(
        validate.find_orphans(
            feeds.prepared(feed), feeds.parents(feed), feeds.keys(feed), missing
        ),
        feed,
    )


def orphans_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have neither a clean customer nor a clean product."""
    return orphans(spark, data_dir, ORDERS, missing="all")


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order with its contribution to published revenue, to trace a KPI back to its orders."""
    paid_df = load_feed_star(spark, data_dir).paid_orders()
    return paid_df.select(
        "order_id",
        "quantity",
        "attempts",
        col("attempted").alias("attempted_amount"),
        "revenue",
    )


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure anonymity after masking: query the stored dimension for how many customers share each masked email."""
    register_views(build(spark, data_dir, "dim_customer").warehouse)
    return spark.sql(_MASK_GROUP_SIZES_SQL)
