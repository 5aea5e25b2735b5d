"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sluicebox.functions.measures import month_key
from sluicebox.operators.prepare import Feed
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import ORDERS, PAYMENTS, PRODUCTS
from sluicebox.plans.star import Star
from sluicebox.reports.common import union_feeds
from sluicebox.session import create_small_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch of this size has a maximum error of 0.022% of the row count.
_TRACKED_IDS = 10_000
# The quantile rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 4_000
_MERGE_TASKS = 256


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Bucket rows by input partition ID so that no single task has to merge all partial sketches."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_TASKS).groupBy(
        "_group"
    )


def feed_profile(feeds: WholeFeeds) -> DataFrame:
    """Profile raw columns in one scan per feed: exact null count and max length, and approximate distinct count."""

    def build_partial_profiles(feed: Feed) -> DataFrame:
        profile_exprs = (
            struct(
                lit(name).alias("column_name"),
                count("*").alias("rows"),
                count(name).alias("filled"),
                F.max(length(name)).alias("longest"),
                # Hash values first because the sketch would otherwise ignore empty strings.
                hll_sketch_agg(
                    when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS
                ).alias("sketch"),
            )
            for name in feed.raw_columns
        )
        buckets_df = _group_by_partition_bucket(feeds.raw(feed)).agg(
            array(*profile_exprs).alias("profiles")
        )
        columns_df = create_small_df(
            buckets_df.sparkSession,
            [(name,) for name in feed.raw_columns],
            "column_name string",
        )
        return buckets_df.select(inline("profiles")).unionByName(
            columns_df, allowMissingColumns=True
        )

    by_column = union_feeds(build_partial_profiles).groupBy("feed", "column_name")
    return by_column.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(col("rows") - col("filled")).alias("null_rows"),
        F.max("longest").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("distinct_values"),
    ).fillna(0, ["total_rows", "null_rows"])


def hot_ids(feeds: WholeFeeds, share: float = 0.0045) -> DataFrame:
    """Find hot keys estimated to make up at least ``share`` of the non-null values in an order or payment ID column."""

    def build_partial_sketches(feed: Feed) -> DataFrame:
        sketch_exprs = (
            struct(
                lit(name).alias("column_name"),
                count(name).alias("rows"),
                expr(f"approx_top_k_accumulate({name}, {_TRACKED_IDS})").alias(
                    "sketch"
                ),
            )
            for name in (feed.key, *feed.parents)
        )
        buckets_df = _group_by_partition_bucket(feeds.prepared(feed)).agg(
            array(*sketch_exprs).alias("sketches")
        )
        return buckets_df.select(inline("sketches"))

    partial_sketches_df = union_feeds(build_partial_sketches, (ORDERS, PAYMENTS))
    merged_sketches_df = partial_sketches_df.groupBy("feed", "column_name").agg(
        F.sum("rows").alias("readable_rows"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_IDS})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {_TRACKED_IDS})")
    estimates_df = merged_sketches_df.select(
        "*", inline(top_k).alias("id", "estimated_rows")
    )
    hot_keys_df = estimates_df.filter(
        col("id").isNotNull() & (col("estimated_rows") >= share * col("readable_rows"))
    )
    return hot_keys_df.select(
        "feed", "column_name", "id", "readable_rows", "estimated_rows"
    )


def buyer_sketches(star: Star) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of customer IDs per month and category."""
    grouped = star.orders(PRODUCTS).groupBy(
        month_key("order_date").alias("month"), "category"
    )
    return grouped.agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"),
    )


def buyers_with_subtotals(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers from stored ``buyer_sketches`` without rescanning orders. Nulls mark subtotals."""
    return sketches_df.cube("month", "category").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def amount_quantiles(
    star: Star, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per payment method. Results are observed values, not interpolated."""
    amounts = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), amounts).alias("amounts")
    methods_df = (
        star.payments()
        .groupBy("payment_method")
        .agg(count("*").alias("payment_count"), percentile_map)
    )
    exploded_df = methods_df.select(
        "*", explode("amounts").alias("percentile", "amount")
    )
    return exploded_df.select("payment_method", "percentile", "payment_count", "amount")
