"""Skew-aware operators match native Spark results and keep tasks balanced when one key has a third of the rows."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, spark_partition_id, when

from sluicebox.operators.dedup import (
    DUPLICATE_FLAG,
    exclude_duplicates,
    flag_duplicates,
    get_unique_key_rows,
)
from sluicebox.operators.joins import join_many, lookup_join
from sluicebox.operators.ordering import (
    POSITION,
    top_per_group,
    with_position,
    with_lag,
    with_preceding_row_count,
)
from sluicebox.operators.skew import SaltedKey, rows_per_task, resolve_salted_key
from tests.compare import assert_same_rows, rows_of, sorted_values

ROWS = 12_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast and partition coalescing disabled so that groups span multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(session):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 8000)
    return session.range(ROWS, numPartitions=4).select(key.alias("key"), "id")


def assert_same(actual_df, expected_df):
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_hot_keys_are_detected_and_evenly_partitioned(skewed):
    key = resolve_salted_key(skewed, "key")
    assert set(key.hot) == {7, None}
    partition_sizes = (
        key.scatter(skewed)
        .repartition(*key.columns)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < ROWS / 4


def test_small_input_is_not_sampled(spark):
    assert (
        resolve_salted_key(spark.range(ROWS).select(lit(7).alias("key")), "key").hot
        == ()
    )


def create_zipf_df(session):
    """Create a DataFrame with Zipf-distributed keys: the frequency of key n is proportional to 1 / n."""
    return session.range(400_000).selectExpr(
        "cast(pow(5000, id / 400000) AS bigint) AS key"
    )


def test_salt_buckets_scale_with_key_frequency_regardless_of_partition_count(session):
    df = create_zipf_df(session)
    with mock.patch("sluicebox.operators.skew.shuffle_partitions", return_value=20_000):
        key = resolve_salted_key(df, "key")
    assert key.hot[0] == 1 and key.lanes[0] >= 16 * key.lanes[-1]
    lookup_df = session.range(5000).toDF("key")
    assert (
        5000
        < key.replicate(lookup_df).count()
        < 5000 + 4 * 400_000 / rows_per_task(session)
    )


def test_no_key_is_hot_unless_it_would_overload_a_task(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    assert resolve_salted_key(create_zipf_df(session), "key").hot == ()


def test_replicated_join_side_is_never_broadcast(spark, capsys):
    key = SaltedKey("key", hot=(7,), lanes=1000)
    keys_df = spark.range(100).toDF("key")
    key.scatter(keys_df).join(key.replicate(keys_df), key.columns).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(session, skewed, how):
    lookup_df = session.range(1, 4000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["key", SaltedKey("key", hot=(7,), lanes=32)])
def test_lookup_join_stays_balanced_when_table_size_is_underestimated(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "-id AS id"
    )
    lookup_df = session.range(ROWS).selectExpr("id + 1 AS key").groupBy("key").count()
    # distinct() could reuse a shuffle on the join key, which can lead Spark to drop the broadcast join.
    joined_df = lookup_join(df, lookup_df, key, "left").distinct()
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert max(Counter(partition_ids.to_pylist()).values()) < ROWS / 4


def test_join_many_matches_native_join_with_skew_on_either_side(session, skewed):
    key = when(col("id") % 2 == 0, 8).otherwise(col("id") % 1000)
    right_df = session.range(3000).select(key.alias("key"), col("id").alias("other_id"))
    assert resolve_salted_key(right_df, "key").hot == (8,)
    assert_same(join_many(skewed, right_df, "key"), skewed.join(right_df, "key"))


def test_join_many_balances_high_fanout_from_small_inputs(spark):
    left, right = (
        spark.range(3000, numPartitions=1).selectExpr(
            "id div 3000 key", f"id {side}_id"
        )
        for side in "ab"
    )
    partition_sizes = sorted_values(
        join_many(left, right, "key").groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3000**2 > 3 * max(partition_sizes)


def test_duplicate_detection_matches_window_count(session, skewed):
    counts_df = skewed.withColumn(
        "copies", count("key").over(Window.partitionBy("key"))
    )
    assert_same(
        get_unique_key_rows(skewed, "key"),
        counts_df.filter("copies = 1").drop("copies"),
    )
    assert_same(
        exclude_duplicates(skewed, "key"),
        counts_df.filter("copies = 1 OR key IS NULL").drop("copies"),
    )

    history = session.range(9000).select(
        when(col("id") < 4000, 5000).otherwise(7).cast("bigint").alias("key")
    )
    is_dup = (col("copies") > 1) | col("key").eqNullSafe(5000)
    assert_same(
        flag_duplicates(skewed, "key", history),
        counts_df.withColumn(DUPLICATE_FLAG, is_dup).drop("copies"),
    )


def test_with_position_assigns_consecutive_indexes_in_sort_order(skewed):
    indexed_df = with_position(skewed, [desc("id")])
    assert rows_of(indexed_df, POSITION, "id") == list(enumerate(reversed(range(ROWS))))
    assert with_position(skewed.filter("id < 0"), ["id"]).count() == 0


def test_lag_and_preceding_row_count_match_window_functions(skewed):
    df = skewed.dropna()
    key = resolve_salted_key(df, "key")
    window = Window.partitionBy("key").orderBy(desc("id"))
    assert key.hot == (7,)
    lagged_df = with_lag(df, key, [desc("id")], col("id"), "previous")
    assert_same(lagged_df, df.withColumn("previous", lag("id").over(window)))
    numbered_df = with_preceding_row_count(df, key, [desc("id")], "before")
    assert_same(numbered_df, df.withColumn("before", count("*").over(window) - 1))


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_per_group(skewed, "key", [desc("id")], 2, "rank")
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert rows_of(top_df.filter("key = 7"), "rank", "id") == [
        (1, ROWS - 3),
        (2, ROWS - 6),
    ]
