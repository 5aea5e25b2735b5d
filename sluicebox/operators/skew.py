"""Detect hot keys and salt them to spread their rows across tasks.

A walk-in customer, a placeholder id or null can account for a third of a feed. Adaptive query execution handles
such skew only in some joins and never in a window, so these operators add a salt (``lane_column``) to the shuffle
key: 0 for a regular key, and one of several buckets for a hot key. Results never depend on which keys are detected.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from sluicebox.session import shuffle_partitions

_MAX_HOT_KEYS = 10_000
# Minimum sample count for a hot key, which keeps the error of its frequency estimate within about 20%.
_MIN_HOT_KEY_SAMPLES = 100
_BYTES_PER_ROW = 64
_BYTES_PER_PACKED_ID = 12
# A hot key gets up to this many salt buckets per task's worth of rows, because buckets hash unevenly across tasks.
_SALT_BUCKETS_PER_TASK = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is based on file sizes, so no job is triggered."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def rows_per_task(spark: SparkSession) -> int:
    """About how many rows make up ``spark.sql.adaptive.advisoryPartitionSizeInBytes``; a million by default."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return max(1, java_utils.byteStringAsBytes(advisory_size) // _BYTES_PER_ROW)


def max_broadcast_ids(spark: SparkSession) -> int:
    """Return how many array-packed ids fit in one task's input size, or 0 if broadcast joins are disabled."""
    if spark._jconf.autoBroadcastJoinThreshold() < 0:
        return 0
    return rows_per_task(spark) * _BYTES_PER_ROW // _BYTES_PER_PACKED_ID


@dataclass(frozen=True)
class SaltedKey:
    """A key column with its hot values and their salt bucket counts (``lanes``: one shared count, or one per value).

    Each hot value occurs in at least two rows of the data it was sampled from.
    """

    column: str
    hot: tuple = ()
    lanes: int | tuple[int, ...] = 1
    lane_column: str = "_lane"

    @property
    def columns(self) -> list[str]:
        """Columns to join or partition by after ``scatter`` or ``replicate``."""
        return [self.column, self.lane_column] if self.hot else [self.column]

    def is_hot(self) -> Column:
        """Return a predicate for rows with a hot key. Never evaluates to null."""
        return self._is_among(self.hot)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row with a hot key to one of that key's salt buckets.

        The salt is a hash of the row's id columns and input partition, which also spreads exact duplicates.
        Neither depends on row order, so the assignment is deterministic across task retries.
        """
        if not self.hot:
            return df
        id_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "bigint" and name.endswith("id")
        ]
        salt = pmod(F.hash(spark_partition_id(), *id_cols), self._lane_count())
        return df.withColumn(self.lane_column, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row with a hot key across all its salt buckets, to match the salted side of a join.

        Spark's size estimate ignores the replicated rows, so a merge hint prevents the result from being broadcast.
        """
        if not self.hot:
            return df
        salts = sequence(lit(0), self._lane_count() - 1)
        return df.withColumn(self.lane_column, explode(salts)).hint("merge")

    def _lane_count(self) -> Column:
        values_by_bucket_count = defaultdict(list)
        for value, num_buckets in zip(
            self.hot, repeat(self.lanes) if isinstance(self.lanes, int) else self.lanes
        ):
            values_by_bucket_count[num_buckets].append(value)
        count_expr = when(~self.is_hot(), 1)
        for num_buckets, values in values_by_bucket_count.items():
            count_expr = count_expr.when(self._is_among(values), num_buckets)
        return count_expr.otherwise(1)

    def _is_among(self, values: Collection) -> Column:
        key, has_null = col(self.column), None in values
        non_null_values = [value for value in values if value is not None]
        return (
            coalesce(key.isin(non_null_values), lit(has_null))
            if non_null_values
            else key.isNull() & has_null
        )


def detect_hot_keys(df: DataFrame, *columns: str) -> dict[str, SaltedKey]:
    """Detect the hot values of each column in a single sampled pass. The columns must have the same type.

    A value is hot if it has at least ``rows_per_task`` rows and would also fill half an average shuffle partition.
    Its salt bucket count is proportional to its row count, so a column gets at most eight buckets per shuffle
    partition in total. Input small enough to broadcast cannot overload a task and is not scanned.
    """
    if fits_broadcast(df):
        return {column: SaltedKey(column) for column in columns}
    spark = df.sparkSession
    max_keys = _max_hot_keys(spark)
    # The constant column is counted like the others, so the highest count is the sample size.
    keys_df = df.select(*columns, lit(None).alias("_any"))
    sample_df = keys_df.sample(
        min(1.0, _MIN_HOT_KEY_SAMPLES / rows_per_task(spark)), seed=0
    )
    counts_df = (
        sample_df.unpivot([], sample_df.columns, "column", "value")
        .groupBy("column", "value")
        .count()
    )
    frequent_df = counts_df.filter(col("count") >= _MIN_HOT_KEY_SAMPLES)
    top_keys = (
        frequent_df.orderBy(desc("count")).limit(max_keys * len(columns) + 1).collect()
    )
    threshold = (
        max(_MIN_HOT_KEY_SAMPLES, top_keys[0]["count"] / max_keys)
        if top_keys
        else _MIN_HOT_KEY_SAMPLES
    )

    def build_key(column: str) -> SaltedKey:
        hot_keys = [
            row
            for row in top_keys
            if row["column"] == column and row["count"] >= threshold
        ]
        return _build_salted_key(
            column, {row["value"]: row["count"] / threshold for row in hot_keys}
        )

    return {column: build_key(column) for column in columns}


def resolve_salted_key(df: DataFrame, key: str | SaltedKey) -> SaltedKey:
    """Return ``key`` if it is already a ``SaltedKey``; otherwise detect the hot values of that column."""
    return key if isinstance(key, SaltedKey) else detect_hot_keys(df, key)[key]


def detect_join_skew(
    left_df: DataFrame, right_df: DataFrame, column: str
) -> tuple[SaltedKey, SaltedKey]:
    """Detect join keys whose output would overload a task, as (left-heavy, right-heavy). Ties count as left-heavy.

    A few input rows can fan out into many output rows, so keys are counted rather than sampled, even for small inputs.
    """
    spark = left_df.sparkSession
    max_keys = _max_hot_keys(left_df.sparkSession)
    counts_df = (
        left_df.groupBy(column)
        .count()
        .join(right_df.groupBy(column).count(), column)
        .toDF("value", "left", "right")
    )
    load_df = counts_df.withColumn(
        "tasks", col("left") / rows_per_task(spark) * col("right")
    )
    top_keys = (
        load_df.filter("tasks > 1").orderBy(desc("tasks")).limit(max_keys).collect()
    )
    threshold = max(1.0, sum(row["tasks"] for row in top_keys) / max_keys)

    def build_key(is_left: bool, salt_col: str) -> SaltedKey:
        hot_keys = [
            row
            for row in top_keys
            if (row["left"] >= row["right"]) == is_left and row["tasks"] >= threshold
        ]
        return _build_salted_key(
            column,
            {row["value"]: row["tasks"] / threshold for row in hot_keys},
            salt_col,
        )

    return build_key(True, "_left_lane"), build_key(False, "_right_lane")


def _max_hot_keys(spark: SparkSession) -> int:
    return min(2 * shuffle_partitions(spark), _MAX_HOT_KEYS)


def _build_salted_key(
    column: str, tasks_by_value: Mapping[object, float], salt_col: str = "_lane"
) -> SaltedKey:
    # Rounding down to powers of two limits the distinct bucket counts, which keeps the salt expression small.
    bucket_counts = (
        1 << (int(_SALT_BUCKETS_PER_TASK * tasks).bit_length() - 1)
        for tasks in tasks_by_value.values()
    )
    return SaltedKey(column, tuple(tasks_by_value), tuple(bucket_counts), salt_col)
