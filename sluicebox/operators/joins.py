"""DataFrame unions and skew-aware joins."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    xxhash64,
)

from sluicebox.operators.skew import (
    SaltedKey,
    fits_broadcast,
    max_broadcast_ids,
    resolve_salted_key,
    detect_join_skew,
)
from sluicebox.session import shuffle_partitions

_IDS_PER_BUCKET = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | SaltedKey, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Supports inner, left, left_semi and left_anti joins.

    The lookup table is broadcast if it fits the broadcast limit. Otherwise a shuffle join is used, with hot keys
    salted. Hot keys come from ``key`` if it is a ``SaltedKey``, or are sampled from ``df`` if it is a column name.
    """
    if fits_broadcast(lookup_df):
        return df.join(
            broadcast(lookup_df), key if isinstance(key, str) else key.column, how
        )
    key = resolve_salted_key(df, key)
    return (
        key.scatter(df)
        .join(key.replicate(lookup_df), key.columns, how)
        .drop(key.lane_column)
    )


def flag_matching_ids(
    df: DataFrame, ids: DataFrame, key: str | SaltedKey, flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether each row's key is in ``ids``.

    ``ids`` must be distinct and should be cached or materialized. Up to ``max_broadcast_ids`` ids are broadcast as
    short arrays, which use a fraction of the memory of one row per id, and ``df`` is not shuffled. Larger id
    lists fall back to ``lookup_join``.
    """
    column = key if isinstance(key, str) else key.column
    num_ids = ids.count()
    if num_ids > max_broadcast_ids(df.sparkSession):
        flagged = lookup_join(
            df, ids.select(column, lit(True).alias(flag_column)), key, "left"
        )
    else:
        bucket = pmod(
            xxhash64(col(column).cast("bigint")), lit(num_ids // _IDS_PER_BUCKET + 1)
        )
        bucketed_ids = ids.groupBy(bucket.alias("_bucket")).agg(
            collect_list(column).alias("_ids")
        )
        joined = df.join(broadcast(bucketed_ids), bucket == col("_bucket"), "left")
        flagged = joined.withColumn(
            flag_column, array_contains("_ids", col(column))
        ).drop("_bucket", "_ids")
    return flagged.withColumn(flag_column, coalesce(flag_column, lit(False)))


def join_many(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys on either side."""
    left_key, right_key = detect_join_skew(left, right, column)
    join_keys = [*left_key.columns, *right_key.columns[1:]]
    left = right_key.replicate(left_key.scatter(left))
    right = left_key.replicate(right_key.scatter(right))
    if left_key.hot or right_key.hot:
        # Repartition explicitly, or AQE would coalesce the salted partitions based on input size.
        left, right = (
            side.repartition(shuffle_partitions(side.sparkSession), *join_keys)
            for side in (left, right)
        )
    return left.join(right, join_keys).drop(left_key.lane_column, right_key.lane_column)
