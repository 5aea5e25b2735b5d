"""Skew-tolerant row numbering, lag and top-N operators.

A window function sorts each group in a single task. When there are hot keys, these operators range-partition
and sort all rows instead, then work from each row's global position. The ordering must have no ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from sluicebox.operators.joins import lookup_join
from sluicebox.operators.skew import SaltedKey
from sluicebox.session import materialize, create_small_df

Order = Sequence[Column | str]

POSITION = "_position"
_BLOCK_ROWS = 1000


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``POSITION``, a zero-based global row index ordered by ``order_by``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "_range": spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize once to give every consumer the same partitioning.
    indexed_df = materialize(sorted_df.withColumns(index_cols), "sorted")
    # There is one row per shuffle partition here, so it is safe to collect and broadcast.
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min(POSITION), F.count("*")).collect()
    )
    start_positions = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = [
        (range_id, start - min_id)
        for (range_id, min_id, _), start in zip(partition_stats, start_positions)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined_df.withColumn(POSITION, col(POSITION) + col("_shift")).drop(
        "_range", "_shift"
    )


def with_preceding_row_count(
    df: DataFrame, key: SaltedKey, order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each key by ``order_by``. The key must not be null."""
    if not key.hot:
        row_number = F.row_number().over(
            Window.partitionBy(key.column).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint") - 1)
    indexed_df = with_position(df, [key.column, *order_by])
    offsets_df = indexed_df.groupBy(key.column).agg(F.min(POSITION).alias("_start"))
    return lookup_join(indexed_df, offsets_df, key).select(
        *df.columns, (col(POSITION) - col("_start")).alias(output_col)
    )


def with_lag(
    df: DataFrame, key: SaltedKey, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the previous ``value`` within each key by ``order_by``, or null for the key's first row."""
    if not key.hot:
        return df.withColumn(
            output_col,
            lag(value).over(Window.partitionBy(key.column).orderBy(*order_by)),
        )
    # Copy the last row of each block into the next block, so that lag works across block boundaries.
    current_block, next_row_block = (
        expr(f"({POSITION} + {offset}) div {_BLOCK_ROWS}") for offset in (0, 1)
    )
    indexed_df = with_position(df, [key.column, *order_by])
    blocks_df = indexed_df.withColumn(
        "_block", explode(sequence(current_block, next_row_block))
    )
    lagged_df = blocks_df.withColumn(
        output_col,
        lag(value).over(Window.partitionBy("_block", key.column).orderBy(POSITION)),
    )
    return lagged_df.filter(col("_block") == current_block).drop("_block", POSITION)


def top_per_group(
    df: DataFrame, group_col: str, order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in full.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
