"""Prune existing data so that the cost of an incremental update scales with the batch rather than the table."""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from sluicebox.operators.skew import estimated_bytes, fits_broadcast

# Ids are aggregated into blocks of 2**20. At most 8 MB of block bounds are collected to the driver.
_BLOCK_BITS = 20
_MOST_BLOCKS = 500_000
_MAX_RANGES = 16


def prune_to_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter out existing rows whose key is not in ``batch_df``, when that reduces scan or shuffle cost.

    Key matching is null-safe. Pruning is best effort: some or all non-matching rows may remain.
    """
    if fits_broadcast(existing_df) or estimated_bytes(existing_df) <= estimated_bytes(
        batch_df
    ):
        return existing_df
    if fits_broadcast(batch_df):
        batch_keys_df = broadcast(
            batch_df.select(col(column).alias("_wanted")).distinct()
        )
        return existing_df.join(
            batch_keys_df, col(column).eqNullSafe(col("_wanted")), "left_semi"
        )
    return (
        existing_df.filter(within_id_ranges(batch_df, column))
        if (column, "bigint") in batch_df.dtypes
        else existing_df
    )


def within_id_ranges(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate covering null and every id in ``batch_df``, using a few ranges split at the largest gaps.

    Ids mostly increase over time, so Parquet statistics let this filter skip files from earlier months.
    """
    key = col(column)
    blocks = batch_df.filter(key.isNotNull()).groupBy(shiftright(key, _BLOCK_BITS))
    bounds_df = blocks.agg(F.min(key).alias("low"), F.max(key).alias("high")).select(
        "low", "high"
    )
    block_bounds = bounds_df.limit(_MOST_BLOCKS + 1).toArrow().sort_by("low")
    if block_bounds.num_rows > _MOST_BLOCKS:
        return lit(True)
    lows = block_bounds["low"].to_numpy()
    highs = block_bounds["high"].to_numpy()
    gaps = lows[1:].astype(float) - highs[:-1]
    split_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
    ranges = zip(
        [*lows[:1], *lows[split_indices + 1]], [*highs[split_indices], *highs[-1:]]
    )
    return reduce(
        or_, (key.between(int(low), int(high)) for low, high in ranges), key.isNull()
    )
