"""Per-group outlier detection using iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    first,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from sluicebox.operators.joins import lookup_join, union_all
from sluicebox.session import materialize

_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, group_col: str, value: Column, sigmas: float = 3.0
) -> DataFrame:
    """Return the outlier rows, with the one-based iteration that removed each in ``round_no``.

    Each iteration removes values more than ``sigmas`` population standard deviations from the mean of their
    group's remaining values, until none are removed. Iterations run on distinct value counts and skip groups
    that have converged. ``df`` is scanned twice in total, so it should be persisted.
    """
    counts_df = materialize(
        df.groupBy(group_col, value.alias("_value")).count(), "value-counts"
    )
    # A group's remaining values always form an interval, so its bounds are the only state needed.
    bounds_df = counts_df.groupBy(group_col).agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        avg("_value").alias("centre"),
    )
    iterations = []
    while not iterations or not bounds_df.isEmpty():
        bounds_df = materialize(
            _narrow_bounds(counts_df, bounds_df, group_col, sigmas), "bounds"
        )
        iterations.append(bounds_df.withColumn("round_no", lit(len(iterations) + 1)))

    all_bounds_df = union_all(iterations)
    thresholds_df = all_bounds_df.groupBy(group_col).agg(
        F.max("low").alias("_low"),
        F.min("high").alias("_high"),
        collect_list(struct("round_no", "low", "high")).alias("_cuts"),
    )
    outliers_df = lookup_join(df, thresholds_df, group_col).filter(
        ~value.between(col("_low"), col("_high"))
    )
    first_violation = array_min(
        F.filter("_cuts", lambda bounds: ~value.between(bounds["low"], bounds["high"]))
    )
    return outliers_df.select(
        *df.columns, first_violation["round_no"].alias("round_no")
    )


def _narrow_bounds(
    counts_df: DataFrame, bounds_df: DataFrame, group_col: str, sigmas: float
) -> DataFrame:
    """Run one clipping iteration and return the new bounds of the groups that still contain outliers."""
    inliers_df = lookup_join(counts_df, bounds_df, group_col).filter(
        col("_value").between(col("low"), col("high"))
    )
    # Compute moments about the previous mean to avoid catastrophic cancellation in the variance.
    offset = col("_value") - col("centre")
    weight = col("count")
    mean_shift = F.sum(offset * weight) / F.sum(weight)
    variance = greatest(
        F.sum(offset * offset * weight) / F.sum(weight) - mean_shift * mean_shift,
        lit(0.0),
    )
    stats_df = inliers_df.groupBy(group_col).agg(
        (first("centre") + mean_shift).alias("centre"),
        (sigmas * sqrt(variance) + _TOLERANCE).alias("reach"),
        F.min("_value").alias("least"),
        F.max("_value").alias("most"),
    )
    return stats_df.filter("centre - least > reach OR most - centre > reach").select(
        group_col,
        greatest("least", col("centre") - col("reach")).alias("low"),
        least("most", col("centre") + col("reach")).alias("high"),
        "centre",
    )
