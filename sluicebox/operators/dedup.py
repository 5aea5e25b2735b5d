"""Detect duplicate keys and rows without shuffling all rows of a hot key to a single task.

A ``SaltedKey`` argument must have been sampled from the same rows. Its hot keys are then known to be
duplicates, so their rows do not need to be co-located.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from sluicebox.functions.text import column_named
from sluicebox.operators.joins import flag_matching_ids
from sluicebox.operators.pruning import prune_to_batch_keys
from sluicebox.operators.skew import SaltedKey, resolve_salted_key
from sluicebox.session import CacheFn

DUPLICATE_FLAG = "_repeated"


def flag_duplicates(
    rows: DataFrame,
    key: str | SaltedKey,
    existing_df: DataFrame | None = None,
    cache: CacheFn | None = None,
) -> DataFrame:
    """Add ``DUPLICATE_FLAG``, true when a non-null key also appears on another row in ``rows`` or ``existing_df``.

    The count and the join share a single shuffle. If ``rows`` is cached, pass the ``cache`` function from
    ``caching`` to shuffle only the keys and check the rows against the list of duplicate keys.
    """
    key = resolve_salted_key(rows, key)
    if cache:
        return flag_matching_ids(
            rows,
            cache(_find_duplicate_ids(rows, key.column, existing_df)),
            key,
            DUPLICATE_FLAG,
        )
    with_counts = key.scatter(rows).withColumn(
        "_copies", count("*").over(Window.partitionBy(*key.columns))
    )
    is_duplicate = key.is_hot() | (col("_copies") > 1)
    if existing_df is not None:
        existing_keys = key.scatter(
            prune_to_batch_keys(existing_df.select(key.column), rows, key.column)
        ).distinct()
        with_counts = with_counts.join(
            existing_keys.withColumn("_seen", lit(True)), key.columns, "left"
        )
        is_duplicate |= col("_seen").isNotNull()
    flagged = with_counts.withColumn(
        DUPLICATE_FLAG, col(key.column).isNotNull() & is_duplicate
    )
    return flagged.drop("_copies", "_seen", key.lane_column)


def _find_duplicate_ids(
    rows: DataFrame, column: str, existing_df: DataFrame | None
) -> DataFrame:
    ids = rows.select(column, lit(True).alias("_new"))
    if existing_df is not None:
        ids = ids.union(
            prune_to_batch_keys(existing_df.select(column), rows, column).withColumn(
                "_new", lit(False)
            )
        )
    flagged_ids = (
        ids.dropna()
        .groupBy(column)
        .agg((F.max("_new") & (count("*") > 1)).alias(DUPLICATE_FLAG))
    )
    return flagged_ids.filter(DUPLICATE_FLAG).select(column)


def exclude_duplicates(rows: DataFrame, key: str | SaltedKey) -> DataFrame:
    """Drop every row with a duplicate key, keeping null-key rows. This is the complement of ``get_duplicate_rows``."""
    return flag_duplicates(rows, key).filter(~col(DUPLICATE_FLAG)).drop(DUPLICATE_FLAG)


def get_unique_key_rows(rows: DataFrame, key: str | SaltedKey) -> DataFrame:
    """Return the rows whose key is non-null and appears exactly once.

    The result stays partitioned by the key, so a subsequent join on it needs no extra shuffle.
    """
    key = resolve_salted_key(rows, key)
    candidates = rows.filter(col(key.column).isNotNull() & ~key.is_hot())
    with_counts = candidates.withColumn(
        "_copies", count("*").over(Window.partitionBy(key.column))
    )
    return with_counts.filter("_copies = 1").drop("_copies")


def get_duplicate_rows(rows: DataFrame, key: str | SaltedKey) -> DataFrame:
    """Return all rows whose non-null key appears more than once."""
    return flag_duplicates(rows, key).filter(DUPLICATE_FLAG).drop(DUPLICATE_FLAG)


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return rows.select(key).dropna().distinct()


def get_new_rows(rows: DataFrame, existing_df: DataFrame | None, key: str) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing_df``.

    The comparison is null-safe, and a column missing from either side is treated as null. ``key`` is a selective
    column used to prune existing rows that cannot match.
    """
    if existing_df is None:
        return rows.distinct()
    pruned_existing = prune_to_batch_keys(existing_df, rows, key).withColumn(
        "_stored", lit(True)
    )
    combined = rows.unionByName(pruned_existing, allowMissingColumns=True)
    columns = [column_named(name) for name in combined.columns if name != "_stored"]
    return (
        combined.groupBy(*columns)
        .agg(count("_stored").alias("_stored"))
        .filter("_stored = 0")
        .drop("_stored")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``sequence_by``.

    Nulls sort lowest, and ties go to the greater values in the remaining columns from left to right, so the result
    does not depend on row order. Each task pre-aggregates its rows before the shuffle.
    """
    sort_columns = [
        *sequence_by,
        *(name for name in rows.columns if name not in (*keys, *sequence_by)),
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*map(column_named, sort_columns))).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*map(column_named, rows.columns))
