"""Upsert changes into a table by key, rewriting only the affected key ranges.

A table has at most 1,024 ranges, so the tracked metadata stays bounded as it grows. Consecutive ids share a
range, so changes to recent ids can leave older ranges untouched. Commits are atomic, and a micro-batch that
has already been committed is skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from sluicebox.operators.dedup import distinct_keys, get_latest_per_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ordering import with_lag
from sluicebox.operators.skew import SaltedKey, resolve_salted_key
from sluicebox.session import cached
from sluicebox.sources.tables import KEY_RANGE, Table

# Blocks of 2**25 ids are assigned to ranges round-robin. The layout of existing tables depends on both constants.
_NUM_RANGES = 1024
_BLOCK_BITS = 25
# After this many partial writes the table is fully rewritten, which limits the directories a reader must list.
_MOST_PATCHES = 64


def upsert_latest(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    batch_no: int | None = None,
) -> None:
    """Apply an SCD Type 1 upsert, keeping the latest full row per key by ``sequence_by`` (see ``get_latest_per_key``).

    No history is kept and deletes are not supported. Batching, reordering or replaying changes gives the same result.
    """

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            keys,
            sequence_by,
        )

    merge_ranges(table, changes_df, keys[0], merge, batch_no)


def merge_history(
    table: Table,
    changes_df: DataFrame,
    key: str,
    time_col: str,
    batch_no: int | None = None,
) -> None:
    """Apply an SCD Type 2 merge, tracking each version's validity period. Read the table with ``read_history``.

    Changes with the same key and timestamp are deduplicated to the greatest row by the other columns, left to right.
    """

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        changed_keys_df = distinct_keys(incoming_df, key)
        salted_key = resolve_salted_key(
            existing_df.select(key).union(incoming_df.select(key)), key
        )
        history_df = lookup_join(
            existing_df, changed_keys_df, salted_key, "left_semi"
        ).select(*incoming_df.columns)
        rebuilt_df = _add_valid_to(
            get_latest_per_key(incoming_df.union(history_df), [key, "valid_from"], []),
            salted_key,
        )
        return rebuilt_df.unionByName(
            lookup_join(existing_df, changed_keys_df, salted_key, "left_anti"),
            allowMissingColumns=True,
        )

    merge_ranges(
        table,
        changes_df.withColumnRenamed(time_col, "valid_from"),
        key,
        merge,
        batch_no,
    )


def read_history(table: Table) -> DataFrame:
    """Return one row per version from a ``merge_history`` table. ``valid_to`` is exclusive, and null if current."""
    return table.read().filter("valid_to IS DISTINCT FROM valid_from")


def merge_ranges(
    table: Table,
    changes_df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_no: int | None,
) -> None:
    """Overwrite the affected key ranges with the result of ``merge_fn`` on their existing rows and ``changes_df``."""
    if table.holds(batch_no):
        return
    with cached(changes_df):
        key_range = _key_range(changes_df, key)
        affected_ranges = {
            range_id
            for (range_id,) in changes_df.select(key_range).distinct().collect()
        }
        existing_df = table.read() if table.exists() else changes_df.limit(0)
        if affected_ranges:
            is_partial = (
                table.exists()
                and bool(table.key_ranges().keys() - affected_ranges)
                and table.patches() < _MOST_PATCHES
            )
            merged_df = merge_fn(
                table.read_ranges(affected_ranges) if is_partial else existing_df,
                changes_df,
            ).withColumn(KEY_RANGE, key_range)
            # Rebalancing writes a small range as one file and splits a large one across tasks.
            table.replace_ranges(
                merged_df.hint("rebalance", KEY_RANGE), batch_no, keep_others=is_partial
            )
        elif not table.exists():
            table.replace(merge_fn(existing_df, changes_df), batch_no)


def _add_valid_to(df: DataFrame, key: SaltedKey) -> DataFrame:
    """Add ``valid_to``. Unchanged records get a zero-length validity period instead of being dropped.

    A late-arriving change may fall just before such a record, which then starts a new version.
    """
    attributes = struct(
        *(name for name in df.columns if name not in (key.column, "valid_from"))
    )
    lagged_df = with_lag(df, key, ["valid_from"], attributes, "_previous")
    unchanged = attributes.eqNullSafe(col("_previous"))
    changed_df, unchanged_df = (
        lagged_df.filter(condition).drop("_previous")
        for condition in (~unchanged, unchanged)
    )
    versions_df = with_lag(
        changed_df, key, [desc("valid_from")], col("valid_from"), "valid_to"
    )
    return versions_df.unionByName(
        unchanged_df.withColumn("valid_to", col("valid_from"))
    )


def _key_range(df: DataFrame, key: str) -> Column:
    """Return each row's key range id. Non-integer keys are hashed, as their changes do not cluster by key order."""
    numeric_key = (
        col(key).cast("bigint")
        if isinstance(df.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )
    return coalesce(
        pmod(shiftright(numeric_key, _BLOCK_BITS), lit(_NUM_RANGES)), lit(0)
    )
