"""Validate prepared rows against their feed's field, uniqueness and referential integrity rules.

A row is *valid* if its required values are present and its checks passed. It is *clean* if, in addition, its
primary key is unique and all its foreign keys reference clean parent rows.

``parents`` maps each foreign key column to the clean parent rows, which are unique on that column. ``keys`` holds
the hot values of the id columns, from ``detect_hot_ids``.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from sluicebox.functions.text import column_named
from sluicebox.operators.dedup import (
    DUPLICATE_FLAG,
    distinct_keys,
    flag_duplicates,
    get_unique_key_rows,
)
from sluicebox.operators.joins import flag_matching_ids, lookup_join
from sluicebox.operators.prepare import VALID, Feed
from sluicebox.operators.skew import SaltedKey, fits_broadcast, detect_hot_keys
from sluicebox.session import CacheFn

Parents = Mapping[str, DataFrame]
Keys = Mapping[str, SaltedKey]

# Orphan policy: whether a row is an orphan when all of its parents are missing, or when any one is.
Missing = Literal["all", "any"]

CLEAN = "clean"
INVALID = "unsound"
ORPHANED = "orphaned"
EXCLUDED = "set_aside"
REJECTED_VERDICTS = (INVALID, ORPHANED)

# Below this many rows per parent, precomputing the missing parent ids costs about as much as joining the full rows.
_ROWS_PER_PARENT = 2


def detect_hot_ids(df: DataFrame, feed: Feed) -> dict[str, SaltedKey]:
    """Detect hot values in the feed's primary and foreign key columns."""
    return detect_hot_keys(df, feed.key, *feed.parents)


def is_complete(feed: Feed) -> Column:
    """Return a predicate for rows whose required fields are all non-null."""
    return reduce(
        and_, (col(field.name).isNotNull() for field in feed.fields if field.required)
    )


def is_valid(feed: Feed) -> Column:
    """Return a predicate for rows that are complete and passed their checks. Never evaluates to null."""
    return reduce(
        and_, (col(field.flag) == VALID for field in feed.checked), is_complete(feed)
    )


def filter_valid(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that are complete and passed their checks."""
    return df.filter(is_valid(feed))


def filter_invalid(df: DataFrame, feed: Feed) -> DataFrame:
    """Return exactly the rows that ``filter_valid`` drops."""
    return df.filter(~is_valid(feed))


def filter_valid_unique(df: DataFrame, feed: Feed, keys: Keys) -> DataFrame:
    """Return the valid rows with a unique primary key. A valid row is dropped even if its duplicate is invalid."""
    return filter_valid(get_unique_key_rows(df, keys[feed.key]), feed)


def enforce_references(df: DataFrame, parents: Parents, keys: Keys) -> DataFrame:
    """Return the rows whose foreign keys all match a parent row."""
    matched_df = df
    for column, parent_df in parents.items():
        matched_df = lookup_join(
            matched_df, parent_df.select(column), keys[column], "left_semi"
        )
    return matched_df.select(*map(column_named, df.columns))


def lacks(column: str) -> str:
    """Return the name of the flag that is set when the foreign key ``column`` is null or has no clean parent."""
    return f"_lacks_{column}"


def flag_missing_parents(
    df: DataFrame, parents: Parents, keys: Keys, missing: Parents | None = None
) -> DataFrame:
    """Add a missing-parent flag (see ``lacks``) for each foreign key, without dropping rows.

    ``missing`` may supply precomputed unmatched ids for some columns. These are joined instead of the parent table.
    """
    for column, parent_df in parents.items():
        if missing and column in missing:
            df = flag_matching_ids(df, missing[column], keys[column], lacks(column))
            df = df.withColumn(lacks(column), col(lacks(column)) | col(column).isNull())
        else:
            df = lookup_join(
                df,
                parent_df.select(column, lit(True).alias("_found")),
                keys[column],
                "left",
            )
            df = df.withColumn(lacks(column), col("_found").isNull()).drop("_found")
    return df


def _find_missing_parent_ids(
    df: DataFrame, parents: Parents, cache_fn: CacheFn
) -> Parents:
    """Return the unmatched ids of each foreign key whose parent is too big to broadcast but far smaller than ``df``."""
    return {
        column: cache_fn(
            distinct_keys(df, column).join(
                parent_df.select(column), column, "left_anti"
            )
        )
        for column, parent_df in parents.items()
        if not fits_broadcast(parent_df.select(column, lit(True)))
        and parent_df.count() * _ROWS_PER_PARENT <= df.count()
    }


def is_orphan(columns: Iterable[str], missing: Missing) -> Column:
    """Return a predicate for rows flagged as missing a parent for ``all`` or ``any`` of the given foreign keys."""
    return reduce(
        {"all": and_, "any": or_}[missing], (col(lacks(column)) for column in columns)
    )


def find_orphans(
    df: DataFrame, parents: Parents, keys: Keys, missing: Missing = "all"
) -> DataFrame:
    """Return the rows that are missing ``all`` or ``any`` of their parents."""
    flagged_df = flag_missing_parents(df, parents, keys)
    return flagged_df.filter(is_orphan(parents, missing)).select(
        *map(column_named, df.columns)
    )


def flag_names(feed: Feed) -> list[str]:
    """Return the names of the flag columns added by ``add_validation_flags``."""
    return [DUPLICATE_FLAG, *map(lacks, feed.parents)]


def add_validation_flags(
    df: DataFrame,
    feed: Feed,
    parents: Parents,
    keys: Keys,
    seen_ids_df: DataFrame | None = None,
    cache_fn: CacheFn | None = None,
) -> DataFrame:
    """Add the flags used by ``verdict``, without dropping rows. ``seen_ids_df`` holds previously processed ids.

    If ``df`` is cached, pass ``cache_fn`` from ``caching``. Duplicate and unmatched ids are then computed first from
    the id columns alone, which avoids shuffling and sorting the full rows for each check.
    """
    missing_ids = _find_missing_parent_ids(df, parents, cache_fn) if cache_fn else None
    flagged_df = flag_missing_parents(
        flag_duplicates(df, keys[feed.key], seen_ids_df, cache_fn),
        parents,
        keys,
        missing_ids,
    )
    return flagged_df.select(*map(column_named, df.columns), *flag_names(feed))


def verdict(feed: Feed, missing: Missing = "all") -> Column:
    """Classify a flagged row as ``CLEAN``, ``INVALID`` (including duplicates), or valid and unique but ``ORPHANED``.

    A valid, unique row that lacks a parent but does not count as an orphan is ``EXCLUDED``: neither clean nor rejected.
    """
    status = when(~is_valid(feed) | col(DUPLICATE_FLAG), INVALID)
    if feed.parents:
        status = status.when(is_orphan(feed.parents, missing), ORPHANED)
        status = status.when(is_orphan(feed.parents, "any"), EXCLUDED)
    return status.otherwise(CLEAN)
