"""Batch validation stages over entire feeds, as lazy query plans that persist nothing.

The results match a full refresh. Because the stages form a single plan, Spark reads and parses only the
columns a metric needs, which makes this the cheap way to run an ad hoc query on raw data.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from sluicebox.operators.prepare import Feed, prepare
from sluicebox.operators.validate import (
    Keys,
    Parents,
    enforce_references,
    detect_hot_ids,
    add_validation_flags,
    filter_valid_unique,
)
from sluicebox.plans.feeds import FEEDS
from sluicebox.sources.warehouse import BRONZE, Warehouse


@dataclass
class WholeFeeds:
    """Lazy validation stages. ``raw`` is called on demand to load a full feed with ``file_name`` and ``landed_at``."""

    raw: Callable[[Feed], DataFrame]
    _prepared: dict[str, DataFrame] = field(default_factory=dict, init=False)
    _keys: dict[str, Keys] = field(default_factory=dict, init=False)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "WholeFeeds":
        """Create an instance that reads all rows from the warehouse's bronze tables."""
        return cls(
            lambda feed: warehouse.read(BRONZE, feed.raw_table).select(
                *feed.raw_columns, "file_name", "landed_at"
            )
        )

    def prepared(self, feed: Feed) -> DataFrame:
        """Return all rows, typed and normalised, with ``file_name`` and ``landed_at``."""
        if feed.name not in self._prepared:
            self._prepared[feed.name] = prepare(self.raw(feed), feed)
        return self._prepared[feed.name]

    def keys(self, feed: Feed) -> Keys:
        """Return the feed's hot ids, sampled once. They can be reused to join any subset of its rows."""
        if feed.name not in self._keys:
            self._keys[feed.name] = detect_hot_ids(self.prepared(feed), feed)
        return self._keys[feed.name]

    def sound(self, feed: Feed) -> DataFrame:
        """Return the valid rows with a unique primary key, without checking referential integrity."""
        return filter_valid_unique(self.prepared(feed), feed, self.keys(feed))

    def clean(self, feed: Feed) -> DataFrame:
        """Return the rows that belong in the feed's clean table."""
        return enforce_references(
            self.sound(feed).select(*feed.columns), self.parents(feed), self.keys(feed)
        )

    def parents(self, feed: Feed) -> Parents:
        """Return the clean parent rows for each foreign key column."""
        return {
            column: self.clean(FEEDS[parent]) for column, parent in feed.parents.items()
        }

    def judged(self, feed: Feed, parents: Parents | None = None) -> DataFrame:
        """Return all rows with the flags from ``add_validation_flags``. Pass ``parents`` if already computed."""
        return add_validation_flags(
            self.prepared(feed), feed, parents or self.parents(feed), self.keys(feed)
        )
