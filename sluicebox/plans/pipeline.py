"""Run the retail pipeline: triggered updates, selective and full refreshes, and reprocessing of orphaned rows."""

import logging
import time
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from sluicebox.operators.prepare import Feed
from sluicebox.operators.validate import Missing
from sluicebox.plans.datasets import DATASETS, PUBLISHED, Dataset
from sluicebox.plans.feeds import FEEDS
from sluicebox.plans.kpis import PUBLISHED_SUCCESS_LABEL
from sluicebox.plans.silver import SilverFeed
from sluicebox.sources.landing import FeedTables, Landing
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import STATE, Warehouse

_log = logging.getLogger(__name__)

OnStored = Callable[[str], None]


@dataclass
class Pipeline:
    """Loads the feeds in ``landing`` into the datasets of ``warehouse``. All progress is stored in the warehouse.

    * ``allow_list`` and ``user``: ``masked_customers`` shows unmasked emails only if the user is on the allow
      list. They default to the environment's stored allow list and the session user.
    * ``success_label``: the payment status that ``payment_success_rate`` counts.
    * ``reject_if_missing``: whether a valid order is quarantined when ``all`` or ``any`` of its parents are missing.
    * ``datasets``: the datasets this environment maintains. If the feeds land as ``FeedTables``, the bronze
      datasets may be omitted, in which case silver reads the feeds directly.
    """

    warehouse: Warehouse
    landing: Landing
    allow_list: DataFrame | None = None
    user: str | None = None
    success_label: str = PUBLISHED_SUCCESS_LABEL
    reject_if_missing: Missing = "all"
    datasets: Collection[str] = PUBLISHED

    def table(self, name: str) -> Table:
        """Return the table that stores a dataset."""
        return self.warehouse.table(DATASETS[name].layer, name)

    def read(self, name: str) -> DataFrame:
        """Read a stored dataset."""
        return self.table(name).read()

    def raw_stream(self, feed: Feed) -> DataFrame:
        """Return a streaming DataFrame of a feed's raw rows."""
        if feed.raw_table not in self.datasets and isinstance(self.landing, FeedTables):
            return self.landing.stream(self.warehouse.spark, feed)
        return self.table(feed.raw_table).stream()

    def update(
        self, only: Iterable[str] | None = None, on_stored: OnStored | None = None
    ) -> int:
        """Incrementally update all datasets, or ``only`` those named, with data that arrived since the last update.

        Each dataset starts as soon as its inputs are written, and ``on_stored`` is called with its name when done.
        Unselected datasets are unchanged and catch up on their next refresh. If a dataset fails, its downstream
        datasets are skipped; rerunning the update resumes it without losing or duplicating rows.
        Returns the update number.
        """
        datasets = self._select(self.datasets if only is None else only)
        futures: dict[str, Future] = {}
        with self.warehouse.update() as update_no, ThreadPoolExecutor(
            len(DATASETS)
        ) as pool:
            for dataset in datasets:
                upstream_futures = [
                    futures[name] for name in dataset.inputs if name in futures
                ]
                refresh = inheritable_thread_target(self.warehouse.spark)(self._refresh)
                futures[dataset.name] = pool.submit(
                    refresh, dataset, upstream_futures, on_stored
                )
            for future in futures.values():
                future.result()
        return update_no

    def full_refresh(self, on_stored: OnStored | None = None) -> None:
        """Rebuild all tables and checkpoints from scratch, processing all landed data in a single update.

        Readers see the old tables until the new ones are complete. Later updates continue from the new tables.
        """
        new_pipeline = replace(self, warehouse=self.warehouse.next_generation())
        new_pipeline.update(on_stored=on_stored)
        self.warehouse = new_pipeline.warehouse

    def readmit_orphans(self) -> int:
        """Reprocess orphaned orders, then payments, whose parents arrived late. Returns the update number.

        The recovered rows reach gold on the next update.
        """
        with self.warehouse.update() as update_no:
            for feed in FEEDS.values():
                if feed.parents and feed.clean_table in self.datasets:
                    SilverFeed(self.warehouse, feed).readmit_orphans()
        return update_no

    def _select(self, names: Iterable[str]) -> list[Dataset]:
        """Return the named datasets and the state tables they read, in dependency order."""
        names = set(names)
        if unknown := sorted(
            name for name in names if name not in PUBLISHED or name not in self.datasets
        ):
            raise ValueError(f"not datasets of this pipeline: {', '.join(unknown)}")
        names |= {
            source
            for name in names
            for source in DATASETS[name].inputs
            if DATASETS[source].layer == STATE
        }
        return [dataset for dataset in DATASETS.values() if dataset.name in names]

    def _refresh(
        self,
        dataset: Dataset,
        upstream_futures: list[Future],
        on_stored: OnStored | None,
    ) -> None:
        for future in upstream_futures:
            future.result()
        qualified_name = f"{self.warehouse.environment}.{dataset.layer}.{dataset.name}"
        start_time = time.monotonic()
        self.warehouse.spark.sparkContext.setJobDescription(qualified_name)
        dataset.refresh(self)
        _log.info("stored %s in %.1f s", qualified_name, time.monotonic() - start_time)
        if on_stored and dataset.layer != STATE:
            on_stored(dataset.name)
