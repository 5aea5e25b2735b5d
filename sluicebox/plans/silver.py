"""The silver layer: validate each new raw row once, and append it to the clean or the rejected table.

Each micro-batch is prepared, joined and written once, partitioned by verdict. That single write commits
every row's verdict, so a restart cannot put a row in both tables. The clean partition is then moved, not
copied, into the clean table. The other partitions remain as the source for the rejected table and
``readmit_orphans``. The clean and rejected tables track progress independently, so each can be refreshed alone.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from sluicebox.operators.dedup import distinct_keys, get_new_rows
from sluicebox.operators.joins import flag_matching_ids, lookup_join, union_all
from sluicebox.operators.prepare import Feed, prepare
from sluicebox.operators.pruning import prune_to_batch_keys
from sluicebox.operators.skew import fits_broadcast
from sluicebox.operators.validate import (
    CLEAN,
    ORPHANED,
    REJECTED_VERDICTS,
    EXCLUDED,
    INVALID,
    Missing,
    enforce_references,
    flag_names,
    detect_hot_ids,
    add_validation_flags,
    verdict,
)
from sluicebox.plans.feeds import CUSTOMERS, FEEDS
from sluicebox.session import caching, materialize, create_empty_df
from sluicebox.sources.csv_lines import INGEST_COLUMNS
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import SILVER, STATE, Warehouse
from sluicebox.streaming.changes import upsert_customers
from sluicebox.streaming.trigger import drain, update_table_from_stream

CURRENT_CUSTOMERS = "customer_scd1"


def drop_lineage(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop ingestion metadata, keeping the declared columns and, if the feed allows, columns added by the source."""
    return (
        raw_df.drop(*INGEST_COLUMNS)
        if feed.keeps_added_columns
        else raw_df.select(*feed.raw_columns)
    )


@dataclass(frozen=True)
class SilverFeed:
    """The silver tables of one feed in one warehouse."""

    warehouse: Warehouse
    feed: Feed

    @property
    def clean(self) -> Table:
        return self.warehouse.table(SILVER, self.feed.clean_table)

    @property
    def rejected(self) -> Table:
        return self.warehouse.table(SILVER, self.feed.rejected_table)

    @property
    def verdicts(self) -> Table:
        return self.warehouse.table(STATE, self.feed.verdict_table)

    def judge_new_rows(self, raw_stream: DataFrame, missing: Missing = "all") -> None:
        """Validate new rows in ``raw_stream`` against all previously seen ids and the current clean parent tables.

        Verdicts are final: a late duplicate does not invalidate an earlier clean row, and a late-arriving parent
        does not change an orphan's verdict.
        """
        checkpoint = self.warehouse.checkpoint(self.feed.verdict_table)
        drain(
            drop_lineage(raw_stream, self.feed),
            checkpoint,
            partial(self._judge_batch, missing=missing),
        )

    def accept(self) -> None:
        """Append to the clean table the rows that passed validation since its last refresh."""
        self.clean.take_partitions(self.verdicts, CLEAN)
        self._create_if_missing(self.clean)

    def quarantine(self) -> None:
        """Append new invalid, duplicate and orphaned rows to the rejected table, storing each distinct row once."""
        rejected_df = self.verdicts.read_partitions(
            REJECTED_VERDICTS, after_batch=self.rejected.last_batch()
        )
        if rejected_df is not None:
            new_df = get_new_rows(
                rejected_df, self.rejected.read_if_exists(), self.feed.key
            )
            self.rejected.append(new_df, self.verdicts.last_batch())
        self._create_if_missing(self.rejected)

    def readmit_orphans(self) -> None:
        """Move otherwise valid orphaned rows to the clean table if their parents are now clean.

        A row is skipped if a duplicate of its id has since arrived. This is idempotent, and because the clean
        table is written last, a rerun also completes an interrupted run.
        """
        self.accept()
        self.quarantine()
        key = self.feed.key
        pending_df = self.verdicts.read_partitions([ORPHANED, EXCLUDED])
        if pending_df is None:
            return
        with caching() as cache:
            resolved_df = cache(
                enforce_references(
                    pending_df,
                    self._parents(pending_df),
                    detect_hot_ids(pending_df, self.feed),
                )
            )
            # Few rows are resolved, so use their ids as the lookup side to avoid shuffling the full history.
            history = flag_matching_ids(
                self._clean_ids_and(INVALID),
                cache(distinct_keys(resolved_df, key)),
                key,
                "_cured",
            )
            existing_ids = distinct_keys(history.filter("_cured"), key)
            recovered_df = materialize(
                resolved_df.join(existing_ids, key, "left_anti"), "readmitted"
            )
        if not recovered_df.isEmpty():
            self.rejected.replace(
                lookup_join(
                    self.rejected.read(), recovered_df.select(key), key, "left_anti"
                )
            )
            self.clean.append(
                self.clean.read()
                .limit(0)
                .unionByName(recovered_df, allowMissingColumns=True)
            )

    def still_waiting(self, verdict: str) -> DataFrame | None:
        """Return unrecovered rows with ``verdict`` (``ORPHANED`` or ``EXCLUDED``), or None if no row ever had it."""
        key = self.feed.key
        pending_df = self.verdicts.read_partitions([verdict])
        return (
            None
            if pending_df is None
            else pending_df.join(self.clean.read().select(key), key, "left_anti")
        )

    def _judge_batch(
        self, batch_df: DataFrame, batch_id: int, missing: Missing
    ) -> None:
        if self.verdicts.holds(batch_id):
            return
        seen_ids = self._clean_ids_and(CLEAN, INVALID, ORPHANED, EXCLUDED)
        # Scans for hot keys, id ranges and invalid ids read only the typed id columns of the cached batch.
        with caching() as cache:
            df = cache(prepare(batch_df, self.feed))
            salted_keys = detect_hot_ids(df, self.feed)
            # For a small batch, a full shuffle is faster than computing its invalid ids first.
            flagged_df = add_validation_flags(
                df,
                self.feed,
                self._parents(df),
                salted_keys,
                seen_ids,
                None if fits_broadcast(df) else cache,
            )
            verdicts_df = flagged_df.withColumn(
                "_verdict", verdict(self.feed, missing)
            ).drop(*flag_names(self.feed))
            self.verdicts.append(verdicts_df, batch_id, partition_by="_verdict")

    def _parents(self, df: DataFrame) -> dict[str, DataFrame]:
        """Map each foreign key column to the clean parent ids that ``df`` may reference."""
        return {
            column: prune_to_batch_keys(
                SilverFeed(self.warehouse, FEEDS[parent]).clean.read().select(column),
                df,
                column,
            )
            for column, parent in self.feed.parents.items()
        }

    def _clean_ids_and(self, *verdicts: str) -> DataFrame | None:
        """Union the ids in the clean table and these verdict partitions. They are typed, so need no reparsing."""
        source_dfs = (
            self.clean.read_if_exists(),
            self.verdicts.read_partitions(verdicts),
        )
        id_dfs = [df.select(self.feed.key) for df in source_dfs if df is not None]
        return union_all(id_dfs) if id_dfs else None

    def _create_if_missing(self, table: Table) -> None:
        if not table.exists():
            table.append(
                prepare(
                    create_empty_df(self.warehouse.spark, self.feed.raw_schema),
                    self.feed,
                )
            )


def upsert_current_customers(warehouse: Warehouse) -> None:
    """Upsert new clean customers into the SCD Type 1 table, keeping the record with the latest signup date."""
    update_table_from_stream(
        warehouse,
        SILVER,
        CURRENT_CUSTOMERS,
        SilverFeed(warehouse, CUSTOMERS).clean.stream(),
        upsert_customers,
    )
