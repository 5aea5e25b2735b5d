"""End-to-end pipeline runs: full, incremental, restarted, selective and per environment."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from sluicebox.jobs.common import ANALYST, UPDATE_CUTOFFS, build, open_warehouse
from sluicebox.operators.joins import union_all
from sluicebox.plans.datasets import KPIS, with_upstream
from sluicebox.plans.feeds import FEEDS
from sluicebox.plans.pipeline import Pipeline
from sluicebox.reports.loads import clean_id_changes, row_accounts
from sluicebox.reports.totals import control_totals, kpi_sheet
from sluicebox.session import run_in_parallel, scratch_folder
from sluicebox.sources.archive import Archive
from sluicebox.sources.files import FileSystem
from sluicebox.sources.landing import FeedTables
from sluicebox.sources.warehouse import Warehouse

_SILVER_TABLES = [
    name for feed in FEEDS.values() for name in (feed.clean_table, feed.rejected_table)
]


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all 26 datasets from four folders of CSV files in one update, and return their control totals."""
    archive = Archive(spark, data_dir)
    landing = archive.restore_files(FEEDS.values())
    pipeline = Pipeline(
        open_warehouse(spark, root), landing, archive.allow_list(), ANALYST
    )
    pipeline.full_refresh()
    return control_totals(pipeline.warehouse).drop("update_no")


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three updates that each process only newly landed rows, and return the control totals after each."""
    archive = Archive(spark, data_dir)
    replay = archive.replay_rows(FEEDS.values(), UPDATE_CUTOFFS)
    pipeline = Pipeline(
        open_warehouse(spark), replay.landing, archive.allow_list(), ANALYST
    )
    update_numbers = [pipeline.update() for _ in replay]
    return control_totals(pipeline.warehouse, update_numbers).drop("layer")


class UpdateStopped(Exception):
    """Raised to deliberately interrupt an update."""


def restart_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "orders_clean"
) -> DataFrame:
    """Simulate failure recovery: interrupt the second of three updates, restart it, and end with a no-op run.

    Each run uses a new ``Pipeline`` that relies only on persisted state. The control totals after the ``restarted``
    update, the ``final`` update and the ``idle`` run (no new files) must match those of an uninterrupted pipeline.
    """
    archive = Archive(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    replay = archive.replay_files(FEEDS.values(), UPDATE_CUTOFFS)

    def create_pipeline() -> Pipeline:
        return Pipeline(
            Warehouse(spark, root, named=False),
            replay.landing,
            archive.allow_list(),
            ANALYST,
        )

    def inject_failure(dataset: str) -> None:
        if dataset == stop_after:
            raise UpdateStopped

    for batch_no in replay:
        if batch_no == 2:
            with suppress(UpdateStopped):
                create_pipeline().update(on_stored=inject_failure)
        create_pipeline().update()
    create_pipeline().update()

    stage = element_at(
        lit(["first", "restarted", "final", "idle"]), col("update_no")
    ).alias("stage")
    return control_totals(Warehouse(spark, root), [2, 3, 4]).select(
        stage, "dataset", "row_count", "total"
    )


def selective_refresh(
    spark: SparkSession,
    data_dir: str,
    datasets: tuple[str, ...] = (
        "total_orders",
        "fact_orders",
        "orders_clean",
        "orders_raw",
    ),
) -> DataFrame:
    """Build all datasets from the first batch, then update only ``datasets`` once the remaining data has landed."""
    archive = Archive(spark, data_dir)
    replay = archive.replay_rows(FEEDS.values(), UPDATE_CUTOFFS[:1])
    pipeline = Pipeline(
        open_warehouse(spark), replay.landing, archive.allow_list(), ANALYST
    )
    for batch_no in replay:
        pipeline.update(only=None if batch_no == 1 else datasets)
    is_refreshed = col("dataset").isin(*datasets).alias("refreshed")
    return control_totals(pipeline.warehouse).select(
        "dataset", is_refreshed, "row_count", "total"
    )


def rebuild_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental updates and a full refresh, and list the clean ids that the refresh removes or adds.

    An id is removed if a duplicate arrived after it was accepted, and added if its parent arrived after
    it was rejected. The result shows how far the incremental tables have drifted from a full rebuild.
    """
    replay = Archive(spark, data_dir).replay_rows(FEEDS.values(), UPDATE_CUTOFFS)
    incremental_warehouse = open_warehouse(spark)
    pipeline = Pipeline(
        incremental_warehouse, replay.landing, datasets=with_upstream(_SILVER_TABLES)
    )
    for _ in replay:
        pipeline.update()
    pipeline.full_refresh()
    return clean_id_changes(incremental_warehouse, pipeline.warehouse)


def environment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in parallel for prod (feed tables), uat (CSV files) and dev (empty landing folders)."""
    archive = Archive(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    for name in FEEDS:
        FileSystem(spark, root).make_folder(f"{root}/dev/landing/{name}")
    landing_factories = {
        "dev": lambda: FeedTables(f"{root}/dev/landing/{{feed}}"),
        "uat": lambda: archive.restore_files(FEEDS.values()),
        "prod": lambda: archive.feed_tables,
    }

    def run_pipeline(environment: str) -> DataFrame:
        warehouse = Warehouse(spark, root, environment, named=False)
        Pipeline(
            warehouse, landing_factories[environment](), archive.allow_list(), ANALYST
        ).update()
        totals_df = control_totals(warehouse)
        return totals_df.select(
            lit(environment).alias("environment"), "dataset", "row_count", "total"
        )

    return union_all(run_in_parallel(spark, run_pipeline, landing_factories))


def silver_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the clean and rejected tables of all four feeds, and reconcile row counts against the raw data."""
    pipeline = build(spark, data_dir, *_SILVER_TABLES, root=root)
    return row_accounts(pipeline.warehouse, Archive(spark, data_dir).feed)


def gold_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the star schema and the eight KPIs from one snapshot of the clean tables, and return a KPI summary."""
    return kpi_sheet(build(spark, data_dir, "dim_customer", *KPIS, root=root).warehouse)
