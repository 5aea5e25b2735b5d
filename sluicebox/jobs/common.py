"""Shared job settings and setup helpers."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.prepare import Feed
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.datasets import DATASETS, with_upstream
from sluicebox.plans.feeds import FEEDS
from sluicebox.plans.pipeline import Pipeline
from sluicebox.plans.star import FeedStar
from sluicebox.session import scratch_folder
from sluicebox.sources.archive import Archive
from sluicebox.sources.landing import FeedTables
from sluicebox.sources.warehouse import BRONZE, GOLD, Warehouse

# Incremental jobs replay the archive in three updates: the data that landed before each cutoff date, then the rest.
UPDATE_CUTOFFS = ("2025-01-01", "2025-04-01")

# Users for the email masking jobs. The analyst also refreshes the pipeline.
ANALYST = "analyst@staff.example.com"
AUDITOR = "auditor@staff.example.com"


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``, or create a scratch warehouse whose tables are not registered in the catalog."""
    return Warehouse(
        spark, root or scratch_folder(spark, "warehouse"), named=bool(root)
    )


def load_full_feeds(spark: SparkSession, data_dir: str) -> WholeFeeds:
    """Load the archive's feed tables, validated as a single batch."""
    return WholeFeeds(Archive(spark, data_dir).feed)


def load_feed_star(spark: SparkSession, data_dir: str) -> FeedStar:
    """Build the star schema from the archive's feed tables."""
    return FeedStar(load_full_feeds(spark, data_dir))


def publish(
    name: str, df: DataFrame, root: str | None = None, layer: str = GOLD
) -> DataFrame:
    """Overwrite the named table with ``df`` and return the stored rows."""
    warehouse = open_warehouse(df.sparkSession, root)
    with warehouse.update():
        warehouse.table(layer, name).replace(df)
    return warehouse.read(layer, name)


def get_upstream_feeds(datasets: Sequence[str]) -> list[Feed]:
    """Return the feeds that the named datasets depend on."""
    return [
        feed for feed in FEEDS.values() if feed.raw_table in with_upstream(datasets)
    ]


def create_pipeline(
    warehouse: Warehouse, feeds: FeedTables, *datasets: str
) -> Pipeline:
    """Create a pipeline for the datasets and their dependencies, streaming the feed tables in place as bronze."""
    required_datasets = [
        name for name in with_upstream(datasets) if DATASETS[name].layer != BRONZE
    ]
    return Pipeline(warehouse, feeds, datasets=required_datasets)


def build(
    spark: SparkSession, data_dir: str, *datasets: str, root: str | None = None
) -> Pipeline:
    """Build the named datasets from the full feeds in a single update."""
    pipeline = create_pipeline(
        open_warehouse(spark, root), Archive(spark, data_dir).feed_tables, *datasets
    )
    pipeline.update()
    return pipeline


def build_table(
    spark: SparkSession, data_dir: str, dataset: str, root: str | None = None
) -> DataFrame:
    """Build one dataset from the full feeds and return its stored rows."""
    return build(spark, data_dir, dataset, root=root).read(dataset)


def build_incrementally(
    spark: SparkSession, data_dir: str, *datasets: str
) -> Iterator[Pipeline]:
    """Build the named datasets in three incremental updates, yielding the pipeline after each."""
    replay = Archive(spark, data_dir).replay_rows(
        get_upstream_feeds(datasets), UPDATE_CUTOFFS
    )
    pipeline = create_pipeline(open_warehouse(spark), replay.landing, *datasets)
    for _ in replay:
        pipeline.update()
        yield pipeline
