"""Ingest archived CSV files into bronze tables, and report on schema drift, malformed lines and lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.jobs.common import UPDATE_CUTOFFS, get_upstream_feeds, open_warehouse
from sluicebox.operators.prepare import Feed
from sluicebox.plans.datasets import with_upstream
from sluicebox.plans.feeds import CUSTOMERS, FEEDS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.plans.pipeline import Pipeline
from sluicebox.reports import loads
from sluicebox.sources.archive import Archive
from sluicebox.sources.csv_lines import RESCUED_DATA_COLUMN, added_values

_RAW_TABLES = [feed.raw_table for feed in FEEDS.values()]


def _build_from_files(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str],
    cutoffs: Sequence[str] = (),
) -> Pipeline:
    replay = Archive(spark, data_dir).replay_files(
        get_upstream_feeds(datasets), cutoffs
    )
    pipeline = Pipeline(
        open_warehouse(spark), replay.landing, datasets=with_upstream(datasets)
    )
    for _ in replay:
        pipeline.update()
    return pipeline


def _load_bronze_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return the stored bronze rows with a fixed schema, combining any extra source columns into one."""
    raw_df = _build_from_files(spark, data_dir, [feed.raw_table]).read(feed.raw_table)
    extra_values = added_values(raw_df, feed.raw_columns).alias("added_values")
    return raw_df.select(
        *feed.raw_columns,
        extra_values,
        col(RESCUED_DATA_COLUMN).alias("rescued_data"),
        "file_name"
    )


def customers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each customer file into bronze once, as strings, with lineage, extra columns and rescued data."""
    return _load_bronze_rows(spark, data_dir, CUSTOMERS)


def products_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each product file into bronze once, as strings, with lineage, extra columns and rescued data."""
    return _load_bronze_rows(spark, data_dir, PRODUCTS)


def orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order file into bronze once, as strings, with lineage, extra columns and rescued data."""
    return _load_bronze_rows(spark, data_dir, ORDERS)


def payments_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each payment file into bronze once, as strings, with lineage, extra columns and rescued data."""
    return _load_bronze_rows(spark, data_dir, PAYMENTS)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files over two runs, evolving the stored schema in the second, and report schema drift."""
    pipeline = _build_from_files(spark, data_dir, _RAW_TABLES, UPDATE_CUTOFFS[:1])
    return loads.column_history(pipeline.warehouse, Archive(spark, data_dir).arrivals())


def rescue_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that does not match its file's header, so that it can be fixed at the source."""
    return loads.malformed_lines(Archive(spark, data_dir).lines())


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four landing directories over three updates, and show that each file was loaded exactly once."""
    return loads.file_lineage(
        _build_from_files(spark, data_dir, _RAW_TABLES, UPDATE_CUTOFFS).warehouse
    )


def orders_clean_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean orders table from CSV files, preserving columns that the source added later."""
    clean_df = _build_from_files(spark, data_dir, [ORDERS.clean_table]).read(
        ORDERS.clean_table
    )
    return clean_df.select(
        *ORDERS.columns, added_values(clean_df, ORDERS.columns).alias("added_values")
    )
