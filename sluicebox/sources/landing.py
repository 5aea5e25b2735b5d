"""Landing sources that incrementally ingest feed files into bronze tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from sluicebox.operators.prepare import Feed
from sluicebox.session import cached
from sluicebox.sources.csv_lines import (
    parse_by_header,
    evolve_schema,
    file_headers,
    header_names,
)
from sluicebox.sources.files import file_stream
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import BRONZE, STATE, Warehouse
from sluicebox.streaming.trigger import append_stream, update_table_from_stream

_PARTS_FOLDER = "/file_name="


@dataclass(frozen=True)
class Landing(ABC):
    """Base landing source. ``{feed}`` in ``location`` resolves to the feed name or its override in ``renamed``."""

    location: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def path(self, feed: Feed) -> str:
        return self.location.replace("{feed}", self.renamed.get(feed.name, feed.name))

    @abstractmethod
    def ingest(self, feed: Feed, warehouse: Warehouse) -> None:
        """Append files that have not been ingested yet to the feed's bronze table."""


@dataclass(frozen=True)
class CsvFolders(Landing):
    """Landing source with one directory of incoming CSV files per feed, each with a header row.

    Headers may vary in order and case, and may have missing or extra columns. Extra columns are added
    permanently to the bronze schema. A very large file may be delivered as a ``file_name=<name>`` directory of
    part files that each start with the header. Every ingested file is recorded in the feed's ``file_ledger``.
    """

    files_per_batch: int = 10_000

    def ingest(self, feed: Feed, warehouse: Warehouse) -> None:
        def ingest_batch(
            raw_table: Table, lines_df: DataFrame, batch_no: int | None
        ) -> None:
            known_columns = (
                header_names(raw_table.read())
                if raw_table.exists()
                else feed.raw_columns
            )
            # Headers must be collected before lines can be parsed. Cache to avoid reading the files twice.
            with cached(
                lines_df.withColumn("turn", monotonically_increasing_id())
            ) as numbered_df:
                bronze_df, ledger_df = _parse_batch(numbered_df, known_columns)
                file_ledger(warehouse, feed).append(ledger_df, batch_no)
                raw_table.append(bronze_df, batch_no)

        reader = file_stream(warehouse.spark).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        stream_df = reader.text(self.path(feed)).select(
            col("value").alias("line_text"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_modification_time",
        )
        update_table_from_stream(
            warehouse, BRONZE, feed.raw_table, stream_df, ingest_batch
        )


@dataclass(frozen=True)
class FeedTables(Landing):
    """Landing source with a Parquet file or directory per feed: string columns, ``file_name`` and ``landed_at``."""

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read all landed rows as a batch DataFrame."""
        return spark.read.schema(self._schema(feed)).parquet(
            self.path(feed), recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        return file_stream(spark).schema(self._schema(feed)).parquet(self.path(feed))

    def ingest(self, feed: Feed, warehouse: Warehouse) -> None:
        lineage = {
            "file_path": col("_metadata.file_path"),
            "file_timestamp": current_timestamp(),
        }
        append_stream(
            warehouse,
            BRONZE,
            feed.raw_table,
            self.stream(warehouse.spark, feed).withColumns(lineage),
        )

    @staticmethod
    def _schema(feed: Feed) -> StructType:
        return feed.raw_schema.add("file_name", StringType()).add(
            "landed_at", TimestampNTZType()
        )


def file_ledger(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that records the lineage and ``header`` of each ingested CSV file or part file."""
    return warehouse.table(STATE, f"{feed.name}_files")


def add_lineage(files_df: DataFrame) -> DataFrame:
    """Add a ``lineage`` struct with the delivered file's name, path, ingestion time and landing time."""
    path = regexp_replace("file_path", f"({_PARTS_FOLDER}[^/]*)/.*", "$1")
    name = _unescape(substring_index(path, "/", -1))
    name = when(
        path.contains(_PARTS_FOLDER), _unescape(substring_index(name, "=", -1))
    ).otherwise(name)
    lineage = struct(
        name.alias("file_name"),
        path.alias("file_path"),
        current_timestamp().alias("file_timestamp"),
        convert_timezone(None, lit("UTC"), "file_modification_time").alias("landed_at"),
    )
    return files_df.withColumn("lineage", lineage).drop("file_modification_time")


def _parse_batch(
    batch_df: DataFrame, known_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse a micro-batch of CSV lines into bronze rows and file ledger rows."""
    # Large files are split across tasks, so lines are ordered by block offset and position within the task.
    # A micro-batch always has the same tasks, so line numbers are deterministic across retries.
    lines_df = batch_df.withColumn("line_no", struct("file_block_start", "turn"))
    # One row per file, so at most ``files_per_batch`` rows are collected to the driver.
    headers_arrow = add_lineage(
        file_headers(lines_df, "file_modification_time")
    ).toArrow()
    headers_df = batch_df.sparkSession.createDataFrame(headers_arrow)
    columns = evolve_schema(
        known_columns, headers_arrow["header"].drop_null().to_pylist()
    )
    return parse_by_header(
        lines_df, headers_df, columns, "lineage.*"
    ), headers_df.select("lineage.*", "header").coalesce(1)


def _unescape(segment: Column) -> Column:
    return coalesce(try_url_decode(replace(segment, lit("+"), lit("%2B"))), segment)
