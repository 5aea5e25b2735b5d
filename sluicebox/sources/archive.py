"""Read the archive of all landed data and replay it into a landing directory.

Replaying an archive backfills a new environment in the original arrival order and shows the incremental
pipeline's output at each step. Rows and lines are landed exactly as archived.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from sluicebox.operators.prepare import Feed
from sluicebox.session import (
    compact_writer,
    run_in_parallel,
    scratch_folder,
    shuffle_partitions,
)
from sluicebox.sources.csv_lines import first_non_blank_line
from sluicebox.sources.files import FileSystem
from sluicebox.sources.landing import CsvFolders, FeedTables
from sluicebox.streaming.trigger import drain

_LINES_PER_PART = 500_000


@dataclass(frozen=True)
class Replay:
    """Archived input split into ``deliveries`` batches, which are moved into ``landing`` one at a time.

    ``held`` is the staging path prefix. It contains a ``{feed}`` placeholder, and the delivery number is appended.
    """

    spark: SparkSession
    held: str
    landing: CsvFolders | FeedTables
    feeds: Sequence[Feed]
    deliveries: int

    def land(self, delivery: int) -> None:
        """Move the given delivery from staging to landing, leaving earlier deliveries in place."""
        for feed in self.feeds:
            staging_dir = self.held.replace("{feed}", feed.name) + str(delivery)
            landing_dir = self.landing.path(feed)
            fs = FileSystem(self.spark, landing_dir)
            fs.make_folder(landing_dir)
            if fs.exists(staging_dir):
                fs.move(staging_dir, f"{landing_dir}/delivery-{delivery}")

    def __iter__(self) -> Iterator[int]:
        """Land each delivery in order and yield its number, starting at 1."""
        for delivery in range(1, self.deliveries + 1):
            self.land(delivery)
            yield delivery


@dataclass(frozen=True)
class Archive:
    """A directory of archived Parquet tables. Only the tables that a job reads need to exist.

    * ``<feed>_feed``: the feed's rows as strings, with ``file_name`` and ``landed_at``
    * ``landing_lines``: CSV files as ``file_path`` (``<feed>/<name>``), ``line_no``, ``line_text`` and ``landed_at``
    * ``access_list``: the ``email`` of each user authorized to view customer email addresses
    """

    spark: SparkSession
    folder: str

    @property
    def feed_tables(self) -> FeedTables:
        """The archived feed tables, read in place as a single delivery."""
        return FeedTables(f"{self.folder}/{{feed}}_feed.parquet")

    def feed(self, feed: Feed) -> DataFrame:
        """Read all archived rows of a feed."""
        return self.feed_tables.read(self.spark, feed)

    def lines(self) -> DataFrame:
        """Read the lines of all archived CSV files."""
        schema = "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz"
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/landing_lines.parquet"
        )

    def arrivals(self) -> DataFrame:
        """Return the ``feed``, ``file_name`` and ``landed_at`` of each archived CSV file."""
        files_df = (
            self.lines().groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
        )
        return files_df.select(_feed_name(), _file_name(), "landed_at")

    def allow_list(self) -> DataFrame:
        """Read the users authorized to view customer email addresses."""
        return self.spark.read.schema("email string").parquet(
            f"{self.folder}/access_list.parquet"
        )

    def replay_rows(self, feeds: Iterable[Feed], cutoffs: Sequence[str] = ()) -> Replay:
        """Stage feed rows for replay: one delivery per exclusive ``landed_at`` cutoff, plus one for the remainder."""
        feeds = list(feeds)
        replay_dir = scratch_folder(self.spark, "replay")

        def stage_feed(feed: Feed) -> None:
            def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
                compact_writer(batch_df).parquet(
                    f"{replay_dir}/held/{feed.name}",
                    mode="append",
                    partitionBy="delivery",
                )

            # A micro-batch write keeps one file open per delivery, whereas a batch write would sort the whole feed.
            stream_df = self.feed_tables.stream(self.spark, feed).withColumn(
                "delivery", _delivery_no(cutoffs)
            )
            drain(stream_df, f"{replay_dir}/checkpoints/{feed.name}", write_batch)

        run_in_parallel(self.spark, stage_feed, feeds)
        landing = FeedTables(f"{replay_dir}/landing/{{feed}}")
        return Replay(
            self.spark,
            f"{replay_dir}/held/{{feed}}/delivery=",
            landing,
            feeds,
            len(cutoffs) + 1,
        )

    def replay_files(
        self, feeds: Iterable[Feed], cutoffs: Sequence[str] = ()
    ) -> Replay:
        """Stage archived CSV files for replay, split into deliveries as in ``replay_rows``.

        Large files are written in parallel as a directory of part files.
        """
        feeds, replay_dir = list(feeds), scratch_folder(self.spark, "replay")
        lines_df = split_into_parts(
            self.lines().filter(_feed_name().isin([feed.name for feed in feeds]))
        )
        partition_cols = ["delivery", "file_name", "part"]
        # No partition column may be a constant, or Spark would re-sort on write by the partition columns only.
        delivery = concat_ws("-", _feed_name(), _delivery_no(cutoffs))
        labeled_df = lines_df.withColumns(
            {"delivery": delivery, "file_name": _file_name()}
        )
        sorted_df = labeled_df.sortWithinPartitions(*partition_cols, "line_no").select(
            *partition_cols, "line_text"
        )
        sorted_df.write.partitionBy(*partition_cols).text(f"{replay_dir}/held")
        landing = CsvFolders(f"{replay_dir}/landing/{{feed}}")
        return Replay(
            self.spark,
            f"{replay_dir}/held/delivery={{feed}}-",
            landing,
            feeds,
            len(cutoffs) + 1,
        )

    def restore_files(self, feeds: Iterable[Feed]) -> CsvFolders:
        """Restore all archived CSV files for the given feeds and return their landing directories."""
        replay = self.replay_files(feeds)
        replay.land(1)
        return replay.landing


def split_into_parts(lines_df: DataFrame) -> DataFrame:
    """Assign each archived line to a ``part`` of its file. Sorted by ``line_no``, each part is a CSV with a header.

    Each part goes to a single partition. File-level aggregation only processes one row per part. All lines of a
    file get its earliest ``landed_at``.
    """
    num_partitions = shuffle_partitions(lines_df.sparkSession)
    lines_df = lines_df.withColumn("part", floor(col("line_no") / _LINES_PER_PART))
    parts_df = lines_df.groupBy("file_path", "part").agg(
        F.min("landed_at").alias("landed_at"),
        F.min("line_no").alias("opening"),
        first_non_blank_line().alias("header"),
    )
    file_window = Window.partitionBy("file_path")
    parts_df = parts_df.withColumns(
        {name: F.min(name).over(file_window) for name in ("landed_at", "header")}
    )

    joined_df = (
        lines_df.drop("landed_at")
        .repartition(num_partitions, "file_path", "part")
        .join(parts_df, ["file_path", "part"], "left")
    )
    line = struct("line_no", "line_text")
    needs_header = (col("line_no") == col("opening")) & (
        col("line_no") > col("header.line_no")
    )
    with_header = when(needs_header, array("header", line)).otherwise(array(line))
    return joined_df.select("file_path", "part", "landed_at", inline(with_header))


def _feed_name() -> Column:
    return substring_index("file_path", "/", 1).alias("feed")


def _file_name() -> Column:
    return substring_index("file_path", "/", -1).alias("file_name")


def _delivery_no(cutoffs: Sequence[str]) -> Column:
    """Return the row's delivery number: 1 plus the number of cutoffs at or before its ``landed_at``."""
    cutoff_flags = (
        (col("landed_at") >= lit(cutoff).cast("timestamp_ntz")).cast("int")
        for cutoff in cutoffs
    )
    return sum(cutoff_flags, lit(1))
