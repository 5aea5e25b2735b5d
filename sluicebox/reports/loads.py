"""Load audit reports for a warehouse: file lineage, schema drift and row count reconciliation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
)

from sluicebox.functions.text import column_named
from sluicebox.operators.joins import union_all
from sluicebox.operators.prepare import Feed
from sluicebox.operators.validate import ORPHANED, EXCLUDED, INVALID
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.silver import SilverFeed
from sluicebox.reports.common import union_feeds
from sluicebox.sources.csv_lines import (
    RESCUED_DATA_COLUMN,
    data_lines,
    file_headers,
    header_names,
    has_field_count_mismatch,
    stored_name,
)
from sluicebox.sources.landing import file_ledger
from sluicebox.sources.tables import stored_in_update
from sluicebox.sources.warehouse import BRONZE, SILVER, Warehouse


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per loaded CSV file, with its ``header``, ``landed_at`` and the ``update_no`` that loaded it."""

    def read_ledger(feed: Feed) -> DataFrame:
        ledger = file_ledger(warehouse, feed).read(as_of=warehouse.finished_updates)
        return ledger.withColumn("update_no", stored_in_update())

    by_file = union_feeds(read_ledger).groupBy("feed", "file_path", "file_name")
    return by_file.agg(
        *(F.min(name).alias(name) for name in ("header", "landed_at", "update_no"))
    )


def file_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each loaded file's update number and actual bronze row counts, which would reveal a duplicate load."""
    ingest_metadata = union_feeds(
        lambda feed: warehouse.read(BRONZE, feed.raw_table).select(
            "file_path", RESCUED_DATA_COLUMN
        )
    )
    counts = ingest_metadata.groupBy("file_path").agg(
        count("*").alias("loaded_rows"),
        count(RESCUED_DATA_COLUMN).alias("rescued_rows"),
    )
    files = loaded_files(warehouse).join(counts, "file_path", "left")
    return files.select(
        "feed", "file_name", "update_no", "loaded_rows", "rescued_rows"
    ).fillna(0)


def column_history(
    warehouse: Warehouse, arrivals: DataFrame | None = None
) -> DataFrame:
    """For each feed and header column, report the first file containing it, its file counts and its non-null count.

    Files are ordered by modification time. Pass ``arrivals`` (``feed``, ``file_name``, ``landed_at``) if they
    were restored from an archive and have lost their original timestamps.
    """

    def count_non_nulls(feed: Feed) -> DataFrame:
        raw_df = warehouse.read(BRONZE, feed.raw_table)
        counts = (
            struct(
                lit(name).alias("column_name"),
                count(column_named(stored_name(name))).alias("filled_rows"),
            )
            for name in header_names(raw_df)
        )
        return raw_df.agg(array(*counts).alias("counts")).select(inline("counts"))

    files = loaded_files(warehouse).filter("header IS NOT NULL")
    if arrivals is not None:
        files = files.drop("landed_at").join(arrivals, ["feed", "file_name"])
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    feed_stats = files.groupBy("feed").agg(
        earliest_file.alias("opening_file"), count("header").alias("files")
    )
    file_columns = files.withColumn("column_name", explode(array_distinct("header")))
    column_stats = file_columns.groupBy("feed", "column_name").agg(
        earliest_file.alias("first"), count("*").alias("files_with")
    )
    column_stats = column_stats.join(feed_stats, "feed").join(
        union_feeds(count_non_nulls), ["feed", "column_name"]
    )
    return column_stats.select(
        "feed",
        "column_name",
        concat_ws("/", "feed", "first").alias("first_file"),
        (col("first") != col("opening_file")).alias("is_added"),
        "files_with",
        (col("files") - col("files_with")).alias("files_without"),
        "filled_rows",
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return archived lines whose field count differs from the header's, with locations so the sender can fix them."""
    malformed_df = data_lines(lines, file_headers(lines)).filter(
        has_field_count_mismatch()
    )
    return malformed_df.select(
        "file_path",
        "line_no",
        "header_fields",
        size("fields").alias("line_fields"),
        col("line_text").alias("rescued_data"),
    )


def row_accounts(
    warehouse: Warehouse, raw: Callable[[Feed], DataFrame] | None = None
) -> DataFrame:
    """Reconcile each feed's raw row count with its clean, rejected, collapsed (deduplicated rejects) and lost rows.

    Lost rows are orders excluded because exactly one parent is missing. Each count comes from the table
    that stores those rows; raw rows are counted in bronze unless ``raw`` is provided.
    """
    raw = raw or WholeFeeds.of(warehouse).raw

    def label_rows(feed: Feed) -> DataFrame:
        silver = SilverFeed(warehouse, feed)
        dfs_by_status = {
            "raw": raw(feed),
            "clean": silver.clean.read(),
            "rejected": silver.rejected.read(),
            "unsound": silver.verdicts.read_partitions([INVALID]),
            "orphaned": silver.still_waiting(ORPHANED),
            "lost": silver.still_waiting(EXCLUDED),
        }
        # An uncounted placeholder row ensures that an empty feed still appears in the report.
        placeholder_df = warehouse.spark.range(1, numPartitions=1).select(
            lit("").alias("place")
        )
        labelled_dfs = (
            df.select(lit(status).alias("place"))
            for status, df in dfs_by_status.items()
            if df is not None
        )
        return union_all([*labelled_dfs, placeholder_df])

    def count_rows(status: str) -> Column:
        return count_if(col("place") == status)

    by_feed = union_feeds(label_rows).groupBy("feed")
    return by_feed.agg(
        count_rows("raw").alias("raw_rows"),
        count_rows("clean").alias("clean_rows"),
        count_rows("rejected").alias("rejected_rows"),
        (count_rows("unsound") + count_rows("orphaned") - count_rows("rejected")).alias(
            "collapsed_rows"
        ),
        count_rows("lost").alias("lost_rows"),
    )


def clean_id_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the ids that are clean in only one of two warehouses, labelled ``dropped`` or ``gained``.

    Ids are compared as 64-bit bitmaps, so each task pre-aggregates adjacent ids into one row before the shuffle.
    """

    def encode_clean_ids(warehouse: Warehouse, bitmap_column: str) -> DataFrame:
        ids = union_feeds(
            lambda feed: warehouse.read(SILVER, feed.clean_table).select(
                col(feed.key).alias("id")
            )
        )
        return ids.selectExpr(
            "feed",
            "shiftright(id, 6) AS word",
            f"shiftleft(1L, int(id & 63)) AS {bitmap_column}",
        )

    encoded_ids = (
        encode_clean_ids(before, "old")
        .unionByName(encode_clean_ids(after, "new"), allowMissingColumns=True)
        .fillna(0)
    )
    bitmaps = encoded_ids.groupBy("feed", "word").agg(
        bit_or("old").alias("old"), bit_or("new").alias("new")
    )
    bits = bitmaps.filter("old != new").withColumn(
        "bit", explode(sequence(lit(0), lit(63)))
    )
    return bits.filter("getbit(old ^ new, bit) = 1").selectExpr(
        "feed",
        "shiftleft(word, 6) + bit AS id",
        "if(getbit(old, bit) = 1, 'dropped', 'gained') AS change",
    )
