"""Tests for replaying archived rows."""

from datetime import datetime

from pyspark.sql import DataFrameWriter

from sluicebox.plans.feeds import ORDERS
from sluicebox.sources.archive import Archive
from tests.compare import rows_of
from tests.shops import write_feed


def test_replay_partitions_rows_into_batches_without_sorting(
    spark, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, *args, **options):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    rows = [
        (str(month), None, None, None, " 2", None, datetime(2024, month, 1))
        for month in (5, 1, 3, 1)
    ]
    write_feed(tmp_path / "orders_feed.parquet", "orders", rows)
    archive = Archive(spark, str(tmp_path))
    replay = archive.replay_rows([ORDERS], ["2024-02-01", "2024-03-01"])
    archived_rows = rows_of(archive.feed(ORDERS))
    assert [rows_of(replay.landing.read(spark, ORDERS)) for _ in replay] == [
        archived_rows[:2],
        archived_rows[:2],
        archived_rows,
    ]
    assert min(writer_limits) >= replay.deliveries
