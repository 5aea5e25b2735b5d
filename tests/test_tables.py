"""Tests that table writes are atomic and upserts are independent of how changes are batched."""

import os
import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from sluicebox import Warehouse
from sluicebox.operators.upsert import merge_history, read_history, upsert_latest
from sluicebox.session import scratch_folder, create_small_df
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import GOLD
from tests.compare import rows_of, sorted_values

CHANGE_SCHEMA = "id bigint, version int, value string"
BLOCK_SIZE = 2**25


def test_append_skips_replayed_batch(spark, tmp_path):
    for batch_no in (1, 1, 2, 1):
        Table(spark, str(tmp_path)).append(
            spark.range(batch_no, batch_no + 1), batch_no
        )
    assert sorted_values(Table(spark, str(tmp_path)).read(), "id") == [1, 2]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2), batch_no=1)
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, batch_no=2)
    assert sorted_values(table.read(), "id") == [0, 1]
    table.replace(spark.range(5, 6), batch_no=2)
    assert sorted_values(table.read(), "id") == [5]
    active_folders = {str(folder) for folder in tmp_path.iterdir()} - set(
        table.superseded(as_of=1)
    )
    assert active_folders == {f"{table.path}/{folder}" for folder in table.folders()}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_readers_see_only_committed_updates(spark, warehouse):
    table = warehouse.table(GOLD, "figures")
    with warehouse.update():
        table.replace(spark.range(1))
    with warehouse.update():
        table.replace(spark.range(2))
        pre_commit_reader = Warehouse(spark, warehouse.root)
        assert pre_commit_reader.read(GOLD, "figures").count() == 1
        assert pre_commit_reader.superseded() == []
    post_commit_reader = Warehouse(spark, warehouse.root)
    assert post_commit_reader.read(GOLD, "figures").count() == 2
    assert [Path(folder).name for folder in post_commit_reader.superseded()] == [
        table.writes()[0].name
    ]


def test_catalog_reflects_each_update(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "our shop"))
    for row_count in (1, 3):
        with warehouse.update():
            warehouse.table(GOLD, "figures").replace(spark.range(row_count))
        assert (
            spark.table("prod_gold.figures").count()
            == spark.newSession().table("prod_gold.figures").count()
            == row_count
        )


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")


def test_upserts_are_idempotent_and_independent_of_batching_and_order(
    any_size, tmp_path
):
    rng = random.Random(11)
    changes = [
        (rng.randrange(15), rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "é"]))
        for _ in range(60)
    ]
    sorted_changes = sorted(
        changes, key=lambda row: [(value is not None, value) for value in row]
    )
    table = Table(any_size, str(tmp_path))
    for batch in (changes[40:], [], changes[:45], changes[10:20]):
        upsert_latest(
            table, create_small_df(any_size, batch, CHANGE_SCHEMA), ["id"], ["version"]
        )
    assert rows_of(table.read()) == list(
        {row[0]: row for row in sorted_changes}.values()
    )


@pytest.fixture
def keyed(large, tmp_path):
    """Return a table with 100 IDs in each of eight key ranges."""
    table = Table(large, str(tmp_path))
    df = large.range(800).selectExpr(
        f"id div 100 * {BLOCK_SIZE} + id % 100 AS id", "1 AS version", "'old' AS value"
    )
    upsert_latest(table, df, ["id"], ["version"], batch_no=1)
    return table


def upsert(table, batch_no, *changes):
    upsert_latest(
        table,
        create_small_df(table.spark, changes, CHANGE_SCHEMA),
        ["id"],
        ["version"],
        batch_no,
    )


def test_upsert_rewrites_only_affected_key_ranges(large, keyed):
    original_folders = set(keyed.folders())
    changes = [(7 * BLOCK_SIZE, 2, "new"), (9 * BLOCK_SIZE, 1, "added")]
    for batch_no, change in enumerate(changes, 2):
        upsert(keyed, batch_no, change)
    reopened = Table(large, keyed.path)
    assert len(original_folders - set(reopened.folders())) == 1 < len(original_folders)
    assert reopened.read().count() == 801
    assert rows_of(reopened.read().filter("value != 'old'")) == changes


def test_interrupted_upsert_leaves_table_readable_and_replay_is_idempotent(keyed):
    with mock.patch.object(
        Table, "_publish", side_effect=ConnectionError
    ), pytest.raises(ConnectionError):
        upsert(keyed, 2, (0, 2, "new"))
    assert sorted_values(keyed.read(), "value") == ["old"] * 800
    for _ in range(2):
        upsert(keyed, 2, (0, 2, "new"))
    assert sorted_values(keyed.read(), "value") == ["new"] + ["old"] * 799
    assert len(keyed.writes()) == 2


def test_table_is_fully_rewritten_when_patch_limit_is_exceeded(keyed, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.upsert._MOST_PATCHES", 1)
    for batch_no in (2, 3):
        upsert(keyed, batch_no, (batch_no * BLOCK_SIZE, 2, "new"))
    assert len(keyed.superseded(as_of=1)) == 2
    assert sorted_values(keyed.read(), "value") == ["new"] * 2 + ["old"] * 798


def test_late_arriving_change_splits_history_version(any_size, tmp_path):
    table = Table(any_size, str(tmp_path))

    def merge_and_read(*changes):
        merge_history(
            table, create_small_df(any_size, changes, CHANGE_SCHEMA), "id", "version"
        )
        return rows_of(read_history(table), "id", "valid_from", "valid_to", "value")

    assert merge_and_read((1, 10, "a"), (1, 30, "a"), (2, 10, None), (2, 20, None)) == [
        (1, 10, None, "a"),
        (2, 10, None, None),
    ]
    assert merge_and_read((1, 20, "b"), (1, 20, None)) == [
        (1, 10, 20, "a"),
        (1, 20, 30, "b"),
        (1, 30, None, "a"),
        (2, 10, None, None),
    ]


def test_table_is_less_than_half_the_size_of_default_parquet_write(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "string(id * 7) AS text", "id % 9 / 4 AS amount"
    )
    table = Table(spark, str(tmp_path / "table"))
    table.append(df)
    df.write.parquet(str(tmp_path / "plain"))
    sizes = {
        folder.name: sum(file.stat().st_size for file in folder.rglob("*.parquet"))
        for folder in tmp_path.iterdir()
    }
    assert sizes["table"] < sizes["plain"] / 2
    assert rows_of(table.read()) == rows_of(df)
