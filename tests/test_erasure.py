"""Tests for erasing inactive customers' PII. All names and email addresses are synthetic."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluicebox import CsvFolders, Pipeline, Warehouse, cli
from sluicebox.plans.datasets import with_upstream
from sluicebox.plans.erasure import erase_inactive
from sluicebox.sources.files import FileSystem
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import SILVER
from tests.compare import rows_of, sorted_values
from tests.shops import land

CUTOFF = date(2024, 7, 1)
OLD_CUSTOMERS = [
    "001,Gone Ann,gone.ann@example.com,north,2024-01-05",
    "2,Bob,bob@example.com,south,2024-01-06",
    "3,Gone Cy,gone.cy@example.org,east,2024-01-07,one field too many",
    "3,Gone Cyril,gone.cy@example.org,east,2024-01-07",
    "TBD,Di,di@example.com,west,2024-01-08",
]


def write_landing_files(
    base_dir: Path, seconds_after_cutoff: int, **lines: list[str]
) -> None:
    file_name = f"{seconds_after_cutoff}.csv"
    landed_at = (
        datetime(2024, 7, 1, tzinfo=timezone.utc).timestamp() + seconds_after_cutoff
    )
    land(base_dir, file_name, **lines)
    for feed in lines:
        os.utime(base_dir / feed / file_name, (landed_at, landed_at))


def open_pipeline(spark, base_dir: Path) -> Pipeline:
    datasets = with_upstream(["masked_customers", "customers_rejected", "orders_raw"])
    warehouse = Warehouse(spark, str(base_dir / "ware house"), named=False)
    return Pipeline(warehouse, CsvFolders(f"{base_dir}/{{feed}}"), datasets=datasets)


def stored_files(base_dir: Path) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in (base_dir / "ware house").rglob("*.parquet")
    }


def files_with_erased_values(base_dir: Path) -> list[Path]:
    return [
        file
        for file in stored_files(base_dir)
        if "gone" in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


@pytest.fixture
def shop(tmp_path):
    """Create landing files where only Bob is active, due to an invalid order that lands exactly at the cutoff."""
    write_landing_files(
        tmp_path,
        -1,
        customers=OLD_CUSTOMERS,
        orders=["100,2024-01-15,1,10,2,completed"],
    )
    write_landing_files(tmp_path, 0, orders=[",,+2,,,"])
    return tmp_path


def test_erasure_covers_all_versions_and_allows_later_updates(spark, shop):
    pipeline = open_pipeline(spark, shop)
    pipeline.update()
    pipeline.update(only=["dim_customer"])
    erase_inactive(pipeline.warehouse, CUTOFF)
    files_after_erasure = stored_files(shop)
    erase_inactive(pipeline.warehouse, CUTOFF)
    assert stored_files(shop) == files_after_erasure

    write_landing_files(shop, 60, customers=["4,Ed,ed@example.com,west,2024-07-01"])
    reopened = open_pipeline(spark, shop)
    reopened.update()
    assert files_with_erased_values(shop) == []
    assert rows_of(
        reopened.read("masked_customers"), "customer_id", "customer_name", "email"
    ) == [
        (1, None, None),
        (2, "bob", "b***@example.com"),
        (4, "ed", "e***@example.com"),
    ]
    rejected_df = reopened.read("customers_rejected")
    assert (
        rows_of(rejected_df.filter("customer_id = 3"), "customer_name", "region")
        == [(None, "EAST")] * 2
    )
    assert sorted_values(
        rejected_df.filter("customer_id IS DISTINCT FROM 3"), "customer_name"
    ) == ["di"]


def test_files_from_earlier_runs_are_listed_but_not_deleted(spark, shop, capsys):
    open_pipeline(spark, shop).update(only=["customers_raw", "orders_raw"])
    files_before = stored_files(shop)
    root_args = ["--root", str(shop / "ware house")]
    cli.main(["erase", "--inactive-since", str(CUTOFF), *root_args], spark)
    listed_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert set(files_before.values()) <= set(stored_files(shop).values())
    assert {file.parent for file in files_with_erased_values(shop)} == set(listed_dirs)

    # Customer 1 had not been validated before the erasure, but still passes validation.
    pipeline = open_pipeline(spark, shop)
    pipeline.update()
    current_df = pipeline.warehouse.read(SILVER, "customer_scd1")
    assert rows_of(current_df, "customer_id", "customer_name") == [
        (1, None),
        (2, "bob"),
    ]


def test_interrupted_rewrite_blocks_reads_until_finished(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    original_move = FileSystem.move
    table.append(spark.range(3))

    def fail_on_final_move(fs, source, target):
        if "/_rewritten-" in source:
            raise InterruptedError
        original_move(fs, source, target)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileSystem, "move", fail_on_final_move)
        table.rewrite(lambda df: df.withColumn("id", df["id"] + 10))
    reopened = Table(spark, str(tmp_path))
    with pytest.raises(OSError, match="being rewritten"):
        reopened.read()
    reopened.finish_rewrite()
    assert sorted_values(reopened.read(), "id") == [10, 11, 12]
