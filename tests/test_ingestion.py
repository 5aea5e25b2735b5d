"""Tests for CSV ingestion into the bronze layer. The malformed files and unusual file names are synthetic."""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from sluicebox import CsvFolders, Warehouse
from sluicebox.plans.feeds import FEEDS, ORDERS, PRODUCTS
from sluicebox.sources import archive
from sluicebox.sources.csv_lines import RESCUED_DATA_COLUMN, added_values, evolve_schema
from sluicebox.sources.landing import file_ledger
from sluicebox.sources.warehouse import BRONZE
from tests.compare import assert_same_rows, expected_result, rows_of, sorted_values

HEADER = "product_id,product_name,category,price"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing/products").mkdir(parents=True)
    return tmp_path / "landing/products"


def ingest(warehouse, folder, **options):
    """Ingest products and return the bronze rows, reopening the warehouse so each run sees only persisted state."""
    reopened = Warehouse(warehouse.spark, warehouse.root)
    CsvFolders(f"{folder.parent}/{{feed}}", **options).ingest(PRODUCTS, reopened)
    return reopened.table(BRONZE, PRODUCTS.raw_table).read()


def test_fields_are_mapped_by_header_name(warehouse, folder):
    (folder / "a.csv").write_text(
        f'\n  \n{HEADER}\n1," Mug, ""big"" ","",2\n\n{HEADER}\n'
    )
    (folder / "b.csv").write_bytes(
        ' PRICE ,"Product_ID"\r\n3,2\r\n'.encode("utf-8-sig")
    )
    (folder / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,Tasse à café,home,4".encode())
    )
    assert rows_of(
        ingest(warehouse, folder), *PRODUCTS.raw_columns, RESCUED_DATA_COLUMN
    ) == [
        ("1", ' Mug, "big" ', None, "2", None),
        ("2", None, None, "3", None),
        ("3", "Tasse à café", "home", "4", None),
        (*PRODUCTS.raw_columns, None),
    ]


def test_malformed_lines_keep_parsed_fields_and_rescue_raw_text(warehouse, folder):
    (folder / "a.csv").write_text(f"{HEADER}\n1,Mug\n2,Pen,office,3,\n")
    assert rows_of(
        ingest(warehouse, folder), *PRODUCTS.raw_columns, RESCUED_DATA_COLUMN
    ) == [
        ("1", "Mug", None, None, "1,Mug"),
        ("2", "Pen", "office", "3", "2,Pen,office,3,"),
    ]


def test_schema_evolves_and_files_are_ingested_once_across_runs(warehouse, folder):
    assert ingest(warehouse, folder).count() == 0
    (folder / "a.csv").write_text(
        "product_id,weight.kg,file_name,,_metadata\n1,5,sent.csv,x,y\n"
    )
    ingest(warehouse, folder)
    (folder / "b.csv").write_text(f"{HEADER}\n2,Pen,office,3\n")
    (folder / "c.csv").write_text("product_id,colour\n")
    ingest(warehouse, folder, files_per_batch=1)

    raw_df = ingest(warehouse, folder)
    assert {"weight.kg", "colour"} < set(raw_df.columns)
    assert rows_of(
        raw_df, "product_id", "file_name", added_values(raw_df, PRODUCTS.raw_columns)
    ) == [
        ("1", "a.csv", "=x;_metadata=y;file_name=sent.csv;weight.kg=5"),
        ("2", "b.csv", None),
    ]
    assert sorted_values(file_ledger(warehouse, PRODUCTS).read(), "file_name") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]


def test_late_arriving_file_is_loaded_with_ingestion_timestamp(warehouse, folder):
    (folder / "a.csv").write_text(f"{HEADER}\n1,Mug,home,2\n")
    ingest(warehouse, folder)
    late_file = folder / "week 1+2 (50%).csv"
    late_file.write_text(f"{HEADER}\n2,Pen,office,3\n")
    os.utime(late_file, (86_400, 86_400))

    row = (
        ingest(warehouse, folder)
        .filter("product_id = '2'")
        .withColumn("year", year("file_timestamp"))
        .first()
    )
    assert (row.file_name, row.landed_at) == (late_file.name, datetime(1970, 1, 2))
    assert row.file_path.startswith("file:") and str(folder) in row.file_path
    assert row.year > 2020


def test_file_split_across_tasks_drops_only_header(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    (folder / "a.csv").write_text(
        "\n" * 3000 + "price,product_id\n" + "".join(f"1,{n}\n" for n in range(2000))
    )
    raw_df = ingest(Warehouse(session, str(tmp_path / "warehouse")), folder)
    assert sorted_values(raw_df, "product_id") == sorted(map(str, range(2000)))


def test_archived_files_restored_in_parts_match_unsplit_files(
    spark, warehouse, awkward_archive, monkeypatch
):
    monkeypatch.setattr(archive, "_LINES_PER_PART", 100)
    archive.Archive(spark, awkward_archive).restore_files(FEEDS.values()).ingest(
        ORDERS, warehouse
    )
    assert (
        file_ledger(warehouse, ORDERS)
        .read()
        .groupBy("file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        > 1
    )

    raw_df = warehouse.table(BRONZE, ORDERS.raw_table).read()
    extra_values = added_values(raw_df, ORDERS.raw_columns).alias("added_values")
    result_df = raw_df.select(
        *ORDERS.raw_columns,
        extra_values,
        col(RESCUED_DATA_COLUMN).alias("rescued_data"),
        "file_name",
    )
    assert_same_rows(
        result_df.toArrow(), expected_result(awkward_archive, "orders_raw")
    )


def test_streaming_ingestion_does_not_modify_session_config(spark, warehouse, folder):
    original_conf = spark.conf.getAll
    (folder / "a.csv").write_text(f"{HEADER}\n1,Mug,home,2\n")
    ingest(warehouse, folder)
    assert spark.conf.getAll == original_conf
    assert "spark.sql.maxConcurrentOutputFileWriters" not in original_conf


def test_schema_evolution_preserves_existing_columns():
    assert evolve_schema(["id", "name"], [["tier", "id"], ["phone", "tier"]]) == [
        "id",
        "name",
        "phone",
        "tier",
    ]
