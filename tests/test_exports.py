"""Tests that warehouse exports are complete, masked and readable by downstream consumers."""

import math

import pyarrow.parquet as pq

from sluicebox import CsvFolders, Pipeline, StoredStar
from sluicebox.jobs.common import load_feed_star
from sluicebox.jobs.gold import sample_environment
from sluicebox.plans.datasets import with_upstream
from sluicebox.plans.feeds import FEEDS
from sluicebox.reports.exports import export_sample, export_star
from tests.compare import assert_same_rows, expected_result, rows_of, sorted_values


def test_star_export_is_partitioned_by_month_masked_and_overwritten(
    spark, small_shop, awkward_archive, tmp_path
):
    output_dir = tmp_path / "export"
    export_star(load_feed_star(spark, awkward_archive), str(output_dir))
    exported_df = export_star(StoredStar(small_shop.warehouse), str(output_dir))
    assert rows_of(exported_df, "payment_id", "revenue") == [
        (500, 4000),
        (501, 100),
        (502, 40),
        (503, 0),
    ]

    assert rows_of(
        spark.read.parquet(str(output_dir)), *exported_df.columns
    ) == rows_of(exported_df)
    assert sorted(
        partition_dir.name for partition_dir in output_dir.glob("month=*")
    ) == ["month=2024-01", "month=2024-02"]
    assert set(pq.read_table(output_dir)["masked_email"].to_pylist()) == {
        "a***@example.com",
        "b***@example.in",
    }


def test_sample_contains_ten_percent_of_customers_and_all_related_rows(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    sampled_ids = (
        sample_environment(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby("feed")
        .id.agg(sorted)
    )
    customers, orders, payments = (
        expected_result(data_dir, f"{name}_clean").to_pandas()
        for name in ("customers", "orders", "payments")
    )
    assert set(sampled_ids["customers"]) <= set(customers.customer_id)
    assert (
        abs(len(sampled_ids["customers"]) - len(customers) / 10)
        <= 1.5 * math.sqrt(len(customers)) + 1
    )

    orders = orders[orders.customer_id.isin(sampled_ids["customers"])]
    assert sampled_ids["orders"] == sorted(orders.order_id)
    assert sampled_ids["products"] == sorted(set(orders.product_id))
    assert sampled_ids["payments"] == sorted(
        payments.payment_id[payments.order_id.isin(orders.order_id)]
    )


def test_sample_round_trips_except_for_masked_emails(
    spark, warehouse, awkward_archive, tmp_path
):
    for fraction in (0.5, 1.0):
        export_sample(
            load_feed_star(spark, awkward_archive), str(tmp_path / "sample"), fraction
        )
    landing = CsvFolders(f"{tmp_path}/sample/{{feed}}")
    pipeline = Pipeline(warehouse, landing, datasets=with_upstream(["payments_clean"]))
    pipeline.update()
    for feed in FEEDS.values():
        columns = [name for name in feed.columns if name != "email"]
        loaded = pipeline.read(feed.clean_table).select(*columns).toArrow()
        assert_same_rows(
            loaded, expected_result(awkward_archive, feed.clean_table).select(columns)
        )
    assert all(
        email[1:5] == "***@"
        for email in sorted_values(pipeline.read("customers_clean"), "email")
    )
