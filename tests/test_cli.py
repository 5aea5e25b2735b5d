"""Tests for the CLI, using the small shop dataset. The user on the allow-list is synthetic."""

import pyarrow.parquet as pq
import pytest

from sluicebox import Warehouse, cli
from sluicebox.session import run_in_parallel
from sluicebox.sources.warehouse import GOLD, SILVER
from tests.compare import rows_of, sorted_values
from tests.shops import SMALL_SHOP, land


def test_update_applies_options_and_populates_tracked_tables(spark, tmp_path):
    land(tmp_path / "landing", "1.csv", **SMALL_SHOP)
    (tmp_path / "landing/customers").rename(tmp_path / "landing/Customers")
    (tmp_path / "access.csv").write_text("email\nana@example.com\n")
    warehouse_args = f"--root {tmp_path}/warehouse --environment uat"
    feed_args = f"--landing {tmp_path}/landing/{{feed}} --folder customers Customers"
    rule_args = f"--allow-list {tmp_path}/access.csv --user ana@example.com --success-label SUCCESS --reject-if-missing any"
    cli.main(
        f"update {warehouse_args} {feed_args} {rule_args} --only bronze silver".split(),
        spark,
    )
    assert Warehouse(spark, f"{tmp_path}/warehouse", "uat").stored_tables(GOLD) == []
    cli.main(["track", *cli.TRACKED_TABLES, *warehouse_args.split()], spark)
    cli.main(f"update {warehouse_args} {feed_args} {rule_args}".split(), spark)

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", "uat")
    assert "bob@example.in" in sorted_values(
        warehouse.read(GOLD, "masked_customers"), "email"
    )
    assert rows_of(warehouse.read(GOLD, "payment_success_rate")) == [(4, 2, 0.5)]
    assert {106, 107} < set(
        sorted_values(warehouse.read(SILVER, "orders_rejected"), "order_id")
    )
    assert sorted_values(warehouse.read(SILVER, "orders_latest"), "order_id") == list(
        range(100, 111)
    )
    assert sorted_values(warehouse.read(GOLD, "monthly_revenue"), "total_revenue") == [
        40,
        4100,
    ]
    assert ("total_revenue", "all", 4140) in rows_of(
        warehouse.read(GOLD, "revenue_kpis")
    )


def test_every_report_runs_on_stored_tables(spark, small_shop, tmp_path):
    def count_report_rows(name):
        options = f"--root {small_shop.warehouse.root} --day 2024-02-01 --output {tmp_path / name}"
        cli.main(["report", name, *options.split()], spark)
        return pq.read_table(tmp_path / name).num_rows

    names = [
        *cli.LOAD_REPORTS,
        *cli.FEED_REPORTS,
        *cli.STAR_REPORTS,
        *cli.DATED_REPORTS,
    ]
    counts = dict(zip(names, run_in_parallel(spark, count_report_rows, names)))
    assert {name for name in names if not counts[name]} == {
        "double_charges",
        "amount_outliers",
        "recommend_products",
    }
    assert (
        counts["control_totals"],
        counts["order_settlement"],
        counts["file_lineage"],
    ) == (26, 4, 4)


def test_sql_command_prints_result(spark, small_shop, capsys):
    cli.main(
        [
            "sql",
            "SELECT * FROM prod_gold_total_revenue",
            "--root",
            small_shop.warehouse.root,
        ],
        spark.newSession(),
    )
    assert "4140.0" in capsys.readouterr().out


def test_unknown_dataset_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["update", "--root", "unused", "--landing", "unused", "--only", "typo"]
        )
    assert "invalid choice" in capsys.readouterr().err
