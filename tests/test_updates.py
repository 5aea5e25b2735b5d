"""Tests for the pipeline across multiple updates. All customer data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.streaming import StreamingQuery

from sluicebox import CsvFolders, Pipeline, Warehouse
from sluicebox.jobs.gold import dim_products
from sluicebox.plans.datasets import with_upstream
from sluicebox.reports.loads import row_accounts
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import SILVER
from tests.compare import rows_of, sorted_values
from tests.shops import SMALL_SHOP, land, write_feed

ANN = "1,Ann,ann@example.com,north,2024-01-05"
BOB = "2,Bob,bob@example.com,south,2024-01-06"
MISSING_NAME_LINE = "3,,,,"
CUSTOMER_TABLES = ["customers_clean", "customers_rejected"]


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory for new pipelines that rely only on persisted state."""

    def create_pipeline(*datasets, environment="prod", **settings):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), environment)
        source = CsvFolders(f"{tmp_path}/{environment}/{{feed}}")
        return Pipeline(
            warehouse,
            source,
            datasets=with_upstream(datasets or CUSTOMER_TABLES),
            **settings,
        )

    return create_pipeline


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "prod"


def customer_ids(pipeline):
    return [
        sorted_values(pipeline.read(name), "customer_id") for name in CUSTOMER_TABLES
    ]


def test_validation_status_persists_until_full_refresh(start, landing):
    land(landing, "1.csv", customers=[ANN, MISSING_NAME_LINE])
    assert start().update() == 1
    land(landing, "2.csv", customers=[ANN, MISSING_NAME_LINE])
    assert [start().update(), start().update()] == [2, 3]
    assert customer_ids(start()) == [[1], [1, 3]]

    counts_during_refresh = []
    start().full_refresh(
        on_stored=lambda _: counts_during_refresh.append(
            start().read("customers_clean").count()
        )
    )
    assert counts_during_refresh == [1, 1, 1]
    assert customer_ids(start()) == [[], [1, 3]]

    land(landing, "3.csv", customers=[BOB])
    start().update()
    assert customer_ids(start()) == [[2], [1, 3]]
    assert start().read("customers_raw").count() == 5


def test_unselected_datasets_are_skipped_and_catch_up_later(start, landing):
    land(landing, "1.csv", customers=[ANN])
    start().update()
    land(landing, "2.csv", customers=[BOB, MISSING_NAME_LINE])
    start().update(only=["customers_clean"])
    assert customer_ids(start()) == [[1], []]
    start().update(only=["customers_clean", "customers_raw"])
    assert customer_ids(start()) == [[1, 2], []]
    start().update(only=["customers_rejected"])
    assert customer_ids(start()) == [[1, 2], [3]]
    with pytest.raises(ValueError, match="fact_orders, typo"):
        start().update(only=["typo", "fact_orders"])


def test_crash_after_each_write_causes_no_data_loss_or_duplicates(
    start, landing, monkeypatch
):
    original_publish = Table._publish
    crashed_paths = set()

    def publish_and_crash(table, *args):
        name = original_publish(table, *args)
        if table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise ConnectionError("the cluster went away")
        return name

    monkeypatch.setattr(Table, "_publish", publish_and_crash)
    land(landing, "1.csv", customers=[ANN, BOB, MISSING_NAME_LINE])
    while len(crashed_paths) < 6:
        with pytest.raises(Exception, match="the cluster went away"):
            start(*CUSTOMER_TABLES, "customer_scd1").update()

    pipeline = start(*CUSTOMER_TABLES, "customer_scd1")
    assert pipeline.update() == 1
    assert sorted_values(pipeline.read("customers_raw"), "customer_id") == [
        "1",
        "2",
        "3",
    ]
    assert customer_ids(pipeline) == [[1, 2], [3]]
    assert sorted_values(pipeline.read("customer_scd1"), "customer_id") == [1, 2]


def test_new_column_propagates_to_silver_but_not_gold(start, landing):
    land(landing, "1.csv", customers=[ANN, MISSING_NAME_LINE])
    start("dim_customer", *CUSTOMER_TABLES).update()
    header = "customer_id,customer_name,email,region,signup_date,loyalty.tier"
    (landing / "customers/2.csv").write_text(
        f"{header}\n{BOB},gold\n{MISSING_NAME_LINE},\n{MISSING_NAME_LINE},tin\n"
    )
    pipeline = start("dim_customer", *CUSTOMER_TABLES)
    pipeline.update()
    assert rows_of(pipeline.read("customer_scd1"), "customer_id", "`loyalty.tier`") == [
        (1, None),
        (2, "gold"),
    ]
    assert rows_of(
        pipeline.read("customers_rejected"), "customer_id", "`loyalty.tier`"
    ) == [(3, None), (3, "tin")]
    assert "loyalty.tier" not in pipeline.read("dim_customer").columns


def test_environments_are_isolated(start, tmp_path):
    land(tmp_path / "uat", "1.csv", customers=[ANN, BOB])
    land(tmp_path / "dev", "1.csv", customers=[ANN])
    for environment in ("uat", "dev"):
        start(environment=environment).update()
    assert customer_ids(start(environment="uat")) == [[1, 2], []]
    assert customer_ids(start(environment="dev")) == [[1], []]


def test_job_with_root_resumes_from_previous_run(spark, tmp_path):
    def run_job():
        return sorted_values(
            dim_products(spark, str(tmp_path / "archive"), root=str(tmp_path / "kept")),
            "product_id",
        )

    for product_id in ("1", "2"):
        part_path = tmp_path / f"archive/products_feed.parquet/{product_id}.parquet"
        write_feed(
            part_path,
            "products",
            [(product_id, "Mug", "home", "2", datetime(2024, 1, 1))],
        )
        latest_ids = run_job()
    assert latest_ids == run_job() == [1, 2]


def test_orphans_are_readmitted_after_parents_arrive(start, landing):
    tables = ["orders_clean", "orders_rejected", "payments_clean", "payment_rejected"]
    pipeline = start(
        *tables, "customers_rejected", "products_rejected", reject_if_missing="any"
    )

    def find_tables_with_key(column, value):
        candidate_tables = (
            name for name in tables if column in pipeline.read(name).columns[:1]
        )
        return [
            name
            for name in candidate_tables
            if value in sorted_values(pipeline.warehouse.read(SILVER, name), column)
        ]

    land(landing, "1.csv", **SMALL_SHOP)
    pipeline.update()
    late_rows = {
        "customers": ["99,Zed,zed@example.com,,"],
        "products": ["99,Hat,,5"],
        "orders": ["108,2024-04-01,1,10,1,"],
    }
    land(landing, "2.csv", **late_rows)
    pipeline.update()
    assert find_tables_with_key("order_id", 106) + find_tables_with_key(
        "payment_id", 505
    ) == ["orders_rejected", "payment_rejected"]

    pipeline.readmit_orphans()
    assert find_tables_with_key("order_id", 106) + find_tables_with_key(
        "payment_id", 505
    ) == ["orders_clean", "payments_clean"]
    assert (
        find_tables_with_key("order_id", 107)
        == find_tables_with_key("order_id", 108)
        == ["orders_rejected"]
    )

    reconciliation_df = row_accounts(pipeline.warehouse).filter(
        "feed IN ('orders', 'payments')"
    )
    assert rows_of(reconciliation_df) == [
        ("orders", 14, 5, 9, 0, 0),
        ("payments", 10, 5, 4, 1, 0),
    ]

    writes_before = [pipeline.table(name).writes() for name in tables]
    pipeline.readmit_orphans()
    assert [pipeline.table(name).writes() for name in tables] == writes_before


def test_each_input_row_is_read_once_per_layer(large, landing, tmp_path, monkeypatch):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def count_and_stop(query):
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", count_and_stop)
    warehouse = Warehouse(large, str(tmp_path / "warehouse"))
    source = CsvFolders(f"{landing}/{{feed}}")
    for filename, lines_by_feed in (
        ("1.csv", SMALL_SHOP),
        ("2.csv", {"orders": ["111,2024-04-01,1,10,1,"]}),
    ):
        land(landing, filename, **lines_by_feed)
        input_row_counts.clear()
        Pipeline(warehouse, source, datasets=with_upstream(["payments_clean"])).update()
        expected_counts = [
            len(rows) + header_count
            for rows in lines_by_feed.values()
            for header_count in (1, 0)
        ]
        assert sorted(filter(None, input_row_counts)) == sorted(expected_counts)
