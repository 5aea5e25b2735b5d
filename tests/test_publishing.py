"""Other sessions can query current tables by name, with per-user masking. Users and customers are synthetic."""

import pytest

from sluicebox import CsvFolders, Pipeline, Warehouse, cli
from sluicebox.jobs import publishing
from sluicebox.plans.access import allow_list, grant, revoke
from sluicebox.plans.datasets import with_upstream
from tests.compare import assert_same_rows, expected_result, rows_of, sorted_values
from tests.shops import land

ANN = "1,Ann,ann@example.com,north,2024-01-05"
NAMELESS = "3,,,,"
CLEAR = ["ann@example.com"]
MASKED = ["a***@example.com"]


@pytest.fixture
def pipeline(spark, tmp_path):
    land(tmp_path, "1.csv", customers=[ANN])
    datasets = with_upstream(["masked_customers", "customers_rejected"])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "team-a")
    return Pipeline(warehouse, CsvFolders(f"{tmp_path}/{{feed}}"), datasets=datasets)


@pytest.mark.parametrize("job", [publishing.tables_by_name, publishing.access_grants])
def test_job_matches_reference_query(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        job(spark, data_dir).toArrow(), expected_result(data_dir, job.__name__)
    )


def test_reader_sees_only_completed_updates_with_evolved_schema(
    spark, pipeline, tmp_path
):
    reader = spark.newSession()
    mid_update_counts = set()
    pipeline.update()
    assert reader.table("team_a_silver.customers_rejected").isEmpty()

    (tmp_path / "customers/2.csv").write_text(
        f"customer_id,customer_name,email,region,signup_date,a.b\n{NAMELESS},x\n"
    )
    pipeline.update(
        on_stored=lambda _: mid_update_counts.add(
            reader.table("team_a_bronze.customers_raw").count()
        )
    )
    assert mid_update_counts == {1}
    assert rows_of(
        reader.table("team_a_bronze.customers_raw"), "customer_id", "`a.b`"
    ) == [("1", None), ("3", "x")]
    assert rows_of(
        reader.table("team_a_silver.customers_rejected"), "customer_id", "`a.b`"
    ) == [(3, "x")]


def test_grants_apply_immediately_and_persist_after_full_refresh(spark, pipeline):
    reader = spark.newSession()
    user = spark.sql("SELECT current_user()").first()[0]

    def read_emails():
        return [
            sorted_values(reader.table(f"team_a_gold.{name}"), "email")
            for name in ("customers", "masked_customers")
        ]

    pipeline.update()
    assert read_emails() == [MASKED, MASKED]
    cli.main(
        [
            "access",
            "--root",
            pipeline.warehouse.root,
            "--environment",
            "team-a",
            "--grant",
            user,
            "~other",
        ],
        spark,
    )
    grant(pipeline.warehouse, user)
    assert sorted_values(allow_list(pipeline.warehouse), "email") == [user, "~other"]
    assert read_emails() == [CLEAR, MASKED]

    pipeline.full_refresh()
    assert read_emails() == [CLEAR, CLEAR]
    revoke(pipeline.warehouse, user)
    assert read_emails() == [MASKED, CLEAR]
    assert sorted_values(reader.table("team_a_gold.access"), "email") == ["~other"]
