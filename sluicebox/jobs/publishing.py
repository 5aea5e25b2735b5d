"""Query published datasets by name. These jobs overwrite their environments' entries in the session catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluicebox.jobs.common import ANALYST, AUDITOR, UPDATE_CUTOFFS, create_pipeline
from sluicebox.operators.joins import union_all
from sluicebox.plans.access import grant, revoke, store_allow_list
from sluicebox.plans.feeds import FEEDS
from sluicebox.plans.pipeline import Pipeline
from sluicebox.reports.totals import totals_by_name
from sluicebox.session import run_in_parallel, materialize, scratch_folder
from sluicebox.sources.archive import Archive
from sluicebox.sources.warehouse import GOLD, Warehouse, database_name


def tables_by_name(
    spark: SparkSession, data_dir: str, environment: str = "uat"
) -> DataFrame:
    """Run three updates on the CSV files. After each, compute totals for all 26 datasets by name in a new session."""
    archive = Archive(spark, data_dir)
    totals_path = scratch_folder(spark, "seen-by-name")
    replay = archive.replay_files(FEEDS.values(), UPDATE_CUTOFFS)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"), environment)
    store_allow_list(warehouse, archive.allow_list())
    for _ in replay:
        update_no = Pipeline(warehouse, replay.landing, user=ANALYST).update()
        totals_df = totals_by_name(spark.newSession(), environment)
        totals_df.select(lit(update_no).alias("update_no"), "*").write.parquet(
            totals_path, mode="append"
        )
    return spark.read.parquet(totals_path)


def access_grants(
    spark: SparkSession, data_dir: str, environments: tuple[str, ...] = ("prod", "uat")
) -> DataFrame:
    """Transfer access between two users in the first environment only; return the emails each sees before and after."""
    archive = Archive(spark, data_dir)
    root = scratch_folder(spark, "warehouse")

    def build_warehouse(environment: str) -> Warehouse:
        warehouse = Warehouse(spark, root, environment)
        store_allow_list(warehouse, archive.allow_list())
        create_pipeline(warehouse, archive.feed_tables, "masked_customers").update()
        return warehouse

    target_warehouse, *_ = run_in_parallel(spark, build_warehouse, environments)
    read_all_emails = partial(_read_emails_by_user, spark, environments)
    before_df = materialize(read_all_emails("email_before"), "addresses-before")
    grant(target_warehouse, ANALYST)
    revoke(target_warehouse, AUDITOR)
    return before_df.join(
        read_all_emails("email_after"), ["environment", "reader", "customer_id"]
    )


def _read_emails_by_user(
    spark: SparkSession, environments: tuple[str, ...], column: str
) -> DataFrame:
    def read_emails(environment: str, user: str) -> DataFrame:
        session = spark.newSession()
        session.catalog.setCurrentDatabase(database_name(environment, GOLD))
        emails_df = session.sql(
            "SELECT customer_id, email FROM customers_for(:reader)", {"reader": user}
        )
        label_cols = lit(environment).alias("environment"), lit(user).alias("reader")
        return emails_df.select(*label_cols, "customer_id", col("email").alias(column))

    return union_all(
        read_emails(environment, user)
        for environment in environments
        for user in (AUDITOR, ANALYST)
    )
