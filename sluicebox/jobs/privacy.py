"""Erase personal data from the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import ANALYST, open_warehouse
from sluicebox.plans.erasure import erase_inactive, personal_data
from sluicebox.plans.pipeline import Pipeline
from sluicebox.sources.archive import Archive


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Build all datasets, erase customers inactive since ``cutoff``, rerun, and count the remaining personal data."""
    archive = Archive(spark, data_dir)
    pipeline = Pipeline(
        open_warehouse(spark), archive.feed_tables, archive.allow_list(), ANALYST
    )
    pipeline.update()
    erase_inactive(pipeline.warehouse, cutoff)
    pipeline.update()
    return personal_data(pipeline.warehouse)
