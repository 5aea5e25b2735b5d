"""Jobs that each run the pipeline for one silver table and the clean parent tables it depends on."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.common import build_incrementally, build_table


def customers_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return customers with an id, a name and a valid email. All rows with a duplicate id are excluded."""
    return build_table(spark, data_dir, "customers_clean", root)


def customers_rejected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return distinct customer rows with a missing required value, an invalid email or a duplicate id."""
    return build_table(spark, data_dir, "customers_rejected", root)


def products_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return products with an id, a name and a positive price. All rows with a duplicate id are excluded."""
    return build_table(spark, data_dir, "products_clean", root)


def products_rejected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return distinct product rows with a missing required value, no positive price or a duplicate id."""
    return build_table(spark, data_dir, "products_rejected", root)


def orders_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return orders that have all required values and a unique id, and reference a clean customer and product."""
    return build_table(spark, data_dir, "orders_clean", root)


def orders_rejected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return distinct order rows with a missing required value, a duplicate id or both parents missing.

    A single missing parent is not enough for an order to be included.
    """
    return build_table(spark, data_dir, "orders_rejected", root)


def payments_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return payments of any status that have all required values and a unique id, and reference a clean order."""
    return build_table(spark, data_dir, "payments_clean", root)


def payment_rejected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return distinct payment rows with a missing required value, a duplicate id or no matching clean order."""
    return build_table(spark, data_dir, "payment_rejected", root)


def customer_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly cleaned customers over three updates (SCD Type 1), and return the current row per customer."""
    *_, pipeline = build_incrementally(spark, data_dir, "customer_scd1")
    return pipeline.read("customer_scd1")
