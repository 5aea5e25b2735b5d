"""Jobs that publish, mask and export the star schema tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluicebox.jobs.common import ANALYST, AUDITOR, build_table, load_feed_star, publish
from sluicebox.operators.joins import union_all
from sluicebox.plans import gold
from sluicebox.reports.exports import export_sample, export_star
from sluicebox.session import scratch_folder
from sluicebox.sources.archive import Archive


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the customer dimension from the stored table of current customers."""
    return build_table(spark, data_dir, "dim_customer", root)


def dim_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the product dimension from the stored clean products."""
    return build_table(spark, data_dir, "dim_products", root)


def dim_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the payment table from the stored clean payments."""
    return build_table(spark, data_dir, "dim_payments", root)


def fact_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the orders fact table from the stored clean orders, enriched with product prices."""
    return build_table(spark, data_dir, "fact_orders", root)


def masked_customers(
    spark: SparkSession, data_dir: str, root: str | None = None, user: str = ANALYST
) -> DataFrame:
    """Publish customers with their emails masked, unless the ``user`` who refreshes the table is on the allow-list."""
    customers = load_feed_star(spark, data_dir).customers()
    allow_list = Archive(spark, data_dir).allow_list()
    return publish(
        "masked_customers", gold.masked_customers(customers, allow_list, user), root
    )


def masked_on_read(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    readers: tuple[str, ...] = (AUDITOR, ANALYST),
) -> DataFrame:
    """Store the customer dimension once, then apply read-time masking for each user in ``readers``."""
    customers_df = publish(
        "dim_customer", load_feed_star(spark, data_dir).customers(), root
    )

    def read_as(reader: str) -> DataFrame:
        masked_df = gold.masked_customers(
            customers_df, Archive(spark, data_dir).allow_list(), reader
        )
        return masked_df.select(lit(reader).alias("reader"), "customer_id", "email")

    return union_all(map(read_as, readers))


def star_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export payments with their order, product and masked customer, partitioned by order month, for BI tools."""
    return export_star(
        load_feed_star(spark, data_dir), target or scratch_folder(spark, "star_export")
    )


def sample_environment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a masked 10% sample of customers and their related records as CSV feeds to seed a test environment."""
    return export_sample(
        load_feed_star(spark, data_dir), target or scratch_folder(spark, "sample")
    )
