"""Export the star schema for external use. Email addresses are always masked."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, pmod, xxhash64

from sluicebox.functions.measures import month_key
from sluicebox.functions.text import mask_email
from sluicebox.operators.dedup import distinct_keys
from sluicebox.operators.prepare import Feed
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.plans.star import Star
from sluicebox.reports.common import union_feeds
from sluicebox.session import run_in_parallel
from sluicebox.sources.files import replacing

# Match the CSV dialect of the source feeds, so that an exported sample can be loaded like any landing folder.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Ingestion reads an empty field as null, so empty strings are written as a space, which preparation then trims.
_BLANK_FIELD = " "
_HASH_BUCKETS = 1_000_000


def export_star(star: Star, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with one denormalised row per payment, partitioned by order month, and read it back."""
    export_df = star.payments_of(star.orders(PRODUCTS, CUSTOMERS)).select(
        "payment_id",
        "order_id",
        month_key("order_date").alias("month"),
        "order_date",
        "customer_id",
        "region",
        mask_email(col("email")).alias("masked_email"),
        "product_id",
        "category",
        "quantity",
        "amount",
        "payment_status",
        "payment_method",
        (col("amount") * col("quantity")).alias("revenue"),
    )
    with replacing(export_df.sparkSession, output_dir) as staging_path:
        # Rebalancing writes a small month as one file and splits a large month across many tasks.
        export_df.hint("rebalance", "month").write.parquet(
            staging_path, partitionBy="month"
        )
    return (
        export_df.sparkSession.read.schema(export_df.schema)
        .parquet(output_dir)
        .select(*export_df.columns)
    )


def export_sample(star: Star, output_dir: str, fraction: float = 0.1) -> DataFrame:
    """Write a ``fraction`` of the customers, with all their orders, payments and products, as a landing folder.

    Customers are sampled deterministically by a hash of their id, and a rerun overwrites the four feed
    folders. Returns the ``feed`` and ``id`` of each written row.
    """
    is_sampled = (
        pmod(xxhash64("customer_id"), lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS
    )
    customers = (
        star.customers()
        .filter(is_sampled)
        .withColumn("email", mask_email(col("email")))
    )
    spark = customers.sparkSession

    def write_sample(sample: tuple[Feed, DataFrame]) -> tuple[Feed, DataFrame]:
        feed, df = sample
        df = _to_source_format(df, feed)
        path = f"{output_dir}/{feed.name}"
        with replacing(spark, path) as staging_path:
            df.write.csv(staging_path, emptyValue=_BLANK_FIELD, **_CSV_DIALECT)
        return feed, spark.read.csv(path, df.schema, multiLine=True, **_CSV_DIALECT)

    exported = dict(
        run_in_parallel(
            spark,
            write_sample,
            [(CUSTOMERS, customers), (ORDERS, star.orders().filter(is_sampled))],
        )
    )
    products = star.products().join(
        distinct_keys(exported[ORDERS], "product_id"), "product_id"
    )
    payments = star.payments_of(exported[ORDERS].select("order_id"))
    exported.update(
        run_in_parallel(
            spark, write_sample, [(PRODUCTS, products), (PAYMENTS, payments)]
        )
    )
    return union_feeds(lambda feed: exported[feed].select(col(feed.key).alias("id")))


def _to_source_format(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's raw columns and null out string defaults, which a reload would otherwise case-normalise."""
    string_defaults = {
        field.name: field.default
        for field in feed.fields
        if isinstance(field.default, str)
    }
    nullif_exprs = {
        name: nullif(name, lit(default)) for name, default in string_defaults.items()
    }
    return df.select(*feed.raw_columns).withColumns(nullif_exprs)
