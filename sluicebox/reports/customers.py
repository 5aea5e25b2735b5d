"""Customer value, cohort retention and identity resolution reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    month,
    struct,
    when,
    year,
)

from sluicebox.functions.measures import money_total, month_key, stable_sum
from sluicebox.functions.text import mask_email
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.prepare import VALID
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import CUSTOMERS, PRODUCTS
from sluicebox.plans.star import Star
from sluicebox.session import materialize


def customer_value(star: Star) -> DataFrame:
    """Summarise orders, revenue and most-ordered category for every customer. The email is always masked."""
    orders = star.orders_with_payments(PRODUCTS)
    by_category = orders.groupBy("customer_id", "category").agg(
        count("*").alias("orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        stable_sum("revenue").alias("revenue"),
    )
    by_customer = by_category.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        money_total("revenue").alias("total_revenue"),
        F.min(struct(-col("orders"), "category"))["category"].alias("top_category"),
    )
    customers = star.customers().select(
        "customer_id", "region", mask_email(col("email")).alias("masked_email")
    )
    return customers.join(by_customer, "customer_id", "left").fillna(
        0, ["order_count", "total_revenue"]
    )


def signup_cohorts(star: Star) -> DataFrame:
    """Compute retention: the share of each monthly signup cohort that ordered, by calendar months since signup."""

    def to_month_index(date_column: str) -> Column:
        return year(date_column) * 12 + month(date_column)

    cohort = month_key("signup_date").alias("cohort")
    months_since = to_month_index("order_date") - to_month_index("signup_date")
    cohort_sizes = star.customers().groupBy(cohort).agg(count("*").alias("cohort_size"))
    orders = star.orders(CUSTOMERS).filter(months_since >= 0)
    activity = orders.groupBy(cohort, months_since.alias("months_since")).agg(
        count_distinct("customer_id").alias("buyers"), count("*").alias("order_count")
    )
    retention = (col("buyers") / col("cohort_size")).alias("retention")
    cohorts = activity.join(cohort_sizes, "cohort")
    return cohorts.select(
        "cohort", "months_since", "cohort_size", "buyers", "order_count", retention
    )


def identity_groups(feeds: WholeFeeds, max_ids_per_email: int = 10) -> DataFrame:
    """Group all customer ids, clean or not, into connected components linked by shared valid email addresses.

    An email shared by more than ``max_ids_per_email`` ids is treated as a placeholder and creates no edges.
    """
    valid_email = when(col("email_valid") == VALID, col("email")).alias("address")
    customers = (
        feeds.prepared(CUSTOMERS)
        .select(col("customer_id").alias("node"), valid_email)
        .filter("node IS NOT NULL")
    )
    node_emails = materialize(customers.distinct(), "addresses")
    by_email = node_emails.groupBy("address").agg(
        F.min("node").alias("peer"), count("*").alias("ids")
    )
    edges = lookup_join(
        node_emails,
        by_email.filter(col("ids").between(2, max_ids_per_email)),
        "address",
    ).filter("node != peer")
    components = (
        node_emails.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    return components.select(
        col("node").alias("customer_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
