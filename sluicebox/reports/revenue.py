"""Revenue drill-downs and supplementary measures not covered by the published KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, try_divide

from sluicebox.functions.measures import money_total, month_key, stable_sum
from sluicebox.operators.ordering import top_per_group
from sluicebox.plans.feeds import CUSTOMERS, PRODUCTS
from sluicebox.plans.star import Star


def measures_by_month(star: Star) -> DataFrame:
    """Aggregate order count, order value, successful payment amounts and published revenue by order month."""
    by_month = star.orders_with_payments().groupBy(
        month_key("order_date").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("order_count"),
        money_total("total_amount").alias("ordered_value"),
        money_total("collected").alias("collected"),
        money_total("revenue").alias("published_revenue"),
    )


def activity_by_month(star: Star) -> DataFrame:
    """Aggregate order count, payment count and revenue by order month."""
    by_month = star.orders_with_payments().groupBy(
        month_key("order_date").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("order_count"),
        coalesce(F.sum("attempts"), lit(0)).alias("payment_count"),
        money_total("revenue").alias("total_revenue"),
    )


def revenue_cube(star: Star) -> DataFrame:
    """Build a cube of payments, paid orders and revenue by region, category and order month. Nulls mark subtotals.

    Each order belongs to exactly one cell, so distinct order counts are additive and the cube only needs to
    expand pre-aggregated rows.
    """
    paid_orders_df = star.paid_orders(PRODUCTS, CUSTOMERS)
    aggregated_df = paid_orders_df.groupBy(
        "region", "category", month_key("order_date").alias("month")
    ).agg(
        F.sum("attempts").alias("payments"),
        F.count("*").alias("orders"),
        stable_sum("revenue").alias("revenue"),
    )
    return aggregated_df.cube("region", "category", "month").agg(
        F.sum("payments").alias("payment_count"),
        F.sum("orders").alias("order_count"),
        money_total("revenue").alias("total_revenue"),
    )


def top_products_per_category(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, with their share of total category revenue."""
    paid_orders_df = star.paid_orders(PRODUCTS)
    products_df = paid_orders_df.groupBy("category", "product_id").agg(
        money_total("revenue").alias("total_revenue")
    )
    categories_df = products_df.groupBy("category").agg(
        money_total("total_revenue").alias("category_revenue")
    )
    top_df = top_per_group(
        products_df,
        "category",
        [desc("total_revenue"), "product_id"],
        count,
        "revenue_rank",
    )
    share = try_divide("total_revenue", "category_revenue").alias("category_share")
    return top_df.join(categories_df, "category").select(
        "category", "revenue_rank", "product_id", "total_revenue", share
    )
