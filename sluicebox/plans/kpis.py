"""The eight published KPIs.

Revenue is each clean payment's amount times its order's quantity, regardless of either status, so failed
attempts are included. ``reports.revenue.measures_by_month`` compares it with the amount actually collected.

The revenue KPIs take a DataFrame with a ``revenue`` column: paid orders, or one grain of ``revenue_rollup``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from sluicebox.functions.measures import month_key, stable_sum
from sluicebox.operators.aggregates import rate, sum_by, top_k
from sluicebox.operators.joins import union_all
from sluicebox.plans.feeds import SUCCESS

# Status label used by the published success rate. Prepared statuses are upper-case, so it never matches and
# the rate is 0. It is kept to avoid silently changing the published metric; pass SUCCESS for the correct rate.
PUBLISHED_SUCCESS_LABEL = "Success"

REVENUE_GRAINS = ("order_date", "customer_id", "product_id")


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order into counts (``attempts``, ``successes``) and sums (``attempted``, ``collected``).

    Pre-aggregating makes the join to orders one-to-one, which avoids skew even if a single recurring order
    accounts for a third of all payments.
    """
    is_success = col("payment_status") == SUCCESS
    return payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        stable_sum("amount").alias("attempted"),
        count_if(is_success).alias("successes"),
        stable_sum(when(is_success, col("amount"))).alias("collected"),
    )


def join_payments(
    orders: DataFrame, payments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to ``payments_per_order`` and add ``revenue``. A left join keeps unpaid orders, with nulls."""
    joined = orders.join(payments_per_order(payments), "order_id", how)
    return joined.withColumn("revenue", col("attempted") * col("quantity"))


def revenue_rollup(fact_orders: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Aggregate revenue by day, by customer and by product from a single join, for the five revenue KPIs."""
    paid_orders = join_payments(fact_orders, dim_payments)
    grouped = paid_orders.groupingSets(
        [[grain] for grain in REVENUE_GRAINS], *REVENUE_GRAINS
    )
    return grouped.agg(stable_sum("revenue").alias("revenue"))


def filter_by_grain(rollup: DataFrame, grain: str) -> DataFrame:
    """Filter ``revenue_rollup`` to one of ``REVENUE_GRAINS``."""
    return rollup.filter(col(grain).isNotNull())


def total_revenue(revenue: DataFrame) -> DataFrame:
    """Return total revenue as a single row. The value is null if there are no payments."""
    return sum_by(revenue, total_revenue="revenue")


def total_orders(fact_orders: DataFrame) -> DataFrame:
    """Count clean orders, including cancelled and unpaid ones."""
    return fact_orders.agg(F.count("*").alias("total_orders"))


def total_quantity_sold(fact_orders: DataFrame) -> DataFrame:
    """Sum the ordered quantity across all statuses. Negative quantities reduce the total."""
    return sum_by(fact_orders, total_quantity_sold="quantity")


def revenue_by_month(revenue: DataFrame) -> DataFrame:
    """Sum revenue by order month, not payment month. Months with no paid orders are omitted."""
    return sum_by(
        revenue, month_key("order_date").alias("month"), total_revenue="revenue"
    )


def revenue_by_category(revenue: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sum revenue by product category, pre-aggregating by product so that best-sellers do not skew the join."""
    per_product = sum_by(revenue, "product_id", revenue="revenue")
    with_category = per_product.join(
        dim_products.select("product_id", "category"), "product_id"
    )
    return sum_by(with_category, "category", total_revenue="revenue")


def top_by_revenue(revenue: DataFrame, key: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` values of ``key`` by revenue, breaking ties by ascending key."""
    return top_k(
        sum_by(revenue, key, total_revenue="revenue"),
        "total_revenue",
        count,
        tie_break=key,
    )


def payment_success_rate(
    dim_payments: DataFrame, success_label: str = PUBLISHED_SUCCESS_LABEL
) -> DataFrame:
    """Compute the share of payments whose status equals ``success_label``. ``total_orders`` actually counts payments."""
    return rate(dim_payments, col("payment_status") == success_label).toDF(
        "total_orders", "total_success", "success_rate"
    )


def revenue_kpis(rollup: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Compute all five revenue KPIs from a ``revenue_rollup``, keyed by name."""
    by_day, by_customer, by_product = (
        filter_by_grain(rollup, grain) for grain in REVENUE_GRAINS
    )
    return {
        "total_revenue": total_revenue(by_day),
        "total_revenue_by_month": revenue_by_month(by_day),
        "total_revenue_by_product": revenue_by_category(by_product, products),
        "top_10_customers": top_by_revenue(by_customer, "customer_id"),
        "top_10_products": top_by_revenue(by_product, "product_id"),
    }


def unpivot_kpis(kpis: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot named KPIs into ``kpi``, ``item`` and ``value``. The item is ``all``, a row's key or a metric name."""

    def to_long_format(name: str, df: DataFrame) -> DataFrame:
        if len(df.columns) == 1:
            df = df.select(lit("all"), "*")
        elif len(df.columns) > 2:
            df = df.unpivot([], df.columns, "item", "value")
        return df.toDF("item", "value").select(
            lit(name).alias("kpi"),
            col("item").cast("string"),
            col("value").cast("double"),
        )

    return union_all(to_long_format(name, df) for name, df in kpis.items())
