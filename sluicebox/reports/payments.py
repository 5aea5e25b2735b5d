"""Reconcile clean payments with their orders, and detect anomalies that validation cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    struct,
    unix_micros,
    when,
)

from sluicebox.functions.measures import round_money, rounded_ratio
from sluicebox.operators.ordering import with_lag
from sluicebox.operators.outliers import sigma_clip
from sluicebox.plans.feeds import PAYMENTS, PRODUCTS, SUCCESS
from sluicebox.plans.star import Star
from sluicebox.session import materialize, create_small_df

# Prepared payment methods are upper-case, so this label cannot collide with one.
ALL_METHODS = "all"


def success_rate_by_method(star: Star) -> DataFrame:
    """Compute the success rate per payment method, plus an ``all`` row that is present even with no payments."""
    payments = star.payments()
    method_counts = payments.groupBy("payment_method").agg(
        count("*").alias("payments"),
        count_if(col("payment_status") == SUCCESS).alias("successes"),
    )
    exploded_df = method_counts.withColumn(
        "payment_method", explode(array("payment_method", lit(ALL_METHODS)))
    )
    zero_counts = create_small_df(
        method_counts.sparkSession,
        [(ALL_METHODS, 0, 0)],
        "method string, payments bigint, successes bigint",
    )
    by_method = exploded_df.union(zero_counts).groupBy("payment_method")
    totals = by_method.agg(
        F.sum("payments").alias("payments"), F.sum("successes").alias("successes")
    )
    return totals.withColumn(
        "success_rate", rounded_ratio(col("successes"), col("payments"))
    )


def order_settlement(star: Star) -> DataFrame:
    """Classify each order by its successful payments as settled (to within a cent), unpaid, underpaid or overpaid."""
    orders = star.orders_with_payments().fillna(
        0, ["attempts", "successes", "collected"]
    )
    balance = round_money(col("total_amount") - col("collected"))
    settlement = (
        when(F.abs(balance) < 0.01, "settled")
        .when(col("successes") == 0, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.select(
        "order_id",
        "total_amount",
        "attempts",
        round_money(col("collected")).alias("paid_amount"),
        balance.alias("balance"),
        settlement.alias("settlement"),
    )


def double_charges(star: Star, within_seconds: int = 600) -> DataFrame:
    """Find successful payments repeated for the same order and amount within ``within_seconds``, under a new id."""
    sort_columns = ["amount", "payment_date", "payment_id"]
    charges = star.payments().filter(
        (col("payment_status") == SUCCESS) & (col("amount") > 0)
    )
    charges = charges.select("order_id", *sort_columns)
    lagged_df = with_lag(
        charges,
        star.key(PAYMENTS, "order_id"),
        sort_columns,
        struct(*sort_columns),
        "previous",
    )
    gap_seconds = (
        unix_micros("payment_date") - unix_micros("previous.payment_date")
    ) / 1e6
    return lagged_df.filter(
        (col("amount") == col("previous.amount")) & (gap_seconds <= within_seconds)
    ).select(
        "payment_id",
        col("previous.payment_id").alias("previous_payment_id"),
        "order_id",
        "amount",
        gap_seconds.alias("gap_seconds"),
    )


def amount_outliers(star: Star, sigmas: float = 3.0) -> DataFrame:
    """Find positive amounts that are outliers for their product category, such as cents entered as whole units."""
    amounts = (
        star.payments_of(star.orders(PRODUCTS))
        .filter("amount > 0")
        .select("payment_id", "category", "amount")
    )
    return sigma_clip(
        materialize(amounts, "amounts"), "category", log("amount"), sigmas
    )
