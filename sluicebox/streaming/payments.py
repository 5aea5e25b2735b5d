"""Incremental tables over the raw payment stream.

State is kept in Parquet tables rather than in Spark's state store. This needs no watermark, so late data is
never dropped. It also lets each batch pre-aggregate duplicates before the shuffle and salt hot keys,
which the state store cannot do because it assigns each key to a fixed partition.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from sluicebox.functions.measures import stable_sum, utc_date
from sluicebox.operators.dedup import get_new_rows
from sluicebox.operators.joins import flag_matching_ids, join_many
from sluicebox.operators.prepare import prepare
from sluicebox.plans.feeds import FAILED, ORDERS, PAYMENTS, SUCCESS
from sluicebox.session import materialize
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import GOLD, SILVER, STATE, Warehouse
from sluicebox.streaming.trigger import update_table_from_stream

# Up to this many rows per order id, comparing every order-payment pair is cheap enough.
_MAX_SIMPLE_JOIN_ROWS = 32


def update_distinct_payments(warehouse: Warehouse, raw_payments: DataFrame) -> Table:
    """Deduplicate and append prepared payment rows, no matter how late a duplicate arrives."""
    payments = prepare(raw_payments, PAYMENTS).select(*PAYMENTS.columns)
    return update_table_from_stream(
        warehouse, SILVER, "payments_distinct", payments, _append_unseen
    )


def _append_unseen(table: Table, payments: DataFrame, batch_no: int | None) -> None:
    table.append(get_new_rows(payments, table.read_if_exists(), PAYMENTS.key), batch_no)


def update_daily_payments(warehouse: Warehouse, raw_payments: DataFrame) -> Table:
    """Update attempts, successes, failures and amount collected per UTC day and method from new, distinct payments."""
    state_table = warehouse.table(STATE, "daily_payments_counted")

    def aggregate_batch(
        table: Table, payments: DataFrame, batch_no: int | None
    ) -> None:
        _append_unseen(state_table, payments, batch_no)
        table.replace(
            _update_daily_totals(
                state_table.read_batches([batch_no]), table.read_if_exists()
            ),
            batch_no,
        )

    payments = prepare(raw_payments, PAYMENTS).select(*PAYMENTS.columns)
    return update_table_from_stream(
        warehouse,
        GOLD,
        "daily_payments",
        payments.dropna(subset=["payment_id", "payment_date"]),
        aggregate_batch,
    )


def _update_daily_totals(
    payments: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    is_success = col("payment_status") == SUCCESS
    metrics_df = payments.select(
        utc_date("payment_date").alias("payment_day"),
        "payment_method",
        lit(1).alias("attempts"),
        is_success.cast("int").alias("successes"),
        (col("payment_status") == FAILED).cast("int").alias("failures"),
        when(is_success, col("amount")).otherwise(0.0).alias("collected"),
    )
    if existing_df is not None:
        metrics_df = metrics_df.unionByName(existing_df)
    return metrics_df.groupBy("payment_day", "payment_method").agg(
        *(F.sum(name).alias(name) for name in ("attempts", "successes", "failures")),
        stable_sum("collected").alias("collected"),
    )


def update_payment_matches(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    tolerance: timedelta = timedelta(days=30),
) -> Table:
    """Join orders to payments on order id and append the pairs that landed within ``tolerance`` of each other.

    Either side may arrive first. A pair is written by the batch containing the later row. Each batch joins only
    against earlier rows that landed within ``tolerance`` of its own time range.
    """
    state_table = warehouse.table(STATE, "payment_matches_arrived")

    def match_batch(table: Table, batch_df: DataFrame, batch_no: int | None) -> None:
        state_table.append(batch_df, batch_no)
        new_df = state_table.read_batches([batch_no])
        existing_df = state_table.read_batches(range(batch_no or 0))
        table.append(
            _join_incremental(
                new_df,
                _filter_to_join_window(existing_df, new_df, tolerance),
                tolerance,
            ),
            batch_no,
        )

    orders = (
        prepare(raw_orders, ORDERS)
        .select("order_id", "quantity", "landed_at")
        .dropna(subset="order_id")
    )
    payments = prepare(raw_payments, PAYMENTS).select(
        "order_id", "payment_id", "amount", "landed_at"
    )
    combined_df = orders.unionByName(
        payments.dropna(subset=["order_id", "payment_id"]), allowMissingColumns=True
    )
    return update_table_from_stream(
        warehouse, SILVER, "payment_matches", combined_df, match_batch
    )


def _filter_to_join_window(
    existing_df: DataFrame, new_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    bounds = new_df.agg(
        F.min("landed_at").cast("string"), F.max("landed_at").cast("string")
    ).first()
    min_ts, max_ts = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return existing_df.filter(
        col("landed_at").between(min_ts - tolerance, max_ts + tolerance)
    )


def _join_incremental(
    new_df: DataFrame, existing_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join new payments to all orders, and existing payments to new orders.

    Most rows are joined on order id alone. Only hot keys use the more expensive time-bucketed join.
    """
    combined_df = new_df.withColumn("is_new", lit(True)).union(
        existing_df.withColumn("is_new", lit(False))
    )
    hot_keys_df = (
        combined_df.groupBy("order_id")
        .count()
        .filter(col("count") > _MAX_SIMPLE_JOIN_ROWS)
        .select("order_id")
    )
    flagged_df = flag_matching_ids(
        combined_df, materialize(hot_keys_df, "crowded-orders"), "order_id", "crowded"
    )
    regular_df, skewed_df = (
        flagged_df.filter(col("crowded") == is_hot).drop("crowded")
        for is_hot in (False, True)
    )
    return _join_by_id(regular_df, tolerance).union(
        _join_by_time_bucket(skewed_df, tolerance)
    )


def _join_by_id(df: DataFrame, tolerance: timedelta) -> DataFrame:
    orders = df.filter("payment_id IS NULL")
    payments = df.filter("payment_id IS NOT NULL")
    joined_df = payments.alias("payment").join(
        orders.alias("order").hint("merge"), "order_id"
    )
    order_ts = col("order.landed_at")
    payment_ts = col("payment.landed_at")
    matched_df = joined_df.filter("order.is_new OR payment.is_new").filter(
        F.abs(payment_ts - order_ts) <= tolerance
    )
    columns = "order_id", "payment.payment_id", "order.quantity", "payment.amount"
    return matched_df.select(*columns, (payment_ts < order_ts).alias("payment_first"))


def _join_by_time_bucket(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the same pairs as ``_join_by_id``, using a join that scales to hot keys.

    The join key combines the order id with a time bucket of width ``tolerance``, so rows that landed far apart are
    never compared. Duplicate rows are aggregated before the join, and their pairs are exploded again afterwards.
    """
    since_epoch = col("landed_at") - lit("1970-01-01").cast("timestamp_ntz")
    time_bucket = call_function(
        "div", since_epoch, lit(max(tolerance, timedelta(seconds=1)))
    )
    counts_df = materialize(
        df.groupBy(*df.columns).count().withColumn("period", time_bucket), "arrivals"
    )

    def explode_join_keys(
        side: str, side_df: DataFrame, join_keys: list[Column]
    ) -> DataFrame:
        exploded_df = side_df.withColumn(
            "slot", explode(array_compact(array(*join_keys)))
        )
        return exploded_df.select(
            struct("*").alias(side), xxhash64("slot").alias("key"), _row_id(side)
        )

    def build_key(offset: int, payment_is_new: Column | bool) -> Column:
        return struct(
            "order_id",
            (col("period") + offset).alias("period"),
            lit(payment_is_new).alias("is_new"),
        )

    offsets = (-1, 0, 1)
    order_keys = [
        *(build_key(offset, True) for offset in offsets),
        *(when(col("is_new"), build_key(offset, False)) for offset in offsets),
    ]
    orders = explode_join_keys(
        "order", counts_df.filter("payment_id IS NULL"), order_keys
    )
    payments = explode_join_keys(
        "payment",
        counts_df.filter("payment_id IS NOT NULL"),
        [build_key(0, col("is_new"))],
    )
    order_ts = col("order.landed_at")
    payment_ts = col("payment.landed_at")
    matched_df = (
        join_many(payments, orders, "key")
        .filter(F.abs(payment_ts - order_ts) <= tolerance)
        .filter("order.slot = payment.slot")
    )
    for side in ("order", "payment"):
        matched_df = matched_df.withColumn(
            "copy", explode(sequence(lit(1), f"{side}.count"))
        )
    columns = "order.order_id", "payment.payment_id", "order.quantity", "payment.amount"
    return matched_df.select(*columns, (payment_ts < order_ts).alias("payment_first"))


def _row_id(side: str) -> Column:
    """Return a row hash that distributes a hot key's distinct rows across salt buckets."""
    return xxhash64("payment_id", "quantity", "amount", "landed_at").alias(
        f"{side}_row_id"
    )
