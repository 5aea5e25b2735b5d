"""Data quality reports: rejection reasons, source files and downstream impact.

The rejected tables are deduplicated and have no rejection reasons or lineage, so these reports read the feeds instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    split,
    struct,
    when,
)

from sluicebox.functions.measures import money_total, utc_date
from sluicebox.operators.dedup import DUPLICATE_FLAG, distinct_keys, get_duplicate_rows
from sluicebox.operators.joins import union_all
from sluicebox.operators.prepare import INVALID, Feed
from sluicebox.operators.validate import CLEAN, Parents, is_complete, lacks, verdict
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import CUSTOMERS, FEEDS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.plans.kpis import join_payments
from sluicebox.reports.common import union_feeds
from sluicebox.session import materialize


def _entity(id_column: str) -> str:
    return id_column.removesuffix("_id")


def duplicate_keys(feeds: WholeFeeds) -> DataFrame:
    """Report ``copies``, distinct ``versions`` (1 means exact duplicates) and ``file_count`` per duplicate key."""

    def summarize_duplicates(feed: Feed) -> DataFrame:
        duplicates_df = get_duplicate_rows(
            feeds.prepared(feed), feeds.keys(feed)[feed.key]
        )
        return duplicates_df.groupBy(col(feed.key).alias("id")).agg(
            count("*").alias("copies"),
            count_distinct(struct(*feed.columns)).alias("versions"),
            count_distinct("file_name").alias("file_count"),
        )

    return union_feeds(summarize_duplicates)


def missing_parents(feeds: WholeFeeds) -> DataFrame:
    """Report foreign keys whose parent is missing from its feed (``absent``) or failed validation (``not_clean``)."""

    def find_unresolved_keys(
        child_feed: Feed, foreign_key: str, parent_feed: Feed
    ) -> DataFrame:
        children_by_key = feeds.prepared(child_feed).groupBy(
            col(foreign_key).alias("parent_id")
        )
        referenced_keys_df = children_by_key.agg(
            count("*").alias("child_rows")
        ).dropna()
        parents_by_key = feeds.judged(parent_feed).groupBy(
            col(parent_feed.key).alias("parent_id")
        )
        parent_keys_df = parents_by_key.agg(
            bool_or(verdict(parent_feed) == CLEAN).alias("is_clean")
        )
        unresolved_df = referenced_keys_df.join(
            parent_keys_df, "parent_id", "left"
        ).filter("is_clean IS NOT TRUE")
        return unresolved_df.select(
            lit(f"{_entity(child_feed.key)}_{_entity(foreign_key)}").alias("relation"),
            "parent_id",
            "child_rows",
            when(col("is_clean").isNull(), "absent")
            .otherwise("not_clean")
            .alias("cause"),
        )

    return union_all(
        find_unresolved_keys(feed, key, FEEDS[parent])
        for feed in FEEDS.values()
        for key, parent in feed.parents.items()
    )


def refused_with_reasons(feeds: WholeFeeds, feed: Feed = ORDERS) -> DataFrame:
    """Return distinct invalid rows with a flag per rejection reason, including orders missing only one parent."""
    invalid_df = feeds.judged(feed).filter(verdict(feed) != CLEAN)
    return invalid_df.select(
        *feed.columns,
        (~is_complete(feed)).alias("is_incomplete"),
        col(DUPLICATE_FLAG).alias("is_repeated"),
        *(
            col(lacks(column)).alias(f"lacks_{_entity(column)}")
            for column in feed.parents
        ),
    ).distinct()


def _collect_rejection_reasons(feeds: WholeFeeds) -> DataFrame:
    """Return the rows of all feeds with their source file and comma-separated ``reasons`` (empty for valid rows)."""

    def evaluate_rules(feed: Feed, parents: Parents | None = None) -> DataFrame:
        rules = {
            "missing_value": ~is_complete(feed),
            **{
                f"bad_{field.name}": col(field.flag) == INVALID
                for field in feed.checked
            },
            "repeated_id": col(DUPLICATE_FLAG),
            **{
                f"no_{_entity(column)}": col(lacks(column)) & col(column).isNotNull()
                for column in feed.parents
            },
        }
        reasons = concat_ws(
            ",", *(when(failed, reason) for reason, failed in rules.items())
        ).alias("reasons")
        return feeds.judged(feed, parents).select(
            col(feed.key).alias("id"), "file_name", DUPLICATE_FLAG, reasons
        )

    # Orders are used in both the report and the payments lookup, and are too expensive to validate twice.
    orders_df = materialize(evaluate_rules(ORDERS), "order-findings")
    payments_df = evaluate_rules(
        PAYMENTS,
        {
            "order_id": orders_df.filter("reasons = ''").select(
                col("id").alias("order_id")
            )
        },
    )
    return union_feeds(
        {
            CUSTOMERS: evaluate_rules(CUSTOMERS),
            PRODUCTS: evaluate_rules(PRODUCTS),
            ORDERS: orders_df,
            PAYMENTS: payments_df,
        }.get
    )


def reject_reasons(feeds: WholeFeeds) -> DataFrame:
    """Count failing rows per feed and rule, and those that fail only that rule and would be recovered by a fix."""
    combinations_df = (
        _collect_rejection_reasons(feeds)
        .filter("reasons != ''")
        .groupBy("feed", "reasons")
        .count()
    )
    reasons_df = combinations_df.withColumn("reason", explode(split("reasons", ",")))
    return reasons_df.groupBy("feed", "reason").agg(
        F.sum("count").alias("failing_rows"),
        F.sum(when(col("reason") == col("reasons"), col("count")).otherwise(0)).alias(
            "sole_reason_rows"
        ),
    )


def file_quality(feeds: WholeFeeds) -> DataFrame:
    """Report total, valid and duplicate-key row counts and the failure rate for each landed file."""
    reasons_df = _collect_rejection_reasons(feeds)
    files_df = reasons_df.groupBy("feed", "file_name").agg(
        count("*").alias("total_rows"),
        count_if(col("reasons") == "").alias("clean_rows"),
        count_if(DUPLICATE_FLAG).alias("repeated_rows"),
    )
    return files_df.withColumn(
        "failed_share", (col("total_rows") - col("clean_rows")) / col("total_rows")
    )


def reject_cascade(feeds: WholeFeeds) -> DataFrame:
    """Report otherwise valid orders, payments and revenue excluded from the KPIs per rejected customer or product."""

    def get_rejected_ids(feed: Feed) -> DataFrame:
        return distinct_keys(
            feeds.judged(feed).filter(verdict(feed) != CLEAN), feed.key
        ).toDF("id")

    orders_df = join_payments(
        feeds.sound(ORDERS), feeds.sound(PAYMENTS), "left"
    ).withColumnsRenamed(ORDERS.parents)
    unpivoted_df = orders_df.unpivot(
        ["attempts", "revenue"], list(ORDERS.parents.values()), "feed", "id"
    )
    impact_df = unpivoted_df.groupBy("feed", "id").agg(
        count("*").alias("blocked_orders"),
        F.sum("attempts").alias("blocked_payments"),
        money_total("revenue").alias("blocked_revenue"),
    )
    return (
        union_feeds(get_rejected_ids, (CUSTOMERS, PRODUCTS))
        .join(impact_df, ["feed", "id"], "left")
        .fillna(0)
    )


def late_arrivals(feeds: WholeFeeds) -> DataFrame:
    """Count orders and payments by days from business date to arrival, with the cumulative share at each delay."""
    business_dates = {ORDERS: col("order_date"), PAYMENTS: utc_date("payment_date")}

    def compute_delays(feed: Feed) -> DataFrame:
        delay_days = datediff(col("landed_at").cast("date"), business_dates[feed])
        return feeds.prepared(feed).select(delay_days.alias("delay_days"))

    by_delay = union_feeds(compute_delays, business_dates).groupBy("feed", "delay_days")
    counts_df = by_delay.agg(count("delay_days").alias("row_count")).filter(
        "row_count > 0"
    )
    # Window partitions stay small: one row per distinct delay, bounded by the date range.
    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("row_count").over(
        feed_window.orderBy("delay_days")
    ) / F.sum("row_count").over(feed_window)
    return counts_df.withColumn("cumulative_share", cumulative_share)
