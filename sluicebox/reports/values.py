"""Column-level reports on data preparation: cast failures, cleaning effects and failed validation checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    stack,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from sluicebox.operators.joins import union_all
from sluicebox.operators.prepare import INVALID, Feed, Field, cast_columns, flag_checks
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import CUSTOMERS, PRODUCTS
from sluicebox.reports.common import union_feeds
from sluicebox.session import create_small_df

# Whitespace characters that pad source values and that trim() does not remove.
_UNTRIMMED = ("\t", "\N{NO-BREAK SPACE}")


def _text_columns(feeds: WholeFeeds, feed: Feed) -> set[str]:
    return {name for name, dtype in feeds.prepared(feed).dtypes if dtype == "string"}


def cast_failures(feeds: WholeFeeds) -> DataFrame:
    """Report the null count, cast failure count and most frequent unparseable value for each non-string column."""

    def count_cast_outcomes(feed: Feed) -> DataFrame:
        raw_df = feeds.raw(feed)
        typed_fields = [
            field
            for field in feed.fields
            if field.name not in _text_columns(feeds, feed)
        ]
        # Aggregate before unpivoting: nearly all rows have no cast failures and collapse into one group.
        patterns_df = raw_df.groupBy(
            *(
                col(field.name).isNull().alias(f"{field.name}_is_null")
                for field in typed_fields
            ),
            *(
                when(field.read(col(field.name)).isNull(), col(field.name)).alias(
                    field.name
                )
                for field in typed_fields
            ),
        ).count()
        stack_args = (
            arg
            for field in typed_fields
            for arg in (lit(field.name), f"{field.name}_is_null", field.name)
        )
        unpivoted_df = patterns_df.select(
            stack(lit(len(typed_fields)), *stack_args).alias(
                "column_name", "is_null", "text"
            ),
            "count",
        )
        zero_counts_df = create_small_df(
            raw_df.sparkSession,
            [(field.name, 0) for field in typed_fields],
            "column_name string, count bigint",
        )
        return unpivoted_df.unionByName(zero_counts_df, allowMissingColumns=True)

    counts_df = (
        union_feeds(count_cast_outcomes)
        .groupBy("feed", "column_name", "is_null", "text")
        .agg(F.sum("count").alias("rows"))
    )
    cast_failed = col("text").isNotNull()
    return counts_df.groupBy("feed", "column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(when(col("is_null"), col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(when(cast_failed, col("rows")).otherwise(0)).alias("unreadable_rows"),
        F.min(when(cast_failed, struct(-col("rows"), "text")))["text"].alias(
            "top_unreadable"
        ),
    )


def cleaning_effects(feeds: WholeFeeds) -> DataFrame:
    """Count trimmed, case-normalized and default-filled values for each column that is a string or has a default.

    Also counts issues that cleaning does not fix: blank values, and values still padded with a tab or a
    no-break space, which split a region or category into separate groups in every report.
    """

    def build_effect_counts(field: Field, is_string: bool) -> Column:
        raw_value = col(field.name)
        parsed = field.read(raw_value)
        trimmed = trim(raw_value)
        conditions = dict.fromkeys(
            ["trimmed", "recased", "blank", "padded", "filled"], lit(False)
        )
        if is_string:
            padded = substring(trimmed, 1, 1).isin(*_UNTRIMMED) | substring(
                trimmed, -1, 1
            ).isin(*_UNTRIMMED)
            conditions.update(
                trimmed=trimmed != raw_value,
                recased=parsed != trimmed,
                blank=trimmed == "",
                padded=padded,
            )
        if field.default is not None:
            conditions.update(
                filled=(
                    raw_value.isNull()
                    if is_string
                    else nanvl(parsed, lit(None)).isNull()
                )
            )
        count_exprs = (
            count_if(condition).alias(f"{effect}_rows")
            for effect, condition in conditions.items()
        )
        return struct(lit(field.name).alias("column_name"), *count_exprs)

    def summarize_feed(feed: Feed) -> DataFrame:
        string_columns = _text_columns(feeds, feed)
        fields = [
            field
            for field in feed.fields
            if field.name in string_columns or field.default is not None
        ]
        counts_df = feeds.raw(feed).agg(
            array(
                *(
                    build_effect_counts(field, field.name in string_columns)
                    for field in fields
                )
            ).alias("all")
        )
        return counts_df.select(inline("all"))

    return union_feeds(summarize_feed)


def failed_checks(feeds: WholeFeeds) -> DataFrame:
    """Count email and price validation failures by cause, to distinguish bad data from overly strict rules.

    Emails that fail only on their top-level domain are grouped by it, showing how many would pass if it were allowed.
    """
    email, price = col("email"), col("price")
    tld_cause = concat(
        lit("ends in ."), substring_index(substring_index(email, "@", -1), ".", -1)
    )
    email_cause = when(email.contains("@"), tld_cause).otherwise("no @")
    price_cause = (
        when(price == 0, "zero").when(price < 0, "negative").otherwise("unreadable")
    )

    def get_failures(feed: Feed, column: str, cause: Column) -> DataFrame:
        checked_df = flag_checks(
            cast_columns(feeds.raw(feed).withColumn("sent", col(column)), feed), feed
        )
        return checked_df.filter(col(f"{column}_valid") == INVALID).select(
            lit(feed.name).alias("feed"),
            lit(column).alias("column_name"),
            when(col("sent").isNull(), "missing").otherwise(cause).alias("cause"),
        )

    failures_df = union_all(
        [
            get_failures(CUSTOMERS, "email", email_cause),
            get_failures(PRODUCTS, "price", price_cause),
        ]
    )
    return failures_df.groupBy(*failures_df.columns).agg(count("*").alias("row_count"))
