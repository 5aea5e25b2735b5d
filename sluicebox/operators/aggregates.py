"""Common aggregations for published metrics. Each performs a map-side reduction before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sluicebox.functions.measures import round_money, rounded_ratio, stable_sum


def sum_by(df: DataFrame, *keys: Column | str, **measures: Column | str) -> DataFrame:
    """Sum each named measure grouped by ``keys``. Without keys, return one row, with null sums for empty input."""
    return df.groupBy(*keys).agg(
        *(stable_sum(measure).alias(name) for name, measure in measures.items())
    )


def rate(df: DataFrame, condition: Column, digits: int = 2) -> DataFrame:
    """Return one row with the total count (``rows``), the count ``matching`` the condition and the rounded ``rate``.

    ``matching`` and ``rate`` are null for empty input.
    """
    counts = df.agg(
        count("*").alias("rows"),
        F.sum(when(condition, 1).otherwise(0)).alias("matching"),
    )
    return counts.withColumn(
        "rate", rounded_ratio(col("matching"), col("rows"), digits)
    )


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` rounded to four decimals, breaking ties by ascending ``tie_break``."""
    return df.orderBy(round_money(col(measure)).desc(), tie_break).limit(k)
