"""Forecast daily orders per category as its current level multiplied by global growth and weekly seasonality.

All three are estimated from the full history with exponentially decaying weights. Growth and seasonality are pooled
across categories, since small ones have too few orders to estimate them, and use a longer half-life than the level.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile,
    pmod,
    posexplode,
)

from sluicebox.functions.measures import stable_sum
from sluicebox.plans.feeds import PRODUCTS
from sluicebox.plans.star import Star
from sluicebox.session import materialize

_GROWTH_SPAN_WEEKS = 8
_MAX_WEEKLY_GROWTH = 0.05


def forecast_demand(
    star: Star,
    start: date,
    days: int = 28,
    level_half_life: float = 4.0,
    global_half_life: float = 52.0,
) -> DataFrame:
    """Return forecast and actual orders for ``days`` days from ``start``, for each category with earlier orders.

    Half-lives are in weeks: ``level_half_life`` applies to category levels and ``global_half_life`` to growth
    and seasonality. An outlier dated decades in the past therefore has negligible weight.
    """
    day_offset = datediff("order_date", lit(start)).alias("day")
    daily_orders = materialize(
        star.orders(PRODUCTS).groupBy("category", day_offset).count(), "daily-orders"
    )
    history = daily_orders.filter("day < 0").withColumn("age", expr("(-1 - day) div 7"))
    growth = _estimate_weekly_growth(history, global_half_life)
    seasonality = _estimate_weekly_seasonality(history, global_half_life)
    # Levels are anchored at the middle of the last week, four days before the start date.
    factors = [
        math.exp(growth * (days_ahead + 4) / 7) * seasonality[days_ahead % 7]
        for days_ahead in range(days)
    ]

    levels = _estimate_levels(history, level_half_life, growth)
    forecasts = levels.select(
        "category", "level", posexplode(lit(factors)).alias("day", "factor")
    )
    return forecasts.join(daily_orders, ["category", "day"], "left").select(
        "category",
        date_add(lit(start), "day").alias("forecast_day"),
        coalesce("count", lit(0)).alias("actual_orders"),
        F.round(col("level") * col("factor"), 9).alias("forecast_orders"),
    )


def _apply_decay(order_count: Column, half_life: float) -> Column:
    return order_count * F.pow(0.5, col("age") / half_life)


def _estimate_weekly_growth(history: DataFrame, half_life: float) -> float:
    """Estimate weekly log growth from pairs of weeks, using a weighted median for robustness to seasonal peaks."""
    weekly_orders = history.groupBy("age").agg(F.sum("count").alias("later"))
    week_pairs = weekly_orders.join(
        weekly_orders.select(col("age") - _GROWTH_SPAN_WEEKS, "later").toDF(
            "age", "earlier"
        ),
        "age",
    )
    weight = ceil(_apply_decay(least("earlier", "later"), half_life))
    median = week_pairs.agg(
        percentile(log(col("later") / col("earlier")), 0.5, weight)
    ).first()[0]
    return min(
        max((median or 0.0) / _GROWTH_SPAN_WEEKS, -_MAX_WEEKLY_GROWTH),
        _MAX_WEEKLY_GROWTH,
    )


def _estimate_weekly_seasonality(history: DataFrame, half_life: float) -> list[float]:
    """Return day-of-week factors relative to the daily average, starting from the forecast's first weekday."""
    weekday_totals = dict(
        history.groupBy(pmod("day", lit(7)))
        .agg(stable_sum(_apply_decay(col("count"), half_life)))
        .collect()
    )
    smoothed_totals = [weekday_totals.get(weekday, 0.0) + 1 for weekday in range(7)]
    return [7 * total / sum(smoothed_totals) for total in smoothed_totals]


def _estimate_levels(history: DataFrame, half_life: float, growth: float) -> DataFrame:
    """Estimate each category's current daily order level.

    Divides its decay-weighted orders by the decay-weighted, growth-adjusted number of days since its first sale.
    """
    weekly_decay = 0.5 ** (1 / half_life) * math.exp(-growth)
    weeks_on_sale = greatest(-F.min("day") / 7, lit(1))
    effective_days = 7 * (1 - F.pow(weekly_decay, weeks_on_sale)) / (1 - weekly_decay)
    return history.groupBy("category").agg(
        (stable_sum(_apply_decay(col("count"), half_life)) / effective_days).alias(
            "level"
        )
    )
