"""Sums, ratios and date keys for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    rint,
    signum,
    substring,
    try_divide,
    unix_seconds,
    when,
)

_FRACTION_SCALE = 1e9
# Relative tolerance: a few units in the last place (ULPs) of a double.
_FLOAT_TOLERANCE = 1e-15
_SECONDS_PER_DAY = 86_400


def stable_sum(value: Column | str) -> Column:
    """Sum doubles without rounding, so that monetary totals do not depend on row order or partitioning.

    Whole units and billionths are summed separately. Both are integers, which doubles add exactly up to
    2**53 and with normal precision beyond that, so unlike a decimal sum, this never fails on extreme amounts.
    Any residual below a billionth is added unchanged, unless it is only floating-point representation error.
    Returns null if there are no non-null values.
    """
    value = col(value) if isinstance(value, str) else value
    fraction = nanvl(value - rint(value), lit(0.0)) * _FRACTION_SCALE
    residual = fraction - rint(fraction)
    correction = when(
        F.abs(residual) > F.abs(value) * (_FLOAT_TOLERANCE * _FRACTION_SCALE), residual
    ).otherwise(0.0)
    units = F.sum(rint(value))
    billionths = F.sum(rint(fraction))
    # Scaling the units up gives the double nearest to the decimal total, but would overflow for extreme totals.
    total = when(
        F.abs(units) * _FLOAT_TOLERANCE < 1,
        (units * _FRACTION_SCALE + billionths) / _FRACTION_SCALE,
    )
    return (
        total.otherwise(units + billionths / _FRACTION_SCALE)
        + F.sum(correction) / _FRACTION_SCALE
    )


def round_money(value: Column) -> Column:
    """Round half up to four decimal places, treating values within 1e-9 of a midpoint as that midpoint."""
    return F.round(value + signum(value) / _FRACTION_SCALE, 4)


def money_total(value: Column | str) -> Column:
    """Return the sum rounded half up to four decimal places, or 0 if there are no non-null values."""
    return round_money(coalesce(stable_sum(value), lit(0.0)))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return ``numerator / denominator`` rounded half up, or null if ``denominator`` is 0."""
    return F.round(try_divide(numerator, denominator), scale)


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    day = col(day) if isinstance(day, str) else day
    return substring(day.cast("string"), 1, 7)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
