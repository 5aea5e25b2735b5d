"""Parse raw strings into typed values.

Each parser accepts one documented format and returns null for anything else. The result does not depend
on the session's ANSI mode or time zone, and malformed input never fails a job.

Spark's casts are too lenient (``45296`` parses as a year and ``1d`` as a number), so a regex validates the input.
The regex costs several times as much as the cast, so values in the common format take a fast path that skips it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    current_timezone,
    lit,
    octet_length,
    substring,
    when,
)

_PAD = r"[ \t]*"
_DATE = r"\d{4}-\d\d?-\d\d?"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_UTC_NAMES = ("UTC", "Etc/UTC")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_id(text: Column) -> Column:
    """Parse a 64-bit integer id with an optional sign. ``007`` parses as 7, while ``7.0`` is invalid."""
    # This cast is already strict but slow on invalid input, so filter out words and decimals first.
    return when((text < "A") & ~text.contains("."), text.try_cast("bigint"))


def read_number(text: Column) -> Column:
    """Parse a signed decimal with an optional exponent, or ``NaN``."""
    fast_path = substring(text, -1, 1).between("0", "9")
    return when(
        fast_path | _matches_pattern(text, rf"{_PAD}(?:{_DECIMAL}|NaN){_PAD}"),
        text.try_cast("double"),
    )


def read_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, with no leading or trailing characters."""
    return when(_matches_pattern(text, r"\d{4}-\d\d-\d\d"), text.try_cast("date"))


def read_date(text: Column) -> Column:
    """Parse a valid date, allowing single-digit months and days. Anything after a space or ``T`` is ignored."""
    fast_path = (octet_length(text) == len("yyyy-MM-dd")) & (
        substring(text, -3, 1) == "-"
    )
    return when(
        fast_path | _matches_pattern(text, rf"{_PAD}{_DATE}(?:[ T](?s:.*)|{_PAD})"),
        text.try_cast("date"),
    )


def read_time(text: Column) -> Column:
    """Parse a timestamp, assuming midnight if it has no time and UTC if it has no offset."""
    fast_path = (octet_length(text) == len("yyyy-MM-dd HH:mm:ss")) & (
        substring(text, -3, 1) == ":"
    )
    trimmed = btrim(text, lit(" \t"))
    # The first branch is constant-folded, so UTC sessions avoid parsing a time zone for every row.
    with_tz = (
        when(current_timezone().isin(*_UTC_NAMES) | text.rlike(_TIME + _ZONE), text)
        .when(text.contains(":"), concat(trimmed, lit("Z")))
        .otherwise(concat(trimmed, lit(" 00:00:00Z")))
    )
    return when(
        fast_path | _matches_pattern(text, rf"{_PAD}{_DATE}(?:{_TIME}{_ZONE}?)?{_PAD}"),
        with_tz.try_cast("timestamp"),
    )
