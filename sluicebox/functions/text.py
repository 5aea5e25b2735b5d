"""Normalise, validate and mask text. Trimming removes only leading and trailing spaces, not other whitespace."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    initcap,
    lit,
    lower,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

# An email address must end with one of these suffixes to pass validation.
EMAIL_SUFFIXES = (".com", ".in", ".net")


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier. Names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this literal name, escaping any special characters."""
    return col(quote_identifier(name))


def text_lower(text: Column) -> Column:
    """Trim and convert to lower case."""
    return lower(trim(text))


def text_upper(text: Column) -> Column:
    """Trim and convert to upper case."""
    return upper(trim(text))


def text_title(text: Column) -> Column:
    """Trim and capitalise each space-separated word: ``on-HOLD`` becomes ``On-hold``."""
    return initcap(trim(text))


def looks_like_email(text: Column, suffixes: Sequence[str] = EMAIL_SUFFIXES) -> Column:
    """Check whether the text contains an ``@`` and ends with one of ``suffixes``."""
    return text.contains("@") & reduce(
        or_, (text.endswith(suffix) for suffix in suffixes)
    )


def mask_email(email: Column) -> Column:
    """Keep only the first character and the domain: ``a***@example.com``.

    Text without an ``@`` has no domain that is safe to show and becomes ``***``. Null stays null.
    """
    masked = concat(
        substring(email, 1, 1), lit("***@"), substring_index(email, "@", -1)
    )
    return when(email.contains("@"), masked).when(email.isNotNull(), "***")


# SQL equivalent of mask_email.
MASK_EMAIL_SQL = """CASE
    WHEN contains(email, '@') THEN left(email, 1) || '***@' || substring_index(email, '@', -1)
    WHEN email IS NOT NULL THEN '***'
END"""
MASK_EMAIL_FUNCTION = f"CREATE OR REPLACE TEMPORARY FUNCTION mask_email(email STRING) RETURN {MASK_EMAIL_SQL}"
