"""Mask email addresses for users who are not on an allow-list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_user, lit, when

from sluicebox.functions.text import mask_email


def is_allowed(allow_list: DataFrame | None, user: str | None = None) -> Column:
    """Check whether ``user`` (the session user by default) exactly matches an ``email`` in the allow-list.

    Returns a subquery that Spark evaluates once per query rather than once per row. If there is no
    allow-list, all users are denied.
    """
    if allow_list is None:
        return lit(False)
    username = current_user() if user is None else lit(user)
    return allow_list.filter(col("email") == username).exists()


def mask_unless_allowed(
    df: DataFrame, column: str, allow_list: DataFrame | None, user: str | None = None
) -> DataFrame:
    """Mask the email addresses in ``column`` unless the user is on the allow-list. One check applies to all rows."""
    email = col(column)
    return df.withColumn(
        column, when(is_allowed(allow_list, user), email).otherwise(mask_email(email))
    )
