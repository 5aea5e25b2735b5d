"""Shared helpers for reports that span multiple feeds."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sluicebox.operators.joins import union_all
from sluicebox.operators.prepare import Feed
from sluicebox.plans.feeds import FEEDS


def union_feeds(
    build_df: Callable[[Feed], DataFrame], feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Union the results of ``build_df`` for each feed, adding the feed name as a leading ``feed`` column."""
    return union_all(
        build_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in feeds
    )
