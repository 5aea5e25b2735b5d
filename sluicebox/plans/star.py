"""Star schema access for reports and models, read from a warehouse or computed from full feeds."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.operators.dedup import get_latest_per_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.prepare import Feed
from sluicebox.operators.skew import SaltedKey, resolve_salted_key
from sluicebox.operators.validate import filter_valid
from sluicebox.plans import gold, kpis
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.sources.warehouse import GOLD, Warehouse

_GOLD_TABLES = {
    "customers": "dim_customer",
    "products": "dim_products",
    "orders": "fact_orders",
    "payments": "dim_payments",
}


class Star(ABC):
    """Interface to the clean tables and their joins. ``dimensions`` selects the feeds to join: customers or products."""

    @abstractmethod
    def _rows(self, feed: Feed) -> DataFrame:
        """Return the feed's clean rows. Orphaned rows may be included, since the joins in this class drop them."""

    @abstractmethod
    def key(self, feed: Feed, column: str) -> SaltedKey:
        """Return the salted join key, with its hot values, for one of the feed's id columns."""

    @abstractmethod
    def payments(self) -> DataFrame:
        """Return the clean payments."""

    def customers(self) -> DataFrame:
        """Return the customer dimension."""
        return self._rows(CUSTOMERS)

    def products(self) -> DataFrame:
        """Return the product dimension."""
        return self._rows(PRODUCTS)

    def orders(self, *dimensions: Feed) -> DataFrame:
        """Return the order fact table joined to ``dimensions``."""
        return self._join_dimensions(self._rows(ORDERS), *dimensions)

    def payments_of(self, orders: DataFrame) -> DataFrame:
        """Join clean payments to ``orders``, which may be a subset of all orders."""
        return lookup_join(self._rows(PAYMENTS), orders, self.key(PAYMENTS, "order_id"))

    def paid_orders(self, *dimensions: Feed) -> DataFrame:
        """Return orders that have a clean payment, with the totals from ``kpis.join_payments``."""
        # Join payments first, while orders may still be partitioned by order id.
        return self._join_dimensions(
            kpis.join_payments(self._rows(ORDERS), self._rows(PAYMENTS)), *dimensions
        )

    def orders_with_payments(self, *dimensions: Feed) -> DataFrame:
        """Like ``paid_orders``, but also include unpaid orders, with null totals."""
        return self._join_dimensions(
            kpis.join_payments(self._rows(ORDERS), self._rows(PAYMENTS), "left"),
            *dimensions
        )

    def _join_dimensions(self, orders: DataFrame, *dimensions: Feed) -> DataFrame:
        for feed in dimensions:
            orders = lookup_join(orders, self._rows(feed), self.key(ORDERS, feed.key))
        return orders


@dataclass(frozen=True)
class StoredStar(Star):
    """Snapshot of a warehouse's gold tables as of the last completed update, isolated from any running update."""

    warehouse: Warehouse

    def _rows(self, feed: Feed) -> DataFrame:
        return self.warehouse.read(GOLD, _GOLD_TABLES[feed.name])

    def key(self, feed: Feed, column: str) -> SaltedKey:
        return resolve_salted_key(self._rows(feed), column)

    def payments(self) -> DataFrame:
        return self._rows(PAYMENTS)


@dataclass(frozen=True)
class FeedStar(Star):
    """Star schema computed from full feeds. The joins that add parent columns also enforce referential integrity."""

    feeds: WholeFeeds

    def _rows(self, feed: Feed) -> DataFrame:
        return self.feeds.sound(feed).select(*feed.raw_columns)

    def key(self, feed: Feed, column: str) -> SaltedKey:
        return self.feeds.keys(feed)[column]

    def payments(self) -> DataFrame:
        return gold.dim_payments(self.payments_of(self.orders()))

    def _join_dimensions(self, orders: DataFrame, *dimensions: Feed) -> DataFrame:
        return gold.with_amounts(super()._join_dimensions(orders, PRODUCTS, CUSTOMERS))


class LatestCopyStar(FeedStar):
    """Star schema with a more lenient duplicate policy: keep the last row to arrive for each id, then validate it.

    If that row is invalid, the id is dropped; there is no fallback to an earlier row.
    """

    def _rows(self, feed: Feed) -> DataFrame:
        prepared_df = self.feeds.prepared(feed).select(*feed.columns, "landed_at")
        return filter_valid(
            get_latest_per_key(prepared_df, [feed.key], ["landed_at"]), feed
        ).select(*feed.raw_columns)
