"""The pipeline's datasets, with their inputs and refresh functions, in topological order.

There are 26 published datasets: 4 bronze, 9 silver and 13 gold. Intermediate tables in the state layer
hold results shared by several of them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from sluicebox.operators.prepare import Feed
from sluicebox.plans import gold, kpis
from sluicebox.plans.feeds import CUSTOMERS, FEEDS, ORDERS, PAYMENTS, PRODUCTS
from sluicebox.plans.silver import (
    CURRENT_CUSTOMERS,
    SilverFeed,
    upsert_current_customers,
)
from sluicebox.sources.warehouse import BRONZE, GOLD, SILVER, STATE

if TYPE_CHECKING:
    from sluicebox.plans.pipeline import Pipeline


@dataclass(frozen=True)
class Dataset:
    """A pipeline dataset. The sum of ``control_column`` is reported with the row count to reconcile runs."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    refresh: Callable[["Pipeline"], None]
    control_column: str | None = None


def _feed_datasets(feed: Feed, control_column: str | None = None) -> Iterator[Dataset]:
    """Yield a feed's raw, validation result, clean and rejected datasets."""

    def ingest(pipeline: "Pipeline") -> None:
        pipeline.landing.ingest(feed, pipeline.warehouse)

    def validate(pipeline: "Pipeline") -> None:
        SilverFeed(pipeline.warehouse, feed).judge_new_rows(
            pipeline.raw_stream(feed), pipeline.reject_if_missing
        )

    def accept(pipeline: "Pipeline") -> None:
        SilverFeed(pipeline.warehouse, feed).accept()

    def quarantine(pipeline: "Pipeline") -> None:
        SilverFeed(pipeline.warehouse, feed).quarantine()

    parent_tables = (FEEDS[parent].clean_table for parent in feed.parents.values())
    yield Dataset(feed.raw_table, BRONZE, (), ingest)
    yield Dataset(feed.verdict_table, STATE, (feed.raw_table, *parent_tables), validate)
    yield Dataset(
        feed.clean_table, SILVER, (feed.verdict_table,), accept, control_column
    )
    yield Dataset(
        feed.rejected_table, SILVER, (feed.verdict_table,), quarantine, control_column
    )


def _view(
    name: str,
    query: Callable[..., DataFrame],
    inputs: list[str],
    control_column: str | None = None,
    layer: str = GOLD,
) -> Dataset:
    """Define a materialized view that each refresh overwrites by running ``query`` on the stored ``inputs``."""

    def refresh(pipeline: "Pipeline") -> None:
        pipeline.table(name).replace(query(*map(pipeline.read, inputs)))

    return Dataset(name, layer, tuple(inputs), refresh, control_column)


def _revenue_kpi(
    name: str, grain: str, query: Callable[..., DataFrame], *inputs: str
) -> Dataset:
    """Define a materialized view over one grain of the revenue rollup."""

    def query_rollup(rollup_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        return query(kpis.filter_by_grain(rollup_df, grain), *other_dfs)

    return _view(name, query_rollup, ["revenue_rollup", *inputs], "total_revenue")


def _upsert_customers(pipeline: "Pipeline") -> None:
    upsert_current_customers(pipeline.warehouse)


def _mask_customers(pipeline: "Pipeline") -> None:
    allow_list_df = (
        pipeline.warehouse.access.read_if_exists()
        if pipeline.allow_list is None
        else pipeline.allow_list
    )
    masked_df = gold.masked_customers(
        pipeline.read("dim_customer"), allow_list_df, pipeline.user
    )
    pipeline.table("masked_customers").replace(masked_df)


def _refresh_payment_success_rate(pipeline: "Pipeline") -> None:
    success_rate_df = kpis.payment_success_rate(
        pipeline.read("dim_payments"), pipeline.success_label
    )
    pipeline.table("payment_success_rate").replace(success_rate_df)


_KPIS = (
    _revenue_kpi("total_revenue", "order_date", kpis.total_revenue),
    _view("total_orders", kpis.total_orders, ["fact_orders"], "total_orders"),
    _view(
        "total_quantity_sold",
        kpis.total_quantity_sold,
        ["fact_orders"],
        "total_quantity_sold",
    ),
    _revenue_kpi("total_revenue_by_month", "order_date", kpis.revenue_by_month),
    _revenue_kpi(
        "total_revenue_by_product",
        "product_id",
        kpis.revenue_by_category,
        "dim_products",
    ),
    _revenue_kpi(
        "top_10_customers",
        "customer_id",
        partial(kpis.top_by_revenue, key="customer_id"),
    ),
    _revenue_kpi(
        "top_10_products", "product_id", partial(kpis.top_by_revenue, key="product_id")
    ),
    Dataset(
        "payment_success_rate",
        GOLD,
        ("dim_payments",),
        _refresh_payment_success_rate,
        "success_rate",
    ),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        *_feed_datasets(CUSTOMERS),
        *_feed_datasets(PRODUCTS, "price"),
        *_feed_datasets(ORDERS, "quantity"),
        *_feed_datasets(PAYMENTS, "amount"),
        Dataset(CURRENT_CUSTOMERS, SILVER, ("customers_clean",), _upsert_customers),
        _view("dim_customer", gold.dim_customer, [CURRENT_CUSTOMERS]),
        _view("dim_products", gold.dim_products, ["products_clean"], "price"),
        _view("dim_payments", gold.dim_payments, ["payments_clean"], "amount"),
        _view(
            "fact_orders",
            gold.fact_orders,
            ["orders_clean", "products_clean"],
            "total_amount",
        ),
        Dataset("masked_customers", GOLD, ("dim_customer",), _mask_customers),
        _view(
            "revenue_rollup",
            kpis.revenue_rollup,
            ["fact_orders", "dim_payments"],
            layer=STATE,
        ),
        *_KPIS,
    )
}

PUBLISHED = tuple(name for name, dataset in DATASETS.items() if dataset.layer != STATE)
KPIS = tuple(dataset.name for dataset in _KPIS)


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the published datasets among ``names`` and their transitive upstream dependencies."""
    required = set(names)
    for dataset in reversed(DATASETS.values()):
        if dataset.name in required:
            required.update(dataset.inputs)
    return [name for name in PUBLISHED if name in required]
