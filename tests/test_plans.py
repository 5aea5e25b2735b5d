"""Check that physical plans have the structure needed to scale on a large cluster."""

import re

import pytest

from sluicebox import StoredStar, Warehouse
from sluicebox.jobs.common import load_feed_star
from sluicebox.plans import kpis
from sluicebox.plans.erasure import _erase_pii
from sluicebox.reports.payments import success_rate_by_method
from tests.compare import rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_revenue_scans_each_feed_once_with_column_pruning(
    large, awkward_archive, plan_of
):
    plan = plan_of(
        kpis.total_revenue(load_feed_star(large, awkward_archive).paid_orders())
    )
    assert sorted(
        columns.replace(":string", "")
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [
        "customer_id,customer_name,email",
        "order_id,order_date,customer_id,product_id,quantity",
        "payment_id,payment_date,amount,order_id",
        "product_id,product_name,price",
    ]
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_hot_customers_and_products_are_shuffled_by_salted_key(
    large, awkward_archive, plan_of
):
    plan = plan_of(load_feed_star(large, awkward_archive).orders())
    assert set(re.findall(r"hashpartitioning\((\w+)#\w+, _lane", plan)) == {
        "customer_id",
        "product_id",
    }


def test_order_payment_join_avoids_extra_shuffle(large, awkward_archive, plan_of):
    plan = plan_of(load_feed_star(large, awkward_archive).paid_orders())
    assert plan.count("hashpartitioning(order_id") == 2


def test_stored_payments_report_has_no_joins(large, small_shop, plan_of):
    assert "Join" not in plan_of(
        success_rate_by_method(StoredStar(Warehouse(large, small_shop.warehouse.root)))
    )


def test_pii_erasure_does_not_shuffle_customers(medium, plan_of):
    customers = medium.range(4).selectExpr(
        "string(nullif(id, 0)) AS customer_id", "string(-id) AS customer_name"
    )
    erased = _erase_pii(medium.range(0, 100, 2).toDF("customer_id"), customers)
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan_of(erased))
    assert rows_of(erased) == [(None, "0"), ("1", "-1"), ("2", None), ("3", "-3")]
