"""Check all datasets in the small shop fixture against hand-calculated results. All users are synthetic."""

from datetime import date

import pytest

from sluicebox import Warehouse
from sluicebox.operators.aggregates import top_k
from sluicebox.plans import gold, kpis
from sluicebox.plans.datasets import DATASETS, PUBLISHED
from sluicebox.plans.feeds import FEEDS, SUCCESS
from sluicebox.reports.loads import row_accounts
from sluicebox.session import create_small_df
from sluicebox.sources.catalog import register_views
from tests.compare import rows_of, sorted_values


def test_all_datasets_are_stored_in_their_layers(small_shop):
    layers = [
        DATASETS[name].layer for name in PUBLISHED if small_shop.table(name).exists()
    ]
    assert [layers.count(layer) for layer in ("bronze", "silver", "gold")] == [4, 9, 13]


@pytest.mark.parametrize(
    ("name", "clean", "rejected"),
    [
        ("customers", [1, 2, 3, 10], [None, 4, 5, 6, 8, 9, 9]),
        ("products", [10, 11, 17], [None, 12, 13, 14, 15, 16, 16]),
        ("orders", [100, 101, 102, 103], [None, 104, 105, 105, 108, 109, 110]),
        ("payments", [500, 501, 502, 503], [None, 504, 505, 506, 507]),
    ],
)
def test_validation_splits_each_feed_into_clean_and_rejected(
    small_shop, name, clean, rejected
):
    feed = FEEDS[name]
    assert sorted_values(small_shop.read(feed.clean_table), feed.key) == clean
    assert sorted_values(small_shop.read(feed.rejected_table), feed.key) == rejected
    assert (
        small_shop.read(feed.clean_table).columns
        == small_shop.read(feed.rejected_table).columns
        == feed.columns
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "dim_customer": [
            (1, "alice", "alice@example.com", "NORTH", date(2024, 1, 5)),
            (2, "bob", "bob@example.in", "unknown", date(2024, 1, 6)),
            (3, "cy", "cy@example.net", "EAST", None),
            (10, "", "@.com", "", date(2024, 1, 14)),
        ],
        "dim_products": [
            (10, "laptop", "electronics", 1000),
            (11, "pen", "unknown", 2.5),
            (17, "mat", "kitchen", 0),
        ],
        "fact_orders": [
            (100, date(2024, 1, 15), 1, 10, 2, 1000, 2000, "Completed"),
            (101, date(2024, 2, 1), 2, 11, 4, 2.5, 10, "In Transit"),
            (102, date(2024, 2, 10), 1, 11, 0, 2.5, 0, "unknown"),
            (103, date(2024, 3, 1), 3, 10, -1, 1000, -1000, "Cancelled"),
        ],
        "total_revenue": [(4140,)],
        "total_orders": [(4,)],
        "total_quantity_sold": [(5,)],
        "total_revenue_by_month": [("2024-01", 4100), ("2024-02", 40)],
        "total_revenue_by_product": [("electronics", 4100), ("unknown", 40)],
        "top_10_customers": [(1, 4100), (2, 40)],
        "top_10_products": [(10, 4100), (11, 40)],
        "payment_success_rate": [(4, 0, 0)],
    }.items(),
)
def test_gold(small_shop, name, rows):
    assert rows_of(small_shop.read(name)) == rows


def test_success_rate_is_correct_with_uppercase_status_label(small_shop):
    assert rows_of(
        kpis.payment_success_rate(small_shop.read("dim_payments"), SUCCESS)
    ) == [(4, 2, 0.5)]


def test_raw_row_counts_reconcile(small_shop):
    assert rows_of(row_accounts(small_shop.warehouse)) == [
        ("customers", 12, 4, 7, 1, 0),
        ("orders", 13, 4, 7, 0, 2),
        ("payments", 10, 4, 5, 1, 0),
        ("products", 10, 3, 7, 0, 0),
    ]


def test_top_k_breaks_ties_by_lowest_id(spark):
    revenue = spark.range(12).selectExpr("id", "100 + id * 1e-6 AS revenue")
    assert sorted_values(top_k(revenue, "revenue", 10, "id"), "id") == list(range(10))


@pytest.mark.parametrize(
    ("listed", "shown"),
    [
        (["ana@example.com", "ana@example.com", None], "alice@example.com"),
        (
            ["Ana@example.com", " ana@example.com", "alice@example.com"],
            "a***@example.com",
        ),
        ([None], "a***@example.com"),
        ([], "a***@example.com"),
    ],
)
def test_unmasked_emails_require_exact_allow_list_match(
    spark, small_shop, listed, shown
):
    allow_list = create_small_df(spark, [(user,) for user in listed], "email string")
    customers = gold.masked_customers(
        small_shop.read("dim_customer"), allow_list, "ana@example.com"
    )
    assert sorted_values(customers.filter("customer_id = 1"), "email") == [shown]


def test_masking_defaults_to_session_user_and_masks_all_without_allow_list(
    spark, small_shop
):
    customers = gold.masked_customers(
        small_shop.read("dim_customer"), spark.sql("SELECT current_user() AS email")
    )
    assert "bob@example.in" in sorted_values(customers, "email")
    assert all(
        "***@" in email
        for email in sorted_values(small_shop.read("masked_customers"), "email")
    )


def test_stored_tables_can_be_queried_in_sql(spark, small_shop):
    session = spark.newSession()
    assert len(register_views(Warehouse(session, small_shop.warehouse.root))) == len(
        PUBLISHED
    )
    query = """
        SELECT mask_email(email), sum(total_amount)
        FROM prod_gold_fact_orders JOIN prod_gold_dim_customer USING (customer_id) GROUP BY email
    """
    assert rows_of(session.sql(query).toDF("email", "total")) == [
        ("a***@example.com", 2000),
        ("b***@example.in", 10),
        ("c***@example.net", -1000),
    ]
