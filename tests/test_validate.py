"""Tests for validation against a row-by-row reference implementation in plain Python."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.operators import validate
from sluicebox.operators.dedup import (
    get_duplicate_rows,
    exclude_duplicates,
    get_latest_per_key,
    get_new_rows,
)
from sluicebox.operators.prepare import prepare
from sluicebox.plans.feeds import ORDERS, PRODUCTS
from sluicebox.session import caching, create_small_df
from tests.compare import rows_of, sorted_values

IDS = st.one_of(st.none(), st.integers(0, 12))
ORDER_ROWS = st.lists(
    st.tuples(IDS, st.sampled_from(["2024-01-05", "2024-1-6", None]), IDS, IDS),
    max_size=12,
)
KNOWN_IDS = st.sets(st.integers(0, 12))


def create_orders_df(spark, rows):
    indexed_rows = [
        (*(None if value is None else str(value) for value in row), index)
        for index, row in enumerate(rows)
    ]
    schema = "order_id string, order_date string, customer_id string, product_id string, n int"
    return prepare(
        create_small_df(spark, indexed_rows, schema).selectExpr(
            "*", "'1' AS quantity", "'new' AS status"
        ),
        ORDERS,
    )


def create_ids_df(spark, column, ids):
    return create_small_df(spark, [(value,) for value in ids], f"{column} bigint")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    rows=ORDER_ROWS,
    customer_ids=KNOWN_IDS,
    product_ids=KNOWN_IDS,
    existing_ids=st.lists(IDS, max_size=3),
)
def test_validation_status_matches_reference_implementation(
    spark, rows, customer_ids, product_ids, existing_ids
):
    id_counts = Counter([row[0] for row in rows] + existing_ids)

    def get_expected_status(row):
        if None in row or id_counts[row[0]] > 1:
            return validate.INVALID
        return [validate.ORPHANED, validate.EXCLUDED, validate.CLEAN][
            (row[2] in customer_ids) + (row[3] in product_ids)
        ]

    orders_df = create_orders_df(spark, rows)
    parent_dfs = {
        name: create_ids_df(spark, name, ids)
        for name, ids in (("customer_id", customer_ids), ("product_id", product_ids))
    }
    hot_keys = validate.detect_hot_ids(orders_df, ORDERS)
    flagged_df = validate.add_validation_flags(
        orders_df,
        ORDERS,
        parent_dfs,
        hot_keys,
        create_ids_df(spark, "order_id", existing_ids),
    )
    assert rows_of(flagged_df, "n", validate.verdict(ORDERS)) == list(
        enumerate(map(get_expected_status, rows))
    )


@pytest.mark.parametrize("size", ["medium", "large"])
def test_cached_rows_get_same_flags_and_avoid_shuffle_when_few_ids_are_invalid(
    request, size
):
    session = request.getfixturevalue(size)
    orders_df = session.range(3000, numPartitions=3).selectExpr(
        "CASE WHEN id % 5 = 0 THEN 7 WHEN id % 11 != 0 THEN id % 2900 END AS order_id",
        "if(id % 3 = 0, 1, nullif(id % 50, 9)) AS customer_id",
        "nullif(id % 20 - 5, 0) AS product_id",
        "spark_partition_id() AS task",
    )
    parent_dfs = {
        name: create_ids_df(session, name, range(-3, 40, 2)) for name in ORDERS.parents
    }
    existing_ids_df = create_ids_df(session, "order_id", [None, 501, 501, 502, -1, -1])
    with caching() as cache:
        hot_keys = validate.detect_hot_ids(cache(orders_df), ORDERS)
        flagged_df = validate.add_validation_flags(
            orders_df, ORDERS, parent_dfs, hot_keys, existing_ids_df, cache
        )
        assert rows_of(flagged_df) == rows_of(
            validate.add_validation_flags(
                orders_df, ORDERS, parent_dfs, hot_keys, existing_ids_df
            )
        )
        assert flagged_df.filter("task != spark_partition_id()").isEmpty() == (
            size == "medium"
        )


def test_finds_orphans_missing_any_or_all_parents(any_size):
    order_date = "2024-01-05"
    orders_df = create_orders_df(
        any_size,
        [
            (1, order_date, 1, 1),
            (2, order_date, 9, 1),
            (3, order_date, 1, None),
            (4, order_date, 9, 9),
        ],
    )
    parent_dfs = {name: create_ids_df(any_size, name, [1]) for name in ORDERS.parents}
    hot_keys = validate.detect_hot_ids(orders_df, ORDERS)
    assert sorted_values(
        validate.enforce_references(orders_df, parent_dfs, hot_keys), "order_id"
    ) == [1]
    assert sorted_values(
        validate.find_orphans(orders_df, parent_dfs, hot_keys, "any"), "order_id"
    ) == [2, 3, 4]
    assert sorted_values(
        validate.find_orphans(orders_df, parent_dfs, hot_keys, "all"), "order_id"
    ) == [4]


def test_price_is_validated_before_default_is_applied(spark):
    rows = [
        (str(product_id), "mug", None, price)
        for product_id, price in enumerate(["2.5", "NaN", None, "0", "-1"])
    ]
    raw_df = create_small_df(
        spark,
        rows,
        "product_id string, product_name string, category string, price string",
    )
    products_df = prepare(raw_df, PRODUCTS)
    assert rows_of(
        validate.filter_valid(products_df, PRODUCTS), "product_id", "price"
    ) == [(0, 2.5), (1, 0.0)]
    assert rows_of(
        validate.filter_invalid(products_df, PRODUCTS), "product_id", "price"
    ) == [(2, 0.0), (3, 0.0), (4, -1.0)]


def test_excludes_all_rows_with_duplicate_ids(any_size):
    df = create_ids_df(any_size, "id", [1, 2, 2, None, None, 3])
    assert sorted_values(exclude_duplicates(df, "id"), "id") == [None, None, 1, 3]
    assert sorted_values(get_duplicate_rows(df, "id"), "id") == [2, 2]


def test_get_new_rows_treats_nulls_and_missing_columns_as_equal(any_size):
    existing_df = create_small_df(
        any_size, [(None, "a"), (1, None)], "id bigint, name string"
    )
    rows = [(None, "a", None), (1, None, "web"), (2, "b", None), (2, "b", None)]
    incoming_df = create_small_df(
        any_size, rows, "id bigint, name string, `sales.channel` string"
    )
    assert rows_of(get_new_rows(incoming_df, existing_df, "id")) == [
        (1, None, "web"),
        (2, "b", None),
    ]


def test_get_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        (1, 2, None),
        (1, 1, "old"),
        (2, 5, "x"),
        (2, 5, "y"),
        (3, None, "z"),
        (4, None, "b"),
        (4, 0, "a"),
    ]
    latest_df = get_latest_per_key(
        create_small_df(spark, rows, "id bigint, version int, `a.b` string"),
        ["id"],
        ["version"],
    )
    assert rows_of(latest_df) == [
        (1, 2, None),
        (2, 5, "y"),
        (3, None, "z"),
        (4, 0, "a"),
    ]
