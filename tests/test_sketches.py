"""Check that approximate aggregates match the exact results within their documented error bounds."""

from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from sluicebox.jobs import analytics, quality
from sluicebox.plans.feeds import FEEDS, ORDERS, PAYMENTS
from tests.compare import expected_result


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, data_root, awkward_archive, empty_archive):
    return {
        "generated": str(data_root / "sf0.01"),
        "awkward": awkward_archive,
        "empty": empty_archive,
    }[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_feed_profile(spark, folder):
    expected = {}
    for feed in FEEDS.values():
        table = pq.read_table(f"{folder}/{feed.name}_feed.parquet")
        for col in feed.raw_columns:
            values = table[col].drop_null().to_pylist()
            max_len = max(map(len, values), default=None)
            expected[feed.name, col] = (
                len(table),
                len(table) - len(values),
                max_len,
                approx_count(len(set(values))),
            )
    assert {
        row[:2]: row[2:] for row in quality.approx_feed_profile(spark, folder).collect()
    } == expected


def test_every_subtotal_counts_distinct_buyers(spark, folder):
    buyers = {}
    for order in expected_result(folder, "priced_orders").to_pylist():
        for group in product([order["month"], None], [order["category"], None]):
            buyers.setdefault(group, []).append(order["customer_id"])
    expected = {
        group: (len(customers), approx_count(len(set(customers))))
        for group, customers in buyers.items()
    }
    assert {
        row[:2]: row[2:] for row in analytics.approx_buyers(spark, folder).collect()
    } == expected


def test_amount_quantiles_are_within_rank_error_bound(spark, folder):
    payments = expected_result(folder, "dim_payments").to_pandas()
    result = analytics.approx_amount_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(
        product(set(payments.payment_method), [1, 25, 50, 75, 99])
    )
    for method, percentile, count, amount in result:
        amounts = sorted(payments.amount[payments.payment_method == method])
        ranks = [rank for rank, value in enumerate(amounts, start=1) if value == amount]
        assert count == len(amounts)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, folder):
    rows = expected_result(folder, "prepared_rows").to_pylist()
    result = quality.approx_hot_keys(spark, folder).collect()
    for feed, column in [
        (feed, column)
        for feed in (ORDERS, PAYMENTS)
        for column in (feed.key, *feed.parents)
    ]:
        counts = Counter(
            row[column]
            for row in rows
            if row["feed"] == feed.name and row[column] is not None
        )
        total = counts.total()
        reported = [row for row in result if row[:2] == (feed.name, column)]
        assert {value for value, count in counts.items() if count >= 0.005 * total} <= {
            row.id for row in reported
        }
        for row in reported:
            assert counts[row.id] >= 0.004 * total
            assert (row.readable_rows, row.estimated_rows) == (
                total,
                pytest.approx(counts[row.id], abs=0.001 * total),
            )
