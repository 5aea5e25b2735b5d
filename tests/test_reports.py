"""Check reports against hand-calculated results for a sample shop. All data is synthetic."""

from datetime import date, datetime

import pytest

from sluicebox.jobs import analytics, quality
from tests.compare import rows_of
from tests.shops import write_archive

FIRST = datetime(2024, 3, 1)
LATER = datetime(2024, 3, 5)


def parse_feed_rows(*lines: str, landed: datetime = FIRST) -> list[tuple]:
    return [(*(value or None for value in line.split(",")), landed) for line in lines]


SHOP = {
    "customers": parse_feed_rows(
        "1,Ann,ann@example.com,north,2024-01-31",
        "2,Bob,bob@example.in,,2024-01-01",
        "3,Cy,cy@example.net,north,",
        "4,Di,di@example.org,west,2024-01-02",
        "5,,not an address,west,2024-01-02",
        "6,Flo,flo@example.com,west,2024-01-15",
    ),
    "products": [
        *parse_feed_rows(
            "10,Pen,office,10",
            "11,Ball,sport,5",
            "12,Ink,office,20",
            "13,Cup,home,4",
            "14,Mat,home,0",
        ),
        *parse_feed_rows("13,Cup,home,6", "13,Cup,home,7", landed=LATER),
    ],
    "orders": [
        *parse_feed_rows(
            "100,2024-02-01,1,10,1,done",
            "101,2024-02-29,1,11,2,done",
            "102,2024-03-01,2,12,1,done",
            "103,2023-12-31,2,11,1,done",
            "104,2024-03-01,3,10,1,done",
            "105,2024-03-01,4,13,2,done",
            "106,2024-03-01,9,10,1,done",
            "107,2024-03-05,1,13,3,done",
            "108,2024-03-01,1,10,1,done",
            "109,2024-02-29,6,13,1,done",
        ),
        *parse_feed_rows("108,,1,10,1,done", landed=LATER),
    ],
    "payments": parse_feed_rows(
        "1,2024-03-01 10:00:00,9.9901,100,Success,card",
        "2,2024-03-01 10:00:00,9.99,101,Success,card",
        "3,2024-03-01 10:00:00,9.9901,102,Failed,card",
        "5,2024-03-01 10:00:00,5,103,Success,card",
        "4,2024-03-01 10:00:00,5,103,Success,cash",
        "6,2024-03-01 10:10:00,5,103,Success,card",
        "7,2024-03-01 10:20:00.5,5,103,Success,card",
        "8,2024-03-01 10:20:01,-5,103,Success,card",
        "9,2024-03-01 01:00:00+05:30,8,105,Success,card",
        "10,2024-03-01 10:00:00,21,107,Success,card",
        "11,2024-03-01 10:00:00,1,999,Success,card",
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("by-hand"), SHOP)
    return lambda job: rows_of(job(spark, archive))


def test_order_is_settled_only_if_difference_is_under_one_cent(report):
    assert report(analytics.order_settlement) == [
        (100, 10, 1, 9.9901, 0.0099, "settled"),
        (101, 10, 1, 9.99, 0.01, "underpaid"),
        (102, 20, 1, 0, 20, "unpaid"),
        (103, 5, 5, 15, -10, "overpaid"),
        (104, 10, 0, 0, 10, "unpaid"),
    ]


def test_detects_double_charges_within_600_seconds_of_previous_charge(report):
    assert report(analytics.double_charges) == [(5, 4, 103, 5, 0), (6, 5, 103, 5, 600)]


def test_cohorts_use_calendar_months_and_exclude_pre_signup_orders(report):
    assert report(analytics.signup_cohorts) == [
        ("2024-01", 1, 3, 1, 2, 1 / 3),
        ("2024-01", 2, 3, 1, 1, 1 / 3),
    ]


def test_customer_value_breaks_ties_by_name_and_keeps_customers_without_orders(report):
    assert report(analytics.customer_value) == [
        (
            1,
            "NORTH",
            "a***@example.com",
            2,
            date(2024, 2, 1),
            date(2024, 2, 29),
            29.9701,
            "office",
        ),
        (
            2,
            "unknown",
            "b***@example.in",
            2,
            date(2023, 12, 31),
            date(2024, 3, 1),
            24.9901,
            "office",
        ),
        (
            3,
            "NORTH",
            "c***@example.net",
            1,
            date(2024, 3, 1),
            date(2024, 3, 1),
            0,
            "office",
        ),
        (6, "WEST", "f***@example.com", 0, None, None, 0, None),
    ]


def test_revenue_cube_includes_all_subtotals_and_counts_distinct_orders(report):
    cube = {row[:3]: row[3:] for row in report(analytics.revenue_cube)}
    assert len(cube) == 1 + (2 + 2 + 3) + (4 + 3 + 4) + 4
    assert cube[None, None, None] == (8, 4, 54.9602)
    assert cube["unknown", None, None] == (6, 2, 24.9901)
    assert cube[None, "sport", None] == (6, 2, 34.98)
    assert cube["NORTH", None, "2024-02"] == (2, 2, 29.9701)
    assert cube["unknown", "sport", "2023-12"] == (5, 1, 15)


def test_products_with_equal_revenue_rank_by_id(report):
    assert report(analytics.top_products_per_category) == [
        ("office", 1, 10, 9.9901, 0.5),
        ("office", 2, 12, 9.9901, 0.5),
        ("sport", 1, 11, 34.98, 1),
    ]


def test_latest_record_dedup_keeps_valid_product_and_drops_invalid_order(report):
    assert report(analytics.latest_copy_revenue) == [
        ("2023-12", 1, 5, 15),
        ("2024-02", 3, 2, 29.9701),
        ("2024-03", 3, 2, 72.9901),
    ]


def test_point_in_time_price_uses_order_date_or_falls_back_to_earliest(report):
    assert [row for row in report(analytics.point_in_time_prices) if row[1] == 13] == [
        (107, 13, date(2024, 3, 5), date(2024, 3, 5), 7, 21),
        (109, 13, date(2024, 2, 29), date(2024, 3, 1), 4, 4),
    ]


def test_order_with_two_rejected_parents_is_counted_under_both(report):
    assert report(quality.reject_cascade) == [
        ("customers", 4, 1, 1, 16),
        ("customers", 5, 0, 0, 0),
        ("products", 13, 3, 2, 79),
        ("products", 14, 0, 0, 0),
    ]


def test_row_is_counted_under_each_reject_reason(report):
    assert report(quality.reject_reasons) == [
        ("customers", "bad_email", 2, 1),
        ("customers", "missing_value", 1, 0),
        ("orders", "missing_value", 1, 0),
        ("orders", "no_customer", 2, 1),
        ("orders", "no_product", 3, 2),
        ("orders", "repeated_id", 2, 1),
        ("payments", "no_order", 3, 3),
        ("products", "bad_price", 1, 1),
        ("products", "repeated_id", 3, 3),
    ]


def test_missing_parents_are_classified_as_absent_or_not_clean(report):
    assert report(quality.missing_parents) == [
        ("order_customer", 4, 1, "not_clean"),
        ("order_customer", 9, 1, "absent"),
        ("order_product", 13, 3, "not_clean"),
        ("payment_order", 105, 1, "not_clean"),
        ("payment_order", 107, 1, "not_clean"),
        ("payment_order", 999, 1, "absent"),
    ]


def test_arrival_delays_use_utc_date_and_are_negative_for_future_events(report):
    assert report(quality.late_arrivals) == [
        ("orders", -4, 1, 0.1),
        ("orders", 0, 5, 0.6),
        ("orders", 1, 2, 0.8),
        ("orders", 29, 1, 0.9),
        ("orders", 61, 1, 1),
        ("payments", 0, 10, 10 / 11),
        ("payments", 1, 1, 1),
    ]
