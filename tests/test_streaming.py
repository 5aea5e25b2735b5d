"""Edge cases for payment streams: late duplicates, late-arriving rows, join window bounds and batch replays."""

from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from sluicebox import FeedTables
from sluicebox.operators.joins import join_many
from sluicebox.plans.feeds import ORDERS, PAYMENTS
from sluicebox.streaming import trigger
from sluicebox.streaming.payments import (
    update_daily_payments,
    update_distinct_payments,
    update_payment_matches,
)
from tests.compare import rows_of
from tests.shops import write_feed

START = datetime(2024, 1, 1)
WAIT = timedelta(days=30)


@pytest.fixture(autouse=True)
def deliver_every_batch_twice(monkeypatch):
    """Replay every micro-batch to simulate a restart between the write and the checkpoint commit."""
    original_drain = trigger.drain

    def drain_with_replay(stream, checkpoint, write_batch):
        original_drain(
            stream,
            checkpoint,
            lambda df, batch_id: [write_batch(df, batch_id) for _ in range(2)],
        )

    monkeypatch.setattr(trigger, "drain", drain_with_replay)


@pytest.fixture
def stream(spark, tmp_path):
    return lambda feed: FeedTables(f"{tmp_path}/{{feed}}").stream(spark, feed)


def test_late_duplicates_are_dropped_and_late_rows_update_daily_totals(
    warehouse, stream, tmp_path
):
    years_later = START + timedelta(days=900)
    batches = [
        [
            ("1", "2024-01-01 10:00:00", "5", None, "Success", "card", START),
            (None,) * 6 + (START,),
        ],
        [
            (
                "01",
                "2024-01-01T10:00:00Z",
                "5.0",
                None,
                " SUCCESS",
                "Card",
                years_later,
            ),
            (
                "1",
                "2024-01-02 01:00:00+05:30",
                "5",
                None,
                "Failed",
                "card",
                years_later,
            ),
            (None,) * 6 + (years_later,),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_feed(tmp_path / f"payments/{batch_id}.parquet", "payments", rows)
        distinct_payments = update_distinct_payments(warehouse, stream(PAYMENTS))
        daily_payments = update_daily_payments(warehouse, stream(PAYMENTS))
    statuses = rows_of(distinct_payments.read(), "payment_id", "payment_status")
    assert statuses == [(None, "unknown"), (1, "FAILED"), (1, "SUCCESS")]
    assert rows_of(daily_payments.read()) == [(date(2024, 1, 1), "CARD", 2, 1, 1, 5.0)]


def test_matches_within_join_window_regardless_of_arrival_order(
    warehouse, stream, tmp_path
):
    def make_order(order_id, landed_at):
        return order_id, None, None, None, "2", None, landed_at

    def make_payment(order_id, landed_at):
        return order_id, None, "5", order_id, None, None, landed_at

    after_window = START + WAIT + timedelta(microseconds=1)
    batches = [
        (
            [make_order("1", START), make_order("3", START), make_order("4", START)],
            [make_payment("2", START), make_payment("4", START)],
        ),
        (
            [make_order("2", START + WAIT)] * 2,
            [make_payment("1", START + WAIT), make_payment("3", after_window)],
        ),
    ]
    for batch_id, (orders, payments) in enumerate(batches):
        write_feed(tmp_path / f"orders/{batch_id}.parquet", "orders", orders)
        write_feed(tmp_path / f"payments/{batch_id}.parquet", "payments", payments)
        matches = update_payment_matches(
            warehouse, stream(ORDERS), stream(PAYMENTS), WAIT
        )
    assert rows_of(matches.read(), "order_id", "payment_first") == [
        (1, False),
        (2, True),
        (2, True),
        (4, False),
    ]


def test_hot_key_matches_only_rows_within_join_window(warehouse, stream, tmp_path):
    timestamps = [START + timedelta(seconds=offset) for offset in range(60_000)]
    orders = [("1", None, None, None, "2", None, ts) for ts in timestamps]
    payments = [("7", None, "5", "1", None, None, ts + 5 * WAIT) for ts in timestamps]
    write_feed(tmp_path / "orders/1.parquet", "orders", orders)
    write_feed(
        tmp_path / "payments/1.parquet",
        "payments",
        payments + [(*payments[0][:-1], timestamps[2] - WAIT)] * 2,
    )
    matches = update_payment_matches(warehouse, stream(ORDERS), stream(PAYMENTS), WAIT)
    assert rows_of(matches.read()) == [(1, 7, 2.0, 5.0, True)] * 6


def test_only_hot_keys_join_by_time_bucket_and_newly_hot_keys_lose_no_matches(
    warehouse, stream, tmp_path
):
    orders, payments = (
        [
            (key, seq, START + timedelta(days=step * seq))
            for key, count in enumerate(counts)
            for seq in range(count)
        ]
        for step, counts in ((10, (1, 16, 17)), (6, (3, 16, 16)))
    )
    with mock.patch(
        "sluicebox.streaming.payments.join_many", wraps=join_many
    ) as join_many_spy:
        for batch_id in (0, 1):
            order_rows = [
                (str(key), None, None, None, str(seq), None, ts)
                for key, seq, ts in orders[batch_id::2]
            ]
            payment_rows = [
                (str(seq), None, "5", str(key), None, None, ts)
                for key, seq, ts in payments[batch_id::2]
            ]
            write_feed(tmp_path / f"orders/{batch_id}.parquet", "orders", order_rows)
            write_feed(
                tmp_path / f"payments/{batch_id}.parquet", "payments", payment_rows
            )
            matches = update_payment_matches(
                warehouse, stream(ORDERS), stream(PAYMENTS), WAIT
            )
    assert rows_of(matches.read()) == sorted(
        (order_id, payment_id, quantity, 5.0, paid_at < ordered_at)
        for order_id, quantity, ordered_at in orders
        for paid_order_id, payment_id, paid_at in payments
        if order_id == paid_order_id and abs(paid_at - ordered_at) <= WAIT
    )
    hot_keys_per_call = [
        set(rows_of(call.args[0], "payment.order_id"))
        for call in join_many_spy.call_args_list
    ]
    assert hot_keys_per_call == [set(), set(), {(2,)}, {(2,)}]
