"""The cost of readmitting orphan rows scales with the number of rows whose missing parent has arrived."""

from datetime import datetime
from unittest import mock

from sluicebox import FeedTables, Warehouse
from sluicebox.operators.dedup import distinct_keys
from sluicebox.plans.feeds import ORDERS, PAYMENTS
from sluicebox.plans.silver import SilverFeed
from tests.compare import sorted_values
from tests.shops import write_feed


def test_history_lookup_is_limited_to_resolved_orphan_ids(medium, tmp_path):
    warehouse = Warehouse(medium, str(tmp_path / "warehouse"), named=False)
    orders = SilverFeed(warehouse, ORDERS)
    payments = SilverFeed(warehouse, PAYMENTS)
    orders.clean.append(medium.range(1, 2).toDF("order_id"))
    for batch_id, pairs in enumerate(
        [[*((key, 1) for key in range(100)), (100, 2), (101, 2), (102, 3)], [(101, 1)]]
    ):
        rows = [
            (str(key), "2024-01-01", "5", str(order), None, None, datetime(2024, 1, 1))
            for key, order in pairs
        ]
        write_feed(tmp_path / f"payments/{batch_id}.parquet", "payments", rows)
        payments.judge_new_rows(
            FeedTables(f"{tmp_path}/{{feed}}").stream(medium, PAYMENTS)
        )
    orders.clean.append(medium.range(2, 3).toDF("order_id"))
    with mock.patch(
        "sluicebox.plans.silver.distinct_keys", wraps=distinct_keys
    ) as distinct_keys_spy:
        payments.readmit_orphans()
        payments.readmit_orphans()
    assert sorted_values(payments.clean.read(), "payment_id") == list(range(101))
    assert sorted_values(payments.rejected.read(), "payment_id") == [101, 101, 102]
    assert max(call.args[0].count() for call in distinct_keys_spy.call_args_list) == 2
