"""Tests for comparing clean table IDs before and after a rebuild."""

from sluicebox import Warehouse
from sluicebox.plans.feeds import FEEDS
from sluicebox.reports.loads import clean_id_changes
from sluicebox.session import create_small_df
from sluicebox.sources.warehouse import SILVER


def shuffled_rows(plan):
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_id_changes_are_exact_and_adjacent_ids_are_packed_before_shuffle(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    changes = {
        "dropped": [-(2**63), -65, -1, 63, 5000],
        "gained": [-64, 0, 64, 5001, 2**63 - 1],
    }
    unchanged_ids = range(100, 5000)

    def build_warehouse(change):
        warehouse = Warehouse(session, str(tmp_path / change), named=False)
        with warehouse.update():
            for feed in FEEDS.values():
                ids_df = create_small_df(
                    session,
                    [(value,) for value in (*unchanged_ids, *changes[change])],
                    f"{feed.key} bigint",
                )
                warehouse.table(SILVER, feed.clean_table).append(ids_df)
        return warehouse

    result_df = clean_id_changes(build_warehouse("dropped"), build_warehouse("gained"))
    expected = [
        (feed, value, change)
        for feed in FEEDS
        for change, ids in changes.items()
        for value in ids
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert (
        0
        < shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < len(unchanged_ids)
    )
