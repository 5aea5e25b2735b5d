"""Pruning a stored table by batch keys must be selective without dropping any row that could match."""

from pyspark.sql.functions import lit, nullif

from sluicebox.operators import pruning
from sluicebox.operators.pruning import prune_to_batch_keys, within_id_ranges
from sluicebox.session import create_small_df
from tests.compare import sorted_values

STEP = 2**22


def ids(spark, values):
    return create_small_df(spark, [(value,) for value in values], "id bigint")


def test_id_ranges_split_at_largest_gaps(large):
    stored_df = ids(
        large, [None, -(2**63), 2**63 - 1, *range(0, 1000 * STEP, STEP // 2)]
    )
    batch_ids = [-(2**63), *range(900 * STEP, 950 * STEP, STEP), 2**63 - 1]
    retained_ids = sorted_values(
        prune_to_batch_keys(stored_df, ids(large, batch_ids), "id"), "id"
    )
    assert {None, *batch_ids} <= set(retained_ids)
    assert len(retained_ids) < 2 * len(batch_ids)


def test_all_null_batch_retains_only_null_ids(spark):
    assert sorted_values(
        ids(spark, [None, 1]).filter(within_id_ranges(ids(spark, [None]), "id")), "id"
    ) == [None]


def test_pruning_is_skipped_when_ids_exceed_block_limit(spark, monkeypatch):
    monkeypatch.setattr(pruning, "_MOST_BLOCKS", 2)
    predicate = within_id_ranges(ids(spark, [0, STEP, 2 * STEP]), "id")
    assert sorted_values(ids(spark, [5]).filter(predicate), "id") == [5]


def test_small_batch_prunes_by_exact_key_match(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    stored_df = session.range(10_000).select(
        nullif("id", lit(0)).cast("string").alias("id")
    )
    batch_df = create_small_df(session, [("17",), (None,), ("x",)], "id string")
    assert sorted_values(prune_to_batch_keys(stored_df, batch_df, "id"), "id") == [
        None,
        "17",
    ]
