"""Tests that top-k search exactly matches brute-force scoring of every pair."""

import math
import random
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from sluicebox.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from sluicebox.llm.top_k import SortedLists, quantize, top_k_search
from sluicebox.session import create_small_df
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import with_clashing_columns


def create_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_same_rows(
        nearest_vectors(spark, str(data_dir)).toArrow(),
        run_sql(data_dir, NEAREST_VECTORS_SQL),
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 80), st.just(4)), elements=st.integers(-9, 9)
    ),
    st.integers(1, 6),
)
def test_search_returns_top_k_and_breaks_ties_by_lowest_index(vectors, k):
    actual = [[] for _ in vectors]
    for matches in SortedLists(vectors).search(vectors, k):
        for query, candidate in zip(matches.queries, matches.candidates):
            actual[query].append(candidate)
    assert (
        actual
        == np.argsort(-(vectors @ vectors.T), axis=1, kind="stable")[:, :k].tolist()
    )


def test_search_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(0).integers(-3, 4, (3200, 8))
    vectors[[5, 50, 500]] += 1000
    (matches,) = SortedLists(vectors).search(np.ones((1, 8), np.int64), 3)
    assert sorted(matches.candidates) == [5, 50, 500]
    assert matches.depth == 100


@pytest.mark.parametrize("largest", [3, 10**8, 15 * 10**8])
def test_sharded_search_with_duplicate_vectors_matches_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = [
        (
            n,
            (
                [1, 1, 1]
                if n % 3 == 0
                else [rng.randint(-largest, largest) for _ in range(3)]
            ),
        )
        for n in range(150)
    ]
    rows.append((150, [0, 0, 0, 0, 0, 1]))
    result_df = top_k_search(
        create_vectors_df(spark, rows[::5]),
        create_vectors_df(spark, rows),
        4,
        shard_rows=40,
        block_rows=12,
    )
    assert rows_of(result_df) == brute_force(rows[::5], rows, 4)


def test_skips_invalid_and_duplicate_rows_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [-1, 5])]
    skipped_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (1, [2, 1]),
        (4, [-2, 0]),
    ]
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, valid_rows + skipped_rows),
        "block",
        "shard",
        "score",
        "query_id",
    )
    assert rows_of(top_k_search(vectors_df, vectors_df, 5)) == brute_force(
        valid_rows, valid_rows, 5
    )
    assert (
        top_k_search(vectors_df, create_vectors_df(spark, [])).isEmpty()
        and top_k_search(create_vectors_df(spark, []), vectors_df).isEmpty()
    )


def test_score_is_clamped_on_int64_overflow(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**62]), (2, [2**62])])
    assert rows_of(top_k_search(vectors_df, vectors_df), "score") == [(2**63 - 1,)] * 2


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    vector = lit([0.999, -0.001, math.nan, math.inf, -1e30])
    assert spark.range(1).select(quantize(vector)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
