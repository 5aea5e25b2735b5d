"""Tests that decontamination flags the same words as a brute-force n-gram comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm import decontamination, words
from sluicebox.llm.decontamination import (
    redact_contaminated,
    drop_contaminated,
    with_contamination,
)
from sluicebox.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from sluicebox.session import create_small_df
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(text, items, window_size):
    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(item_words))
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def test_query_matches_reference_sql(spark, data_root):
    actual = benchmark_contamination(spark, str(data_root / "sf0.01")).toArrow()
    assert True in actual["contaminated"].to_pylist()
    assert_same_rows(actual, run_sql(data_root / "sf0.01", BENCHMARK_CONTAMINATION_SQL))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_in_single_and_multi_pass_scans(
    spark, broadcast_bytes
):
    rng = random.Random(0)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "7", "字"]) + rng.choice(" ,\n")
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(8)) for item_id in range(5, 13)]
    items += [(5, "TWO words"), (None, "one"), (2, None), (3, "..."), (4, "b 7")]
    long_text = random_text(1, 120_000) + " " + items[0][1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + [generate_text(n) for n in range(60)]),
        (None, long_text),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "spans", "n_hit", "item_id"
    )
    actual = with_contamination(
        docs, create_benchmark_df(spark, items + items[:1]), 4, broadcast_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == brute_force(
            row["text"], items, 4
        )
        assert (
            sum(
                len(tokenize(row["text"][span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )


def test_hash_collision_does_not_cause_false_positive(spark, monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values & np.uint64(0))
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "blue jay"]}), 2
    )
    scan = decontamination._make_scanner(
        spark.sparkContext.broadcast(tuple(window_index))
    )
    empty_state = pa.nulls(1, pa.list_(pa.string()))
    assert scan(pa.array(["a red jay, a Blue  jay"]), empty_state, empty_state) == [
        [(6, 2, ["2"], [(13, 22, 4, 2)])]
    ]


def test_redact_and_drop_affect_only_contaminated_documents(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "what is the capital of Peru")])
    contaminated_text = "Très 🙂 bien: What is THE capital, of peru? Lima."
    rows = [
        (1, contaminated_text),
        (2, "what is the"),
        (3, "capital of Peru"),
        (4, None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows), "spans", "n_hit")
    redacted_df = redact_contaminated(docs, benchmark_df, 4)
    clean_df = drop_contaminated(docs.coalesce(1), benchmark_df, 4)
    assert redacted_df.columns == clean_df.columns == docs.columns
    assert rows_of(redacted_df, "doc_id", "text") == [
        (1, "Très 🙂 bien: [removed]? Lima."),
        *rows[1:],
    ]
    assert rows_of(clean_df, "doc_id", "text") == rows[1:]


def test_empty_tables(spark):
    assert rows_of(
        with_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [(0,)]
    assert with_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
