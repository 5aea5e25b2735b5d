"""Tests that importance resampling weights documents by n-gram likelihood ratio and samples proportionally."""

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr

from sluicebox.llm.quality import (
    fit_log_ratios,
    sample_positive_examples,
    importance_resample,
    with_log_weights,
)
from sluicebox.llm.queries import quality_sample, read_table
from tests.compare import rows_of, sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)


def ngrams(text):
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*words, *pairwise(words)]


def test_log_weights_match_unhashed_ngram_models(spark):
    texts = [
        "The cat sat, and the cat slept.",
        "the dog sat",
        "buy!!! buy!!! now",
        "now the dog slept",
    ]
    docs = create_documents_df(spark, enumerate(texts))
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    ratios = {
        ngram: (target_counts[ngram] + 1)
        / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        for ngram in raw_counts
    }
    actual = by_id(
        with_log_weights(
            docs, fit_log_ratios(docs.filter("doc_id < 2"), docs, 1 << 20, smoothing=1)
        )
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["n_features"] == len(ngrams(text))
        assert actual[doc_id]["log_weight"] == pytest.approx(
            sum(math.log(ratios[ngram]) for ngram in ngrams(text))
        )


def test_sample_follows_target_distribution_instead_of_top_k_weights(spark):
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"), expr("if(id % 2 = 0, 'even', 'odd') AS text")
    )
    target_df = docs.filter("doc_id % 2 = 0 OR doc_id % 6 = 1")
    sample_counts = Counter(
        sorted_values(
            importance_resample(docs, target_df, share=0.03).filter("selected"),
            "doc_id",
        )
    )
    assert sample_counts.total() == 1200
    assert mean(doc_id % 2 for doc_id in sample_counts) == pytest.approx(
        1 / 4, abs=0.04
    )


def test_selection_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs, labels_df = (
        read_table(spark, str(data_dir), name) for name in ("documents", "labels")
    )
    actual = by_id(
        importance_resample(
            docs,
            sample_positive_examples(docs, labels_df.filter("doc_id % 3 > 0")),
            share=0.85,
        )
    )
    held_out = [
        row
        for doc_id, row in stored_rows(data_dir, "labels").items()
        if doc_id % 3 == 0
    ]
    selection_rates = [
        mean(
            actual[row["doc_id"]]["selected"]
            for row in held_out
            if row["quality"] == label
        )
        for label in (0, 1)
    ]
    assert selection_rates[0] < 0.25 and selection_rates[1] > 0.9


def test_query_sample_fraction_matches_positive_label_rate(spark, data_root):
    data_dir = data_root / "sf0.001"
    actual = by_id(quality_sample(spark, str(data_dir)))
    positive_rate = mean(
        row["quality"] for row in stored_rows(data_dir, "labels").values()
    )
    assert actual.keys() == stored_rows(data_dir).keys()
    assert sum(row["selected"] for row in actual.values()) == round(
        positive_rate * len(actual)
    )


def test_edge_cases_are_ranked_and_sample_is_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 200_000)),
        (21, "same"),
        (21, "same"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "log_weight", "selected"
    )
    target_df = create_documents_df(spark, [(1, random_text(1, 50))])
    result_df = importance_resample(docs, target_df, share=0.5)
    assert sorted_values(result_df, "rank") == list(range(1, 13))
    assert (
        rows_of(result_df.filter("doc_id < 3"), "n_features", "log_weight")
        == [(0, 0.0)] * 3
    )
    first_rank, second_rank = sorted_values(result_df.filter("doc_id = 21"), "rank")
    assert second_rank == first_rank + 1
    assert rows_of(
        importance_resample(docs.repartition(3), target_df, share=0.5)
    ) == rows_of(result_df)


def test_empty_target_gives_uniform_weights_and_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, "other text")])
    empty_df = create_documents_df(spark, [])
    assert rows_of(
        importance_resample(docs, empty_df, 0.5), "log_weight", "selected"
    ) == [(0.0, False), (0.0, True)]
    assert importance_resample(empty_df, docs, 0.5).isEmpty()
