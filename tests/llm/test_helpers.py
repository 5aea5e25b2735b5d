"""Tests for the helpers shared by the LLM operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, inline, lit, when

from sluicebox.llm.frames import (
    annotate,
    bounded_sample,
    limit_batch_size,
    iter_slices,
    uniform_draw,
)
from sluicebox.llm.spans import find_matches, replace_spans
from sluicebox.llm.words import Words
from tests.compare import rows_of, sorted_values
from tests.llm.corpora import create_documents_df


@settings(deadline=None)
@given(st.lists(st.text("aAbé1 .\n字", max_size=12), max_size=6))
def test_bigram_hashes_match_iff_bigrams_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = [re.findall(r"[^ .\n]+", text.replace("A", "a")) for text in texts]
    bigrams = [bigram for tokens in tokenized for bigram in zip(tokens, tokens[1:])]
    hashes = words.ngrams(2)[1].tolist()
    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 10)])
    slices = list(iter_slices(texts, most_bytes=1000))
    assert len(slices) > 2
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts


@pytest.mark.parametrize(
    ("own_setting", "most_rows"), [(None, range(1, 13)), ("64m", [40])]
)
def test_batch_size_is_limited_unless_set_in_session_config(
    spark, own_setting, most_rows
):
    session = spark.newSession()
    if own_setting:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_setting)
    limit_batch_size(session, most_mb=1)
    docs = session.range(40, numPartitions=1).selectExpr(
        "repeat('x', if(id = 20, 3000000, 100000)) AS text"
    )

    def measure_batch(texts):
        return [len(texts)] * len(texts), list(map(len, texts.to_pylist()))

    sizes_df = annotate(
        docs, lambda: measure_batch, "batch_rows int, length int", slice_bytes=1 << 30
    )
    assert max(sorted_values(sizes_df, "batch_rows")) in most_rows
    assert sorted(sorted_values(sizes_df, "length")) == [100_000] * 39 + [3_000_000]


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    result_df = annotate(docs, lambda: lambda texts: [texts.to_pylist()], "copy string")
    assert sorted_values(result_df, "copy") == ["a�b"]


def test_bounded_sample_selects_lowest_random_values_per_group(spark):
    df = spark.range(5000).select(
        "id", when(col("id") < 7, "rare").otherwise("common").alias("kind")
    )
    sample_df = bounded_sample(df, 20, uniform_draw("id"), per="kind")
    expected_common_df = (
        df.filter("kind = 'common'").orderBy(uniform_draw("id")).limit(20)
    )
    assert sorted_values(sample_df, "id") == [
        *range(7),
        *sorted_values(expected_common_df, "id"),
    ]


def test_matches_use_code_point_offsets_across_blocks(spark):
    text = "".join(f"{number}{'🙂é' * (number % 4)} " for number in range(700))
    matches_df = create_documents_df(spark, [(1, text)]).select(
        inline(find_matches(col("text"), "[0-9]+"))
    )
    assert rows_of(matches_df) == [
        (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
    ]


def test_replace_spans_merges_overlapping_spans(spark):
    spans = expr(
        "transform(array(array(0, 2), array(4, 7), array(5, 6), array(6, 8)), s -> (s[0] start, s[1] end))"
    )
    result_df = spark.range(1).select(
        replace_spans(lit("01é3456789"), spans, "_").alias("text")
    )
    assert sorted_values(result_df, "text") == ["_é3_89"]


def test_bounded_sample_size_is_min_of_limit_and_row_count(spark):
    sizes = [
        bounded_sample(spark.range(size), 6000, uniform_draw("id")).count()
        for size in (50_000, 900)
    ]
    assert sizes == [6000, 900]
