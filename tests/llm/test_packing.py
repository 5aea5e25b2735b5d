"""Tests that sequence packing preserves all tokens, leaves no gaps and maximizes utilization."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack,
    plan_bins,
)
from sluicebox.llm.queries import packed_pieces
from sluicebox.llm.tokenizer import (
    read_tokenizer_definition,
    text_encoder,
    get_tokenizer_path,
)
from sluicebox.session import create_small_df
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZéİßΣσДǅJ'sl.,!<|>7 \n\x1c\x85 ̸́̌字", "<|endoftext|>", "'ll"]
)


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return text_encoder(
        read_tokenizer_definition(get_tokenizer_path("word_bpe_49k.json"))
    )


def checked_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.characters(max_codepoint=0x600), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, encode, texts):
    assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        as_bytes(ids_of(text)) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words\n"
    encoded = text_encoder(read_tokenizer_definition(path))(pa.array([text]))
    assert encoded.to_pylist() == [as_bytes(Tokenizer.from_file(path).encode(text).ids)]


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    solution = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(solution) <= Counter(lengths)
    assert sum(solution) == max(total for total in subset_sums if total <= capacity)


def test_bin_plan_outperforms_best_fit_and_does_not_grow_with_corpus_size():
    # Greedy best-fit would pair the length-4 pieces and need one sixth more sequences.
    assert list(plan_bins({4: 10**9, 3: 2 * 10**9}, 10)) == [({4: 1, 3: 2}, 10**9)]


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, data_root, ids_of
):
    packed_df = packed_pieces(spark, str(data_root / "sf0.01"))
    expected = []
    for doc_id, row in stored_rows(data_root / "sf0.01").items():
        token_ids = [*ids_of(row["text"]), 1]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(as_bytes(piece)))
            )
    assert rows_of(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = checked_sequence_lengths(packed_df.collect(), 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


def test_edge_cases_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 20_000)),
        (21, "a " * 63),
        (22, "a " * 64),
        (None, "x"),
        (3, "One"),
    ]
    packed_df = pack(
        tokenize_and_split(
            with_clashing_columns(create_documents_df(spark, rows), "pieces", "ids"), 64
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in rows_of(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        actual[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    for doc_id, text in rows:
        expected[doc_id] += as_bytes([*ids_of(text), 1])
    assert actual == expected
    assert rows_of(packed_df.filter("doc_id > 20"), "doc_id", "start", "length") == [
        (21, 0, 64),
        (22, 0, 64),
        (22, 64, 1),
    ]


def test_packing_skewed_lengths_is_independent_of_partitioning(large):
    rng = random.Random(0)
    rows = [(n, 0, 37 if n % 3 == 0 else rng.randint(1, 100)) for n in range(3000)] + [
        (-1, 0, None),
        (-2, 0, 101),
    ]
    pieces_df = create_small_df(
        large, rows, "doc_id bigint, piece bigint, length bigint"
    )
    pieces_df = pieces_df.selectExpr("*", "1 AS count", "2 AS offset")
    packed_df = pack(pieces_df, 100)
    assert rows_of(packed_df.filter("sequence_id IS NULL"), "doc_id") == [(-2,), (-1,)]
    assert sum(checked_sequence_lengths(packed_df.dropna().collect(), 100)) == sum(
        length for *_, length in rows[:-2]
    )
    assert rows_of(pack(pieces_df.repartition(5), 100)) == rows_of(packed_df)


def test_empty_input_returns_no_pieces(spark):
    assert pack(tokenize_and_split(create_documents_df(spark, []))).isEmpty()
