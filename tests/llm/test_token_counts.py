"""Tests that token tree counts match encoding the full text, before and after edits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm.queries import token_counts
from sluicebox.llm.token_counts import (
    TokenTree,
    apply_edits,
    with_edits,
    with_token_trees,
)
from sluicebox.llm.tokenizer import get_tokenizer_path
from sluicebox.session import create_small_df
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)
from tests.llm.test_secret_scan import base_spans

FRAGMENTS = st.sampled_from(
    ["'", "l", "ll", "s", "re", " ", "  ", "\n", "the", "é", "字", "7", ".", "🙂", " "]
)
TEXTS = st.tuples(st.lists(FRAGMENTS, max_size=40), st.integers(1, 9)).map(
    lambda sample: "".join(sample[0]) * sample[1]
)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def create_edits_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id bigint, start bigint, end bigint, replacement string"
    )


@settings(deadline=None, max_examples=300)
@given(
    TEXTS,
    st.lists(
        st.tuples(st.integers(0, 999), st.integers(0, 60), FRAGMENTS | TEXTS),
        max_size=6,
    ),
)
def test_tree_counts_match_full_encoding_after_each_edit(count, text, edits):
    tree = TokenTree.of(text, count)
    for offset, removed_chars, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + removed_chars, len(text))
        text = text[:start] + replacement + text[end:]
        tree.edit(text, start, end, len(replacement), count)
        assert (tree.chars[1], tree.total) == (len(text), count(text))


@pytest.mark.parametrize("replacement", ["", "l", " ", "\n", "'"])
def test_edit_at_any_position_accounts_for_surrounding_text(count, replacement):
    text = "we'l x\n\n y  'll" * 17
    for start, end in (
        (start, start + removed_chars)
        for start in range(len(text))
        for removed_chars in (0, 1)
    ):
        tree = TokenTree.of(text, count)
        edited_text = text[:start] + replacement + text[end:]
        tree.edit(edited_text, start, end, len(replacement), count)
        assert tree.total == count(edited_text)


def test_query_matches_full_encoding(spark, data_root, count):
    actual = by_id(token_counts(spark, str(data_root / "sf0.01")))
    for doc_id, row in stored_rows(data_root / "sf0.01").items():
        redacted = row["text"]
        for start, end in sorted(
            {span[1:] for span in base_spans(redacted)}, reverse=True
        ):
            redacted = redacted[:start] + "[SECRET]" + redacted[end:]
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["n_tokens_redacted"]) == (
            count(row["text"]),
            count(redacted),
        )
    assert any(row["reencoded_chars"] for row in actual.values())


def test_stored_trees_reencode_edits_incrementally(spark, count, tmp_path):
    text = random_text(1, 100_000)
    with_token_trees(create_documents_df(spark, [(1, text)])).write.parquet(
        str(tmp_path / "trees")
    )
    trees_df = spark.read.parquet(str(tmp_path / "trees"))
    for start, end, replacement in [(300_000, 300_020, "a change"), (5, 5, "é")]:
        trees_df = apply_edits(
            with_edits(trees_df, create_edits_df(spark, [(1, start, end, replacement)]))
        )
        text = text[:start] + replacement + text[end:]
    row = trees_df.first()
    assert (row["text"], row["n_tokens"]) == (text, count(text))
    assert 0 < row["reencoded_chars"] < 300


def test_handles_edge_case_rows_and_edits(spark, count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "0123456789"),
        (20, "0123456789"),
        (None, " " * 50_000 + "x"),
        (21, None),
    ]
    edits = [
        (20, 2, 5, "a"),
        (20, 2, 5, "a"),
        (20, 4, 6, "b"),
        (20, 8, 99, None),
        (20, None, 1, "c"),
        (20, -3, 0, "<"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "n_tokens", "token_tree", "edits"
    )
    edited_df = apply_edits(
        with_edits(
            with_token_trees(docs_df),
            create_edits_df(spark, [*edits, (21, 0, 0, "new text")]),
        )
    )
    expected = [
        (doc_id, {20: "<01ab67", 21: "new text"}.get(doc_id, text))
        for doc_id, text in rows
    ]
    actual = rows_of(edited_df, "doc_id", "text", "n_tokens")
    assert sorted(actual, key=repr) == sorted(
        ((*row, count(row[1])) for row in expected), key=repr
    )
    assert with_token_trees(create_documents_df(spark, [])).isEmpty()
