"""Tests for language identification: marginalization over segmentations and held-out accuracy."""

import math
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.language import (
    fit_languages,
    filter_by_language_score,
    with_language,
)
from sluicebox.llm.lattice import Lattice, PieceTrie
from sluicebox.llm.queries import predicted_languages
from sluicebox.session import create_small_df
from tests.compare import rows_of, sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    stored_rows,
    with_clashing_columns,
)

PIECES = [b"a", b"b", b"\xff", b"ab", b"ba", b"aaa", b"ab\xffa"]
ENGLISH = "the weather is fine and the children are playing"
RUSSIAN = "погода хорошая и дети играют на улице"


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(PIECES[piece_id]) :])
    ]


def create_labelled_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string, lang string")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"aab\xff"), min_size=1, max_size=9).map(bytes),
        min_size=1,
        max_size=8,
    )
)
def test_lattice_matches_brute_force_segmentation(words):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    word_counts = np.arange(1, len(words) + 1)
    likelihoods = np.array(
        [
            sum(probabilities[path].prod(axis=0) for path in segmentations(word))
            for word in words
        ]
    )
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(len(PIECES))
    for word, likelihood, count in zip(words, likelihoods[:, 0], word_counts):
        for path in segmentations(word):
            np.add.at(
                expected, path, count * probabilities[path, 0].prod() / likelihood
            )
    assert lattice.expected_counts(probabilities[:, :1], word_counts) == pytest.approx(
        expected
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    predictions = by_id(predicted_languages(spark, str(data_root / "sf0.01")))
    docs = stored_rows(data_root / "sf0.01")
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == docs.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert (
        mean(
            predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
            for doc_id in held_out_ids
        )
        > 0.98
    )


def test_query_excludes_held_out_labels_from_training(spark, tmp_path):
    rows = [
        (
            n,
            *(
                (RUSSIAN, "ru")
                if zlib.crc32(str(n).encode()) % 4 == 2
                else (ENGLISH, "en")
            ),
        )
        for n in range(20)
    ]
    create_labelled_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        rows_of(predicted_languages(spark, str(tmp_path)), "held_out", "lang_pred")
    ) == {
        (False, "en"),
        (True, "en"),
    }


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (None, RUSSIAN, "ru")]
    rows += [(3, None, "xx"), (4, "42", "yy"), (5, "a", None)]
    return fit_languages(with_clashing_columns(create_labelled_df(spark, rows), "word"))


def test_predicts_documented_languages_for_edge_cases(spark, model):
    assert model.languages == ("en", "ru")
    mostly_russian = f"{ENGLISH} " * 2000 + f"{RUSSIAN} " * 30_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mostly_russian),
        (21, "the" * 400_000),
        (22, "ᚠ"),
    ] + [(None, "ДЕТИ")] * 2
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "score", "lang_pred", "lang"
    )
    predictions = rows_of(with_language(docs, model), "doc_id", "lang_pred", "score")
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 and not math.isnan(score) for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (0, 1, 2, 7)
    ]
    assert {(20, "ru"), (21, "en"), (None, "ru")} <= {row[:2] for row in predictions}

    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert (
        {None, 20, 21}
        <= set(sorted_values(filtered_df, "doc_id"))
        <= {None, 3, 4, 5, 6, 20, 21}
    )


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, ENGLISH)])
    tied_model = fit_languages(
        create_labelled_df(spark, [(1, "the", "b"), (2, "the", "a")]), iterations=1
    )
    assert rows_of(with_language(docs, tied_model), "lang_pred", "score") == [
        ("a", 0.5)
    ]
    assert rows_of(
        with_language(docs, fit_languages(create_labelled_df(spark, []))),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert with_language(create_documents_df(spark, []), tied_model).isEmpty()
