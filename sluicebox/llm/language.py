"""Identify languages with unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own probability for each piece. A word's likelihood is the sum over all its segmentations,
computed with the forward algorithm, and a text's likelihood is the product over its words. The probabilities are
learned by expectation maximisation over the same lattices, as in Kudo, "Subword regularization" (ACL 2018).

Words are runs of ASCII letters and non-ASCII characters, lowercased and prefixed with a space. Words longer
than 36 bytes are split into chunks of that size, which keeps all sums within the range of a double.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluicebox.llm.frames import (
    annotate,
    bounded_sample,
    sanitized_text,
    materialize_and_release_shuffle,
    iter_slices,
    uniform_draw,
    unique_column_name,
)
from sluicebox.llm.lattice import Lattice, PieceTrie
from sluicebox.llm.tokenizer import read_tokenizer_definition, get_tokenizer_path
from sluicebox.llm.words import buffers

UNDETERMINED = "und"

_SPACE = 0x20
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else _SPACE for byte in range(256)
)
_WORD_PIECE_PATTERN = re.compile(rb" ?[a-z\x80-\xff]*")
_MAX_PART_LENGTH = 36
# Smoothing: the probability mass spread uniformly over all pieces, so text unseen in every language scores a tie.
_UNSEEN_SHARE = 0.01
_MAX_LANGUAGES = 1000
# Limits on how much is scored at once: text bytes x languages, and words x languages, respectively.
_TEXT_CELLS, _LATTICE_CELLS = 1 << 24, 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per piece in ``trie`` and one column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages). Each distinct word is scored once."""
        words, rows = _split_words(texts)
        distinct_words = words.dictionary
        batch_size = _LATTICE_CELLS // len(self.languages)
        scores = np.empty((len(self.languages), len(distinct_words)))
        for start in range(0, len(distinct_words), batch_size):
            lattice = Lattice(self.trie, distinct_words[start : start + batch_size])
            scores[:, start : start + batch_size] = lattice.log_likelihoods(
                self.probabilities
            ).T
        word_ids = words.indices.to_numpy().astype(np.int64)
        return np.column_stack(
            [
                np.bincount(rows, language_scores[word_ids], len(texts))
                for language_scores in scores
            ]
        )

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_likelihoods = self.log_likelihoods(texts)
        posteriors = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        return [
            (
                (self.languages[best_index], posterior)
                if is_scorable
                else (UNDETERMINED, 0.0)
            )
            for best_index, posterior, is_scorable in zip(
                log_likelihoods.argmax(axis=1), posteriors.tolist(), has_letter
            )
        ]


def fit_languages(
    labelled_df: DataFrame,
    examples_per_language: int = 2000,
    iterations: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``examples_per_language`` full documents per language.

    Rows with a null ``lang`` or no letters are excluded; ``doc_id`` is used only for sampling. The
    vocabulary is a tiktoken rank file that contains every single-byte token.
    """
    trie = PieceTrie(
        _read_pieces(
            vocabulary_path or get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
        )
    )
    sanitized_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), sanitized_text().alias("text")
    )
    valid_df = sanitized_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample_df = bounded_sample(
        valid_df, examples_per_language, uniform_draw("doc_id", "text"), per="lang"
    )
    partial_counts_df = sample_df.select("lang", "text").mapInArrow(
        _count_words, "lang string, word binary, count bigint"
    )
    word_counts_df = materialize_and_release_shuffle(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count")),
        "language-words",
    )

    languages = sorted(
        row["lang"]
        for row in word_counts_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    model = LanguageModel(
        trie, tuple(languages), np.full((trie.size, len(languages)), 1 / trie.size)
    )
    for _ in range(iterations if languages else 0):
        model = _run_em_step(model, word_counts_df)
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's full text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model has no languages.
    Ties resolve to the language that sorts first.
    """
    prediction_col = unique_column_name(docs, "guess")
    predicted_df = _with_prediction(docs, model, prediction_col)
    return predicted_df.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, for which ``with_language`` identifies a language scoring at least ``min_score``."""
    prediction_col = unique_column_name(docs, "guess")
    is_identified = (col(prediction_col)["lang_pred"] != UNDETERMINED) & (
        col(prediction_col)["score"] >= min_score
    )
    return (
        _with_prediction(docs, model, prediction_col)
        .filter(is_identified)
        .drop(prediction_col)
    )


def _with_prediction(
    docs: DataFrame, model: LanguageModel, prediction_col: str
) -> DataFrame:
    def predict(texts: pa.Array) -> list[list[tuple[str, float]]]:
        return [model.predict(texts)]

    slice_bytes = _TEXT_CELLS // max(len(model.languages), 4)
    return annotate(
        docs,
        lambda: predict,
        f"{prediction_col} struct<lang_pred: string, score: double>",
        slice_bytes=slice_bytes,
    )


def _read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary pieces that can occur in a word."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in read_tokenizer_definition(path).splitlines()
    )
    return [piece for piece in pieces if piece and _WORD_PIECE_PATTERN.fullmatch(piece)]


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, and the index of each word's source text."""
    data, text_starts = buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), " ")
    )
    normalised = np.frombuffer(data.translate(_LETTERS_ONLY) + b" ", np.uint8)
    is_letter = normalised != _SPACE
    # Drop spaces that are not followed by a letter, so the words are contiguous, each with one leading space.
    keep_mask = is_letter[:-1] | is_letter[1:]
    word_bytes = normalised[:-1][keep_mask]
    text_starts = text_starts - np.searchsorted(np.flatnonzero(~keep_mask), text_starts)
    offsets = np.append(np.flatnonzero(word_bytes == _SPACE), len(word_bytes))
    long_word_indices = np.flatnonzero(np.diff(offsets) > _MAX_PART_LENGTH + 1)
    split_offsets = [
        np.arange(offsets[i] + 1 + _MAX_PART_LENGTH, offsets[i + 1], _MAX_PART_LENGTH)
        for i in long_word_indices
    ]
    offsets = np.sort(np.concatenate([offsets, *split_offsets]), kind="stable")
    arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)
    return words.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_starts))
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, examples in _split_by_language(batches):
        for text_slice in iter_slices(examples["text"], _TEXT_CELLS // 4):
            words, _ = _split_words(examples["text"][text_slice])
            counts = np.bincount(words.indices.to_numpy())
            columns = [
                pa.repeat(language, len(counts)),
                words.dictionary.cast(pa.binary()),
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "word", "count"])


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one expectation maximisation step. The driver collects at most one row per piece and language."""
    partial_counts_df = word_counts_df.mapInArrow(
        partial(_compute_expected_counts, model), "cell bigint, count double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return replace(
        model,
        probabilities=(1 - _UNSEEN_SHARE) * counts / counts.sum(axis=0)
        + _UNSEEN_SHARE / len(counts),
    )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.probabilities)
    for language, words in _split_by_language(batches):
        lang_index = model.languages.index(language)
        lattice = Lattice(model.trie, words["word"])
        counts[:, lang_index] += lattice.expected_counts(
            model.probabilities[:, [lang_index]], words["count"].to_numpy()
        )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonzero_cells, counts.flat[nonzero_cells]], names=["cell", "count"]
    )
