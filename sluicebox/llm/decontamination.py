"""Detect benchmark contamination in training documents, and redact the matching passages or drop the documents.

The hashes of all benchmark word windows (n-grams) are broadcast as a set. Each task hashes every window in its
documents, looks it up, and verifies each match word by word, so the corpus is read once and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
)

from sluicebox.llm.frames import (
    Annotator,
    annotate,
    document_key,
    sanitized_text,
    materialize_and_release_shuffle,
    iter_slices,
    unique_column_name,
)
from sluicebox.llm.spans import replace_spans
from sluicebox.llm.words import HashSet, Words
from sluicebox.operators.joins import union_all

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_CONTAMINATION_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": _SPANS_TYPE,
}
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("start", "i4"), ("end", "i4"), ("n_words", "i4"), ("item", "i4")]
)


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, with the normalised ``text`` and the ``item_ids`` they reference."""

    table: np.ndarray
    text: bytes
    item_ids: list[str | None]


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The new columns are ``n_words``;
    ``n_hit``, the number of words in any matching window; ``item_ids``, the matching items, sorted as strings;
    and ``spans``, the ranges of consecutive matched words, each with its ``first_word`` and ``n_words``.

    Rows are evaluated independently, regardless of id. Null and empty texts have no words in either input. Item ids
    are deduplicated; an item with a null id can match but is not listed. An empty benchmark matches nothing.

    A benchmark with more than ``broadcast_bytes`` of text is split into shards of about that size. Each shard needs
    one pass over the documents, and their hits are merged. A shard uses about six times its size in memory.
    """
    result_col = unique_column_name(docs, "found")
    scanned_df = _scan(docs, benchmark, result_col, window_words, broadcast_bytes)
    return scanned_df.withColumns(
        {name: col(result_col)[name] for name in _CONTAMINATION_FIELDS}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the rows in which ``with_contamination`` finds no match, unchanged."""
    result_col = unique_column_name(docs, "found")
    return (
        _scan(docs, benchmark, result_col, window_words, broadcast_bytes)
        .filter(col(result_col)["n_hit"] == 0)
        .drop(result_col)
    )


def redact_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 32 << 20,
    marker: str = "[removed]",
) -> DataFrame:
    """Return all rows with each matched span replaced by ``marker``, which keeps the surrounding words separate."""
    result_col = unique_column_name(docs, "found")
    scanned_df = _scan(docs, benchmark, result_col, window_words, broadcast_bytes)
    text = make_valid_utf8("text")
    return scanned_df.withColumn(
        "text", replace_spans(text, col(result_col)["spans"], marker)
    ).drop(result_col)


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    result_col: str,
    window_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Add the scan results as the struct column ``result_col``.

    With multiple benchmark shards, earlier passes materialize only their hits, which the final pass merges in.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = ceil((total_bytes or 1) / broadcast_bytes)
    key_col = unique_column_name(docs, "key")
    result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _CONTAMINATION_FIELDS.items())}>"
    unscanned_df = docs.withColumn(result_col, lit(None).cast(result_type))

    def scan_shard(shard: int, df: DataFrame) -> DataFrame:
        shard_items = items_df.filter(
            pmod(F.hash("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_window_index(shard_items, window_words))
        )
        inputs = [
            sanitized_text(),
            col(result_col)["item_ids"],
            col(result_col)["spans"],
        ]
        return annotate(
            df,
            partial(_make_scanner, broadcast_index),
            f"{result_col} {result_type}",
            inputs,
        )

    def materialize_hits(shard: int) -> DataFrame:
        hits_df = scan_shard(shard, unscanned_df).filter(col(result_col)["n_hit"] > 0)
        return materialize_and_release_shuffle(
            hits_df.select(document_key().alias(key_col), f"{result_col}.*"),
            "benchmark-hits",
        )

    if n_shards == 1:
        return scan_shard(0, unscanned_df)
    merged_hits = struct(
        *(flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans"))
    )
    prior_hits_df = (
        union_all(map(materialize_hits, range(1, n_shards)))
        .groupBy(key_col)
        .agg(merged_hits.alias(result_col))
    )
    return scan_shard(
        0,
        docs.join(prior_hits_df, document_key() == col(key_col), "left").drop(key_col),
    )


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    texts = items["text"].combine_chunks()
    tables = [np.empty(0, _WINDOW_DTYPE)]
    normalised = bytearray()
    for text_slice in iter_slices(texts):
        words = Words(texts[text_slice])
        is_short = (words.counts > 0) & (words.counts < window_words)
        first_words = np.concatenate(
            [words.ngrams(window_words)[0], words.firsts[is_short]]
        )
        table = np.empty(len(first_words), _WINDOW_DTYPE)
        table["n_words"] = np.minimum(
            words.counts[words.rows[first_words]], window_words
        )
        table["hash"] = words.hashes(first_words, table["n_words"])
        table["start"] = len(normalised) + words.starts[first_words]
        table["end"] = len(normalised) + words.ends[first_words + table["n_words"] - 1]
        table["item"] = text_slice.start + words.rows[first_words]
        tables.append(table)
        normalised += words.data
    table = np.concatenate(tables)
    return _WindowIndex(
        table[np.argsort(table["hash"])],
        bytes(normalised),
        items["item_id"].to_pylist(),
    )


def _make_scanner(shared: Broadcast) -> Annotator:
    index = _WindowIndex(*shared.value)
    hash_set = HashSet(index.table["hash"].copy())
    window_lengths = np.unique(index.table["n_words"]).tolist()

    def find_matching_items(tokens: list[bytes], position: int) -> set[str | None]:
        candidates = index.table[
            position : np.searchsorted(
                hash_set.hashes, hash_set.hashes[position], "right"
            )
        ].tolist()
        return {
            index.item_ids[item]
            for _, start, end, _, item in candidates
            if index.text[start:end].split() == tokens
        }

    def iter_matches(words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the first word index, the word count and the item ids of each verified match."""
        match_cache = {}
        for length in window_lengths:
            first_words, hashes = words.ngrams(length)
            hits, positions = hash_set.find(hashes)
            for first_word, position in zip(
                first_words[hits].tolist(), positions.tolist()
            ):
                passage = words.data[
                    words.starts[first_word] : words.ends[first_word + length - 1]
                ]
                if passage not in match_cache:
                    match_cache[passage] = find_matching_items(
                        passage.split(), position
                    )
                if match_cache[passage]:
                    yield first_word, length, match_cache[passage]

    def scan(
        texts: pa.Array, prior_item_ids: pa.Array, prior_spans: pa.Array
    ) -> list[list[tuple]]:
        words = Words(texts)
        hit_mask = np.zeros(len(words), bool)
        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for row, span in zip(
            pc.list_parent_indices(prior_spans).to_pylist(),
            prior_spans.flatten().to_pylist(),
        ):
            hit_mask[words.firsts[row] + span["first_word"] :][: span["n_words"]] = True
        for first_word, length, ids in iter_matches(words):
            hit_mask[first_word : first_word + length] = True
            item_ids[words.rows[first_word]] |= ids
        n_hit = np.bincount(words.rows[hit_mask], minlength=len(texts)).tolist()
        spans = _find_hit_spans(words, hit_mask)
        word_counts = enumerate(words.counts.tolist())
        return [
            [
                (n_words, n_hit[row], sorted(item_ids[row] - {None}), spans[row])
                for row, n_words in word_counts
            ]
        ]

    return scan


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> dict[int, list[tuple]]:
    """Return the spans of consecutive words flagged in ``hit_mask``, keyed by text index."""
    indices = np.flatnonzero(hit_mask)
    # Adding the row index leaves a gap between texts, so that no span crosses a text boundary.
    shifted = indices + words.rows[indices]
    first_words = indices[np.diff(shifted, prepend=-2) > 1]
    last_words = indices[np.diff(shifted, append=np.inf) > 1]
    rows = words.rows[first_words]
    starts, ends = words.positions(
        np.stack([words.starts[first_words], words.ends[last_words]]), rows
    )
    spans = defaultdict(list)
    for row, *span in np.column_stack(
        [
            rows,
            starts,
            ends,
            first_words - words.firsts[rows],
            last_words - first_words + 1,
        ]
    ).tolist():
        spans[row].append(tuple(span))
    return spans
