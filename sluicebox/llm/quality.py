"""Select documents that resemble a target corpus using importance resampling.

Target and raw text are each modelled as a bag of hashed word unigrams and bigrams. A document's weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights. See Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling" (NeurIPS 2023).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log

from sluicebox.llm.frames import (
    annotate,
    bounded_sample,
    document_key,
    sanitized_text,
    materialize_and_release_shuffle,
    iter_slices,
    uniform_draw,
)
from sluicebox.llm.words import Words
from sluicebox.operators.ordering import POSITION, with_position


def sample_positive_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Sample up to ``max_examples`` ids with ``quality`` label 1 and return their documents as a target corpus."""
    positive_ids = labels.filter(col("quality") == 1).select("doc_id").dropna()
    return docs.join(
        broadcast(bounded_sample(positive_ids, max_examples, uniform_draw("doc_id"))),
        "doc_id",
        "left_semi",
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 17, smoothing: float = 10.0
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``target`` to its probability in ``raw``.

    Raw counts are scaled to the target total, and both sides get ``smoothing`` pseudocounts per bucket, so rare
    buckets have a ratio near 1. If either corpus has no words, every ratio is 1 (log ratio 0).
    """
    target_counts = _count_buckets(target, n_buckets)
    raw_counts = _count_buckets(raw, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(target_counts + smoothing) - np.log(expected_counts + smoothing)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_features`` (unigram and bigram count) and ``log_weight``. Both are 0 for null or blank text."""

    def compute_log_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, features = _extract_hashed_features(texts, len(log_ratios))
        return np.bincount(rows, minlength=len(texts)), np.bincount(
            rows, log_ratios[features], len(texts)
        )

    return annotate(
        docs, lambda: compute_log_weights, "n_features bigint, log_weight double"
    )


def importance_resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the rows, rounded to whole rows, favouring those that resemble ``target``.

    Returns ``doc_id``, ``n_features``, ``log_weight``, ``rank`` (1-based) and a ``selected`` flag for every row;
    other columns are ignored. The noise is determined by ``seed``, the id (which may be null) and the text, so the
    sample is reproducible. Duplicate rows tie and get consecutive ranks. Sampling is uniform if the target has no
    text, and empty input returns no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    gumbel_noise = -log(-log(uniform_draw(document_key(), seed=seed)))
    weighted_docs = with_log_weights(docs, fit_log_ratios(target, docs))
    noisy_weight = (col("log_weight") + gumbel_noise).alias("noisy_weight")
    scores = materialize_and_release_shuffle(
        weighted_docs.select("doc_id", "n_features", "log_weight", noisy_weight),
        "weights",
    )
    ranked = with_position(scores, [desc("noisy_weight"), "doc_id"]).withColumn(
        "rank", col(POSITION) + 1
    )
    return ranked.withColumn(
        "selected", col("rank") <= round(share * scores.count())
    ).drop("noisy_weight", POSITION)


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram. Runs of punctuation count as words."""
    words = Words(texts, symbols=True)
    starts, hashes = (
        np.concatenate(parts) for parts in zip(words.ngrams(1), words.ngrams(2))
    )
    return words.rows[starts], (hashes % np.uint64(n_buckets)).view(np.int64)


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    partition_counts = docs.select(sanitized_text()).mapInArrow(
        partial(_count_buckets_in_partition, n_buckets), "bucket bigint, count bigint"
    )
    # At most one row per bucket is collected to the driver.
    totals = (
        partition_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )


def _count_buckets_in_partition(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for texts in (batch.column(0) for batch in batches):
        for row_slice in iter_slices(texts):
            counts += np.bincount(
                _extract_hashed_features(texts[row_slice], n_buckets)[1],
                minlength=n_buckets,
            )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonzero_buckets, counts[nonzero_buckets]], names=["bucket", "count"]
    )
