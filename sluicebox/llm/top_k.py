"""Exact top-k search by inner product, using the no-random-access (NRA) algorithm.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each (block, shard)
pair is one unit of work. A shard holds one list per dimension, sorted by descending magnitude. Scanning the lists
in order gives lower and upper bounds on every score, because an unread component is no larger in magnitude than
the next entry in its list. A query stops early once no candidate outside its top k has an upper bound that reaches
the k-th best lower bound. Exact scores are computed only for the remaining candidates, and the per-shard results
are merged.

The scan stops sooner when a few components dominate the vectors; evenly distributed vectors require scanning most
of each list. See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001).
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from sluicebox.operators.ordering import top_per_group
from sluicebox.session import materialize

_QUERY_BATCH_SIZE = 64
_LONG = np.iinfo(np.int64)


class TopKResult(NamedTuple):
    """Row indices of ``queries`` and their top ``candidates``, with their ``scores`` and the scan ``depth`` reached."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray
    depth: int


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite values and 64-bit overflows become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start at 1, ties go to
    the smaller id, and self-matches by id are excluded. Rows with a null id, vector or component are dropped, and
    duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_blocks = max(1, ceil(queries.count() / block_rows))
    num_shards = max(1, ceil(candidates.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    query_blocks = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    candidate_shards = candidates.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).withColumn("shard", _hash_partition_id(num_shards))
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    shard_matches = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_matches = top_per_group(
        shard_matches, "query_id", [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """An index over ``vectors`` with one list per dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._owners = np.argsort(-abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._owners, axis=0)

    def search(self, queries: np.ndarray, k: int) -> Iterator[TopKResult]:
        """Yield the top ``k`` rows per query, breaking ties by lowest row index. All queries share a single scan."""
        k = min(k, len(self._vectors))
        query_indices = np.arange(len(queries))
        all_candidates = np.arange(len(self._vectors))
        # Pair each batch of unresolved queries with the candidates that can still reach the top k for any of them.
        batches = [
            (query_indices[start : start + _QUERY_BATCH_SIZE], all_candidates)
            for start in query_indices[::_QUERY_BATCH_SIZE]
        ]
        for depth, known_values, unread_bounds in self._read():
            pending_batches = []
            for batch, candidates in batches:
                weights = queries[batch]
                partial_scores = weights @ known_values[candidates].T
                max_error = abs(weights) @ unread_bounds[candidates].T
                kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                    :, [-k]
                ]
                is_viable = partial_scores + max_error >= kth_lower_bound
                is_resolved = (is_viable.sum(axis=1) == k) | (
                    depth == len(self._vectors)
                )
                if is_resolved.any():
                    yield self._resolve(
                        queries,
                        batch[is_resolved],
                        candidates[is_viable[is_resolved].any(axis=0)],
                        k,
                        depth,
                    )
                if not is_resolved.all():
                    pending_batches.append(
                        (
                            batch[~is_resolved],
                            candidates[is_viable[~is_resolved].any(axis=0)],
                        )
                    )
            if not pending_batches:
                return
            batches = pending_batches

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan in steps, yielding the depth, the components read so far and magnitude bounds for the unread ones."""
        num_vectors, num_dims = self._vectors.shape
        known_values = np.zeros_like(self._vectors)
        is_unread = np.ones(self._vectors.shape, bool)
        depth = 0
        while depth < num_vectors:
            # Grow the step towards the middle and then halve it, since bounds converge either early or near the end.
            step = max(
                1, min(max(3 * depth, num_vectors // 32), (num_vectors - depth) // 2)
            )
            indices = self._owners[depth : depth + step], np.arange(num_dims)
            known_values[indices], is_unread[indices] = (
                self._values[depth : depth + step],
                False,
            )
            depth += step
            yield depth, known_values, is_unread * abs(
                self._values[min(depth, num_vectors - 1)]
            )

    def _resolve(
        self,
        queries: np.ndarray,
        batch: np.ndarray,
        candidates: np.ndarray,
        k: int,
        depth: int,
    ) -> TopKResult:
        scores = queries[batch] @ self._vectors[candidates].T
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return TopKResult(
            np.repeat(batch, k),
            candidates[top_indices].ravel(),
            np.take_along_axis(scores, top_indices, 1).ravel(),
            depth,
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    match_batches = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        queries, vectors = _to_matrices(block["vector"], shard["vector"])
        # Fetch k + 1 results, since one may be a self-match.
        for result in SortedLists(vectors).search(queries, k + 1):
            scores = result.scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            match_batches.append(
                np.stack(
                    [
                        query_ids[result.queries],
                        candidate_ids[result.candidates],
                        scores,
                    ]
                )
            )
    matches = np.concatenate(match_batches, axis=1)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]),
        names=["query_id", "vec_id", "score"],
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to equal-width matrices, using the fastest dtype that keeps scores and bounds exact."""
    lengths_by_column = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(lengths.max()) for lengths in lengths_by_column))
    matrices, score_bound = [], width
    for column, row_lengths in zip(columns, lengths_by_column):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        score_bound *= max(1, int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    exact_dtype = (
        np.float64
        if score_bound < 2**53
        else np.int64 if score_bound < 2**63 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
