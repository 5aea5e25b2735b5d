"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Each bit position gets a non-zero label of r + 1 bits, and each non-zero vector v of that size defines a hash table
whose mask selects the positions whose label has an odd dot product with v. Any r labels are all orthogonal to some
v, so two fingerprints within Hamming distance r collide under some mask: there are no false negatives. See Pagh,
"Locality-sensitive hashing without false negatives" (SODA 2016).

Fingerprints are deduplicated before bucketing. Oversized buckets are split by applying the same scheme to the bits
outside their mask, which also has no false negatives. At distance 3 that leaves at most 16 free bits, so no bucket
can exceed 65,536 fingerprints. Each bucket emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    posexplode,
    size,
    when,
    xxhash64,
)

from sluicebox.llm.frames import (
    annotate,
    document_key,
    materialize_and_release_shuffle,
    unique_column_name,
)
from sluicebox.operators.components import connected_components
from sluicebox.operators.joins import lookup_join

_ALL_BITS = (1 << 64) - 1
_SEED = 42
_MAX_HAMMING_DISTANCE = 5
_SHINGLE_BATCH_SIZE = 65_535
# Coprime with the number of labels, so that even a few positions get labels from across the whole range.
_LABEL_STRIDE = 37


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. Text with fewer
    than ``shingle_words`` words forms a single shingle; null or blank text has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return annotate(docs, lambda: hash_batch, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all null and blank texts form one group.
    Duplicate rows are preserved. Rows with a null id are grouped like any other; a group with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize_and_release_shuffle(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    groups = _min_per_component(fingerprints, "doc_id", max_distance).withColumnRenamed(
        "least", "component_id"
    )
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    All columns are preserved. Null ids sort first, and ties are broken by a hash of the text.
    """
    key = unique_column_name(docs, "key")
    fingerprints = with_fingerprints(docs, shingle_words).select(
        document_key().alias(key), "fingerprint"
    )
    groups = _min_per_component(
        materialize_and_release_shuffle(fingerprints, "fingerprints"), key, max_distance
    )
    retained_keys = materialize_and_release_shuffle(
        groups.select(col("least").alias(key)).distinct(), "keepers"
    )
    # Cast the key to its exact stored type so that dropDuplicates and the join share one shuffle of the texts.
    unique_docs = docs.withColumn(
        key, document_key().cast(retained_keys.schema[key].dataType)
    ).dropDuplicates([key])
    return unique_docs.join(retained_keys.hint("shuffle_hash"), key).drop(key)


def build_covering_masks(max_distance: int, free_bits: int = _ALL_BITS) -> list[int]:
    """Build masks over ``free_bits`` such that any set of ``max_distance`` bit positions is disjoint from some mask."""
    n_tables = 2 ** (max_distance + 1) - 1
    positions = [position for position in range(64) if free_bits >> position & 1]
    labels = {
        position: rank * _LABEL_STRIDE % n_tables + 1
        for rank, position in enumerate(positions)
    }
    return [
        sum(
            1 << position
            for position, label in labels.items()
            if (label & table).bit_count() % 2
        )
        for table in range(1, n_tables + 1)
    ]


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, crowded_above: int = 256
) -> DataFrame:
    """Return (``node``, ``peer``) edges that span each connected component of the distinct ``fingerprint`` values.

    The exact edges depend on how tasks batch their buckets, so materialize the result before shuffling it.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    masks = build_covering_masks(max_distance)
    refined_masks = [
        [mask | extra for extra in build_covering_masks(max_distance, _ALL_BITS ^ mask)]
        for mask in masks
    ]
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )

    tables = fingerprints.select(
        "fingerprint", posexplode(_to_long_array(masks)).alias("table", "mask")
    ).select("*", bucket)
    oversized_buckets = materialize_and_release_shuffle(
        tables.groupBy("bucket").count().filter(col("count") > crowded_above), "crowded"
    )
    final_masks = when(col("count").isNull(), array("mask")).otherwise(
        get(array(*map(_to_long_array, refined_masks)), "table")
    )
    assignments = lookup_join(tables, oversized_buckets, "bucket", "left").select(
        "fingerprint", explode(final_masks).alias("mask")
    )
    # A fingerprint appears only once per bucket, so map-side aggregation would not reduce the shuffle.
    buckets = (
        assignments.select("fingerprint", bucket)
        .repartition("bucket")
        .groupBy("bucket")
    )
    members = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return members.select("members").mapInArrow(
        partial(_emit_spanning_edges, max_distance), "node bigint, peer bigint"
    )


def _min_per_component(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum of ``column`` over its component as ``least``."""
    distinct = materialize_and_release_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("least")),
        "distinct-fingerprints",
    )
    components = connected_components(find_fingerprint_edges(distinct, max_distance))
    joined = distinct.join(components, col("fingerprint") == col("node"), "left")
    group_id = coalesce("group_id", "fingerprint").alias("group_id")
    grouped = materialize_and_release_shuffle(
        joined.select("fingerprint", "least", group_id), "groups"
    )
    min_per_group = grouped.groupBy("group_id").agg(F.min("least").alias("least"))
    return lookup_join(grouped.drop("least"), min_per_group, "group_id").drop(
        "group_id"
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _to_long_array(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _emit_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket by increasing offset, and emit edges from nodes to their union-find roots."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_ids = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(nodes))
        indices = np.arange(len(members))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            match_indices = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            roots = _union_trees(
                roots, node_ids[match_indices], node_ids[match_indices + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], names=["node", "peer"]
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each (``left``, ``right``) pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
