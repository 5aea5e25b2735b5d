"""Remove exact and near-duplicate lines across a corpus using a deletion-neighbourhood join.

Two lines within k edits can be made equal by deleting at most k characters from each. Candidate pairs are found
by joining on hashes of these deletion variants, then verified by edit distance. See Bocek, Hunt and Stiller,
"Fast similarity search in large dictionaries" (2007).

Even one deletion gives a variant per character, so two lossless pruning steps run first. Exact duplicates are
reduced to their first occurrence. Then, since k edits leave at least one of k + 1 segments intact, lines that share
no segment with another line of similar length cannot have a near-duplicate and skip variant generation.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    get,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sluicebox.llm.frames import (
    annotate,
    document_key,
    sanitized_text,
    materialize_and_release_shuffle,
    iter_slices,
    unique_column_name,
)
from sluicebox.llm.spans import let
from sluicebox.llm.words import RollingHash, mix
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ordering import POSITION, with_position

_PADDING = " \t\r"
_VARIANT_SLICE_BYTES = 1 << 16
_NO_GAP = -1


def with_repeated_lines(
    docs: DataFrame, max_edits: int = 1, shortest_near: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (original count) and ``removed_lines`` (0-based).

    A line is removed if any earlier line (by ``doc_id``, then line number) is within Levenshtein distance
    ``max_edits``, even if that line is also removed. Lines are split on line feeds and compared after trimming
    spaces, tabs and carriage returns. Lines shorter than ``shortest_near`` characters only match exact duplicates,
    and blank lines are always kept. Line length is not limited, but a line that shares a segment with another
    generates roughly ``length ** max_edits`` keys.

    Null text stays null and has zero lines, and empty input returns no rows. Null ids sort first, and rows with
    the same id are ordered by text hash. Rows with identical id and text are treated as one document and get the
    same result.
    """
    removed_col = unique_column_name(docs, "removed")
    columns = {
        "n_lines": when(col("text").isNull(), 0).otherwise(F.size(_split_lines())),
        "removed_lines": coalesce(sort_array(removed_col), array()),
        "text": _remove_lines(col(removed_col)),
    }
    return (
        _with_removed_line_numbers(docs, removed_col, max_edits, shortest_near)
        .withColumns(columns)
        .drop(removed_col)
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, shortest_near: int = 20
) -> DataFrame:
    """Deduplicate lines as in ``with_repeated_lines``, dropping documents that become blank as a result."""
    removed_col = unique_column_name(docs, "removed")
    marked = _with_removed_line_numbers(docs, removed_col, max_edits, shortest_near)
    deduped = marked.withColumn("text", explode(array(_remove_lines(col(removed_col)))))
    return deduped.filter(
        col(removed_col).isNull() | (btrim("text", lit(_PADDING + "\n")) != "")
    ).drop(removed_col)


def generate_deletion_variants(
    line: str, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash and a row of gaps for every variant of ``line`` with up to ``max_edits`` deletions.

    A gap is the position in the variant where a character was deleted. Rows are padded with -1.
    """
    symbols = np.frombuffer(line.encode("utf-32-le"), np.uint32) + np.uint64(1)
    variants = [RollingHash(symbols).whole()]
    gaps = [np.full((1, max_edits), _NO_GAP, np.int32)]
    # Enumerate all deletions but the last, which is vectorized over every later position.
    for count in range(max_edits):
        for deleted in map(list, combinations(range(len(symbols)), count)):
            last_gaps = (
                np.arange(deleted[-1] + 1 if deleted else 0, len(symbols)) - count
            )
            positions = np.full((len(last_gaps), max_edits), _NO_GAP, np.int32)
            positions[:, :count], positions[:, count] = (
                deleted - np.arange(count),
                last_gaps,
            )
            variants.append(
                RollingHash(np.delete(symbols, deleted)).without_each()[last_gaps]
            )
            gaps.append(positions)
    return np.concatenate(variants).view(np.int64), np.concatenate(gaps)


def find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return at least one candidate ``earlier_id`` for each ``line_id`` with an earlier line within ``max_edits``.

    Values of ``line`` must be distinct. Two lines that share a variant differ by one edit per gap, with a shared
    gap counting as one substitution. The join key is therefore a variant plus a subset of its gaps. Only the earliest
    line per key and deletion count is a candidate, which caps a line's fan-out at ``max_edits`` + 1 per key.
    """
    gap_cols = [f"gap{index}" for index in range(max_edits)]
    schema = ", ".join(
        ["variant bigint", "line_id bigint", *(f"{gap} int" for gap in gap_cols)]
    )
    variants = lines.mapInArrow(partial(_emit_variants, gap_cols), schema)
    # Lines are distinct, so the size of each window partition is bounded by variant length and alphabet size.
    min_id, max_id = (
        agg_fn("line_id").over(Window.partitionBy("variant"))
        for agg_fn in (F.min, F.max)
    )
    shared = materialize_and_release_shuffle(
        variants.withColumn("shared", min_id < max_id).filter("shared").drop("shared"),
        "shared-variants",
    )

    def build_gap_array(col_names: Sequence[str]) -> Column:
        return array_remove(array(lit(_NO_GAP), *col_names), _NO_GAP)

    gap_subsets = (
        build_gap_array(subset)
        for size in range(max_edits + 1)
        for subset in combinations(gap_cols, size)
    )
    keyed = shared.withColumn(
        "common", explode(array_distinct(array(*gap_subsets)))
    ).select(
        xxhash64("variant", "common").alias("key"),
        "line_id",
        F.size(build_gap_array(gap_cols)).alias("deletions"),
        F.size("common").alias("replacements"),
    )
    grouped = keyed.groupBy("key", col("deletions").alias("earlier_deletions"))
    matches = keyed.join(
        grouped.agg(F.min("line_id").alias("earlier_id")), "key"
    ).filter("earlier_id < line_id")
    edits = col("deletions") + col("earlier_deletions") - col("replacements")
    return matches.filter(edits <= max_edits).select("line_id", "earlier_id").distinct()


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``. Runtime is linear in the string lengths."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def _split_lines() -> Column:
    return split(sanitized_text(), "\n")


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(line_numbers.isNull(), col("text")).otherwise(
        let(_split_lines(), join_remaining_lines)
    )


def _with_removed_line_numbers(
    docs: DataFrame, output_col: str, max_edits: int, shortest_near: int
) -> DataFrame:
    """Add the line numbers to remove, or null if none. ``place`` identifies a line by document key and line number."""
    exploded = docs.select(document_key().alias("document"), "text").select(
        "document", posexplode(_split_lines())
    )
    trimmed = exploded.select(
        struct("document", "pos").alias("place"),
        btrim("col", lit(_PADDING)).alias("line"),
    )
    non_blank = trimmed.filter("line != ''").withColumn("length", F.length("line"))
    segments = when(
        col("length") >= shortest_near,
        _segment_keys(col("line"), col("length"), max_edits),
    )
    lines = materialize_and_release_shuffle(
        non_blank.select(
            "place", unhex(md5("line")).alias("digest"), segments.alias("segments")
        ),
        "lines",
    )

    agg_exprs = (
        F.min("place").alias("first"),
        first("segments").alias("segments"),
        F.count("*").alias("copies"),
    )
    distinct_lines = materialize_and_release_shuffle(
        lines.groupBy("digest").agg(*agg_exprs), "distinct-lines"
    )
    exact_matches = lookup_join(
        lines.select("digest", "place"),
        distinct_lines.filter("copies > 1").select("digest", "first"),
        "digest",
    )
    duplicates = exact_matches.filter(col("place") != col("first")).select("place")
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _get_lines_at_positions(docs, _find_segment_candidates(distinct_lines)),
                max_edits,
            )
        )
    return _join_line_numbers(docs, duplicates, output_col, "left")


def _join_line_numbers(
    docs: DataFrame, positions: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join each document to its line numbers in ``positions``. The hash join shuffles the text once, with no sort."""
    join_key = unique_column_name(docs, "key")
    line_numbers = positions.groupBy(col("place.document").alias(join_key)).agg(
        collect_list("place.pos").alias(output_col)
    )
    return docs.join(
        materialize_and_release_shuffle(line_numbers, "line-numbers").hint(
            "shuffle_hash"
        ),
        document_key() == col(join_key),
        how,
    ).drop(join_key)


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    Both lines use equal-sized segments based on the shorter line's length. The first segment is anchored to the
    start and the last to the end, so only interior segments can be shifted by edits.
    """
    keys = []
    for length_diff, segment in product(range(max_edits + 1), repeat=2):
        size = floor((length - length_diff) / (max_edits + 1)).cast("int")
        if segment in (0, max_edits):
            starts = [length - size if segment else lit(0)]
        else:
            starts = [
                segment * size + shift for shift in range(-max_edits, max_edits + 1)
            ]
        keys += [
            xxhash64(length - length_diff, lit(segment), line.substr(start + 1, size))
            for start in starts
        ]
    return array_distinct(array(*keys))


def _find_segment_candidates(distinct_lines: DataFrame) -> DataFrame:
    keys = distinct_lines.select(
        col("first").alias("place"), explode("segments").alias("segment")
    )
    shared = materialize_and_release_shuffle(
        keys.groupBy("segment").count().filter("count > 1").select("segment"),
        "shared-segments",
    )
    return lookup_join(keys, shared, "segment", "left_semi").select("place").distinct()


def _get_lines_at_positions(docs: DataFrame, positions: DataFrame) -> DataFrame:
    matched_docs = _join_line_numbers(
        docs.select("doc_id", "text"), positions, "numbers", "inner"
    )
    texts = let(
        _split_lines(),
        lambda lines: transform("numbers", lambda index: get(lines, index)),
    )
    selected = matched_docs.select(
        document_key().alias("document"),
        col("numbers").alias("pos"),
        texts.alias("line"),
    )
    lines = selected.select("document", inline(arrays_zip("pos", "line")))
    trimmed = lines.select(
        struct("document", "pos").alias("place"),
        btrim("line", lit(_PADDING)).alias("line"),
    )
    return materialize_and_release_shuffle(trimmed.distinct(), "similar-lines")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier one. ``lines`` must be distinct."""
    numbered = with_position(lines, ["place"]).withColumnRenamed(POSITION, "line_id")
    texts = numbered.select("line_id", "line")
    pairs = materialize_and_release_shuffle(
        find_candidate_pairs(texts, max_edits), "line-pairs"
    )
    earlier_texts = texts.toDF("earlier_id", "earlier_line")
    pairs_with_text = lookup_join(pairs, earlier_texts, "earlier_id").join(
        numbered, "line_id"
    )

    def verify_pairs(
        later_lines: pa.Array, earlier_lines: pa.Array
    ) -> list[list[bool]]:
        return [
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(later_lines.to_pylist(), earlier_lines.to_pylist())
            ]
        ]

    verified = annotate(
        pairs_with_text,
        lambda: verify_pairs,
        "near boolean",
        [col("line"), col("earlier_line")],
    )
    return verified.filter("near").select("place").distinct()


def _emit_variants(
    gap_cols: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_edits = len(gap_cols)
    for batch in batches:
        for row_slice in iter_slices(
            batch["line"], round(_VARIANT_SLICE_BYTES ** (1 / max_edits))
        ):
            variants, gaps = zip(
                *(
                    generate_deletion_variants(line, max_edits)
                    for line in batch["line"][row_slice].to_pylist()
                )
            )
            line_ids = np.repeat(
                batch["line_id"][row_slice].to_numpy(), list(map(len, variants))
            )
            columns = [np.concatenate(variants), line_ids, *np.concatenate(gaps).T]
            yield pa.record_batch(columns, names=["variant", "line_id", *gap_cols])
