"""Column expressions for finding and replacing text spans. A *span* is a struct with ``start`` and ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it on each use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are built in blocks to limit copying for long arrays.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def append_sum(sums: Column, value: Column) -> Column:
        return array_append(sums, last(sums) + value)

    def sum_in_blocks(numbers: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            sums = aggregate(
                F.slice(numbers, start, _BLOCK_SIZE),
                F.array(last(last(blocks))),
                append_sum,
            )
            return array_append(blocks, F.slice(sums, 2, _BLOCK_SIZE))

        starts = sequence(lit(1), size(numbers), lit(_BLOCK_SIZE))
        return F.slice(
            flatten(aggregate(starts, F.array(F.array(lit(0))), append_block)),
            2,
            size(numbers),
        )

    return let(values, sum_in_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with a ``match`` field.

    The pattern must not match the empty string.
    """

    def to_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), match.alias("match")
        )

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches, when(size(matches) > 0, ends).otherwise(F.array()), to_span
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``, merging overlaps. ``spans`` must be sorted by start."""

    def merge_span(state: Column, span: Column) -> Column:
        prev_end = greatest(state["end"], lit(0))
        with_gap = array_append(
            state["kept"], text.substr(prev_end + 1, span["start"] - prev_end)
        )
        segments = when(span["start"] > state["end"], with_gap).otherwise(state["kept"])
        return struct(
            segments.alias("kept"), greatest(state["end"], span["end"]).alias("end")
        )

    def join_segments(state: Column) -> Column:
        suffix = text.substr(greatest(state["end"], lit(0)) + 1, octet_length(text))
        return array_join(array_append(state["kept"], suffix), replacement)

    initial_state = struct(
        F.array().cast("array<string>").alias("kept"), lit(-1).alias("end")
    )
    return when(
        size(spans) > 0, aggregate(spans, initial_state, merge_span, join_segments)
    ).otherwise(text)
