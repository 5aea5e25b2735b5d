"""Detect credentials with known patterns and randomness tests, using only built-in Spark functions.

Every long run of key characters is a candidate and is scored by the tests in ``randomness``. Significantly
non-random candidates are rejected, and the rest are reported. Significance thresholds are computed over the
whole corpus with the Benjamini-Hochberg procedure, stratified by encoding and length bucket. Short candidates
are nearly all words, so weak evidence is enough to reject them; long candidates are mostly keys, so they require
strong evidence. In each stratum, the expected fraction of real keys among the rejected candidates is at most the
configured false discovery rate.
"""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from sluicebox.llm.frames import sanitized_text, with_fields
from sluicebox.llm.randomness import run_randomness_tests
from sluicebox.llm.spans import find_matches, let, replace_spans

# Tie-break order for spans with the same start offset.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGNED_VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*""" + _ASSIGNED_VALUE
)
_MIN_ASSIGNED_LENGTH = 6
_KEY_PATTERNS = {ACCESS: "AKIA[A-Z0-9]{16,}", HEX: "[0-9a-f]{24,}"}
_CANDIDATE = "[A-Za-z0-9+/_-]{{{shortest},}}"

# P-values are rounded up to a log-scale grid to keep the histogram small. Evidence is -log(p) in grid steps.
_EVIDENCE_STEPS_PER_NAT = 20
_MAX_EVIDENCE = 50 * _EVIDENCE_STEPS_PER_NAT
_LENGTH_BUCKETS_PER_DOUBLING = 2


def with_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    min_length: int = 20,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of spans with their ``kind``, sorted by start offset and then in ``KINDS`` order.

    Includes the spans from ``find_pattern_spans``, plus a ``random`` span for each run of at least ``min_length``
    characters from ``[A-Za-z0-9+/_-]`` that passes the randomness tests and is not already a pattern span. The
    documents are read twice and never shuffled.

    Texts are scanned in full and ids are ignored. Null or empty text has no spans, and empty input returns no rows.
    Duplicate rows get the same spans, and candidates are deduplicated before the thresholds are computed.
    """
    if min_length < 2:
        raise ValueError("the tests need candidates of at least two characters")
    text = sanitized_text()
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate, min_length)

    def add_random_spans(pattern_spans: Column) -> Column:
        return _sort_spans(
            concat(
                pattern_spans,
                _find_random_spans(text, min_length, thresholds, pattern_spans),
            )
        )

    secrets = let(find_pattern_spans(text, whole_assignments), add_random_spans)
    return with_fields(docs, struct(secrets.alias("secrets")), ["secrets"])


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the secrets that ``with_secrets`` found in ``text`` with ``placeholder``. Null text stays null."""
    return scanned_docs.withColumn(
        "text", replace_spans(make_valid_utf8("text"), col("secrets"), placeholder)
    )


def find_pattern_spans(text: Column, whole_assignments: bool = False) -> Column:
    """Find secret spans by regex, taking the leftmost non-overlapping matches for each kind.

    Matches values of six or more characters assigned to a name such as ``password`` or ``token``, access key ids
    of 20 or more characters, and runs of 24 or more lowercase hexadecimal digits.

    An assignment's span covers only the value, for redaction. With ``whole_assignments`` it starts at the name.
    """

    def value_length(assignment: Column) -> Column:
        return length(regexp_extract(assignment["match"], _ASSIGNMENT, 2))

    def to_assignment_span(assignment: Column) -> Column:
        start = (
            assignment["start"]
            if whole_assignments
            else assignment["end"] - value_length(assignment)
        )
        return _make_span(ASSIGN, start, assignment["end"])

    def to_spans(kind: str, matches: Column) -> Column:
        return transform(
            matches, lambda match: _make_span(kind, match["start"], match["end"])
        )

    def search(full_text: Column) -> Column:
        # Matching the names at every position is slow, so skip texts that contain no assignment.
        assignments = find_matches(
            when(full_text.rlike(_ASSIGNED_VALUE), full_text).otherwise(""), _ASSIGNMENT
        )
        valid_assignments = F.filter(
            assignments,
            lambda assignment: value_length(assignment) >= _MIN_ASSIGNED_LENGTH,
        )
        key_spans = (
            to_spans(kind, find_matches(full_text, pattern))
            for kind, pattern in _KEY_PATTERNS.items()
        )
        return _sort_spans(
            concat(transform(valid_assignments, to_assignment_span), *key_spans)
        )

    return let(text, search)


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float, min_length: int = 20
) -> dict[str, int]:
    """Return the minimum evidence needed to reject a candidate in each stratum (encoding and length bucket).

    Strata with no rejected candidates are omitted.
    """
    matches = explode(
        regexp_extract_all(
            sanitized_text(), lit(_CANDIDATE.format(shortest=min_length)), 0
        )
    )
    candidates = docs.select(matches.alias("candidate")).distinct()
    histogram = (
        candidates.select(inline(array(_score_candidate(col("candidate")))))
        .groupBy("stratum", "evidence")
        .count()
    )
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("evidence"))) / F.sum(
        "count"
    ).over(window)
    p_value = exp(-col("evidence") / _EVIDENCE_STEPS_PER_NAT)
    rejected = histogram.withColumn(
        "level", false_discovery_rate * rank_fraction
    ).filter(p_value <= col("level"))
    # Safe to collect: there is one row per stratum, a few hundred at most.
    return dict(rejected.groupBy("stratum").agg(F.min("evidence")).collect())


def _score_candidate(candidate: Column) -> Column:
    """Return a struct of the candidate's ``stratum`` and the ``evidence`` that it is not random."""
    length_bucket = floor(log2(length(candidate) + 0.5) * _LENGTH_BUCKETS_PER_DOUBLING)
    return let(
        run_randomness_tests(candidate),
        lambda tests: struct(
            concat_ws("/", tests["encoding"], length_bucket).alias("stratum"),
            least(
                floor(-tests["log_p"] * _EVIDENCE_STEPS_PER_NAT), lit(_MAX_EVIDENCE)
            ).alias("evidence"),
        ),
    )


def _find_random_spans(
    text: Column, min_length: int, thresholds: Mapping[str, int], pattern_spans: Column
) -> Column:
    threshold_map = create_map(*map(lit, chain(*thresholds.items()))).cast(
        "map<string, double>"
    )

    def is_below_threshold(score: Column) -> Column:
        return score["evidence"] < coalesce(
            try_element_at(threshold_map, score["stratum"]), lit(math.inf)
        )

    # Pack each span into a bigint so that array_except uses a hash set instead of pairwise comparisons.
    def pack(span: Column) -> Column:
        return shiftleft(span["start"].cast("bigint"), 32) + span["end"]

    def unpack(packed: Column) -> Column:
        return _make_span(
            RANDOM,
            shiftright(packed, 32).cast("int"),
            packed.bitwiseAND(2**32 - 1).cast("int"),
        )

    candidates = find_matches(text, _CANDIDATE.format(shortest=min_length))
    random_spans = F.filter(
        candidates,
        lambda candidate: let(_score_candidate(candidate["match"]), is_below_threshold),
    )
    return transform(
        array_except(transform(random_spans, pack), transform(pattern_spans, pack)),
        unpack,
    )


def _make_span(kind: str | Column, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]
