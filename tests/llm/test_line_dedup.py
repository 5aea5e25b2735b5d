"""Tests that line deduplication matches a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.line_dedup import (
    find_candidate_pairs,
    generate_deletion_variants,
    drop_repeated_lines,
    with_repeated_lines,
    is_within_edit_distance,
)
from sluicebox.llm.queries import deduplicated_lines
from tests.compare import rows_of
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)

SHORT_LINES = st.text("abé", max_size=7)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force(rows, max_edits, min_fuzzy_length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        removed = []
        for line_index, line in enumerate(
            line.strip(" \t\r") for line in text.split("\n")
        ):
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= min_fuzzy_length
            )
            if line and (
                line in seen
                or any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                )
            ):
                removed.append(line_index)
            seen.add(line)
        results[doc_id] = removed, "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        )
    return results


def collect_results(df):
    return {
        doc_id: (row["removed_lines"], row["text"]) for doc_id, row in by_id(df).items()
    }


@settings(deadline=None, max_examples=300)
@given(SHORT_LINES, SHORT_LINES, st.integers(0, 3))
def test_near_duplicates_share_deletion_variant_and_pass_edit_distance_check(
    left, right, max_edits
):
    is_near_duplicate = edit_distance(left, right) <= max_edits
    assert is_within_edit_distance(left, right, max_edits) == is_near_duplicate
    if is_near_duplicate:
        assert set(generate_deletion_variants(left, max_edits)[0]) & set(
            generate_deletion_variants(right, max_edits)[0]
        )


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (doc_id, row["text"])
        for doc_id, row in stored_rows(data_root / "sf0.001").items()
    ]
    assert collect_results(
        deduplicated_lines(spark, str(data_root / "sf0.001"))
    ) == brute_force(rows, 1, 20)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_near_duplicate_clusters_match_brute_force(large, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab🙂", k=rng.randint(5, 14))) for _ in range(25)
    ]

    def generate_near_duplicate():
        line = rng.choice(base_lines)
        for _ in range(rng.randint(1, max_edits + 1)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos] + rng.choice(["", *"abcd"]) + line[pos + rng.randint(0, 1) :]
            )
        return line

    rows = [
        (
            doc_id,
            "\n".join(
                [
                    generate_near_duplicate(),
                    "on a third of all lines",
                    generate_near_duplicate(),
                ]
            ),
        )
        for doc_id in range(250)
    ]
    result_df = with_repeated_lines(
        create_documents_df(large, rows), max_edits, shortest_near=6
    )
    assert collect_results(result_df) == brute_force(rows, max_edits, 6)


def test_shared_deletion_variant_does_not_generate_all_pairs(spark):
    base_line = random_text(0, 40)
    insertion_variants = [
        base_line[:pos] + char + base_line[pos:]
        for char in "XYZ"
        for pos in range(len(base_line))
    ]
    lines = [*insertion_variants, base_line]
    pairs = rows_of(
        find_candidate_pairs(
            create_documents_df(spark, enumerate(lines)).toDF("line_id", "line"), 1
        )
    )
    substitution_pairs = [
        (line_id, line_id % len(base_line))
        for line_id in range(len(base_line), len(insertion_variants))
    ]
    assert pairs == [*substitution_pairs, (len(insertion_variants), 0)]


@pytest.fixture(scope="module")
def odd_rows():
    """Return edge cases as ``(doc_id, text, expected_text)`` tuples."""
    long_line = random_text(1, 30_000)
    separator = "=" * 20_000
    return [
        (None, "first of all", "first of all"),
        (1, None, None),
        (2, "", ""),
        (3, "kept\n\n \nkept\r\n\tfirst of all \n", "kept\n\n \n"),
        (4, "own line\nkept", "own line"),
        (4, "own line\nkept", "own line"),
        (5, f"{long_line}\n{separator}", f"{long_line}\n{separator}"),
        (5, f"{long_line}\n{separator}", f"{long_line}\n{separator}"),
        (6, f"{long_line[:-9]}X{long_line[-8:]}\n\n{separator}=", ""),
        (
            7,
            f"{long_line[:-9]}YZ{long_line[-7:]}\nkelt",
            f"{long_line[:-9]}YZ{long_line[-7:]}\nkelt",
        ),
    ]


def test_edge_cases_return_documented_results(spark, odd_rows):
    docs = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in odd_rows]),
        "removed_lines",
        "numbers",
        "document",
    )
    actual = rows_of(with_repeated_lines(docs), "doc_id", "text", "n_lines")
    assert actual == [
        (doc_id, expected, 0 if text is None else text.count("\n") + 1)
        for doc_id, text, expected in odd_rows
    ]


def test_drops_only_documents_with_all_lines_removed(spark, odd_rows):
    docs = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in odd_rows]), "_removed0"
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "text") == [
        (doc_id, expected) for doc_id, _, expected in odd_rows if doc_id != 6
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_lines(create_documents_df(spark, [])).isEmpty()
