"""Tests that SimHash groups match a brute-force comparison of all fingerprints."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from sluicebox.llm.queries import near_duplicates
from sluicebox.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from sluicebox.session import create_small_df
from tests.compare import rows_of, sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def test_query_matches_brute_force(spark, data_root):
    fingerprints = {
        doc_id: simhash(row["text"])
        for doc_id, row in stored_rows(data_root / "sf0.001").items()
    }
    groups = connected_components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows_of(near_duplicates(spark, str(data_root / "sf0.001"))) == expected


@pytest.mark.parametrize("distance", range(4))
def test_at_least_one_mask_excludes_all_differing_bits(distance):
    masks = build_covering_masks(distance)
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert not all(mask & difference for mask in masks)


def test_second_level_masks_bound_bucket_size():
    for mask in build_covering_masks(3):
        assert all(
            (mask | extra_mask).bit_count() >= 48
            for extra_mask in build_covering_masks(3, 2**64 - 1 - mask)
        )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_oversized_buckets_preserve_connected_components(large, distance):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(500)
    }
    values = [value - 2**63 for value in variants]
    fingerprints_df = create_small_df(
        large, [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_fingerprint_edges(fingerprints_df, distance, crowded_above=4).collect()
    assert connected_components(values, edges) == connected_components(
        values, find_near_duplicate_pairs(dict(zip(values, values)), distance)
    )


@pytest.fixture(scope="module")
def odd_rows():
    long_text = random_text(1, 70_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text.upper() + " more"),
        *((doc_id, random_text(2, 40)) for doc_id in range(30, 300)),
        (30, random_text(2, 40)),
        (None, random_text(3, 40)),
    ]


def test_edge_case_rows_get_expected_groups(large, odd_rows):
    fingerprints = {doc_id: simhash(text) for doc_id, text in odd_rows}
    groups = connected_components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert (groups[2], groups[21], groups[299], groups[None]) == (0, 20, 30, None)
    actual = find_near_duplicate_groups(
        with_clashing_columns(
            create_documents_df(large, odd_rows), "fingerprint", "component_id"
        )
    ).collect()
    assert len(actual) == len(odd_rows)
    assert all(
        (value % 2**64, group) == (fingerprints[doc_id], groups[doc_id])
        for doc_id, value, group in actual
    )


def test_deduplication_keeps_one_row_per_group_with_at_most_two_exchanges(
    spark, odd_rows, capsys
):
    docs_df = with_clashing_columns(
        create_documents_df(spark, odd_rows), "fingerprint", "least"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") <= 2
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_values(deduplicated_df, "doc_id") == [
        None,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        20,
        30,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
