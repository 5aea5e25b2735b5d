"""Tests for secret scanning: regex matching and distinguishing random keys from ordinary words.

All credentials in this file are fake test data.
"""

import hashlib
import math
import random
import re
import string
from statistics import mean

import pytest
from pyspark.sql.functions import array, col, inline

from sluicebox.llm.queries import secret_findings
from sluicebox.llm.randomness import run_randomness_tests
from sluicebox.llm.secret_scan import (
    KINDS,
    compute_rejection_thresholds,
    redact_secrets,
    with_secrets,
)
from tests.compare import rows_of, sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
ALPHABETS = {
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "-_",
}
NOT_RANDOM = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "/usr/local/share/applications/editor",
    "how-to-bake-sourdough-bread-at-home",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "X" * 32,
    "Ab1" * 12,
    "-" * 40,
]


def base_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def keys(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_query_matches_brute_force_without_udfs_shuffles_or_false_positives(
    spark, data_root, capsys
):
    findings_df = secret_findings(spark, str(data_root / "sf0.01"))
    findings_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    actual = by_id(findings_df)
    for doc_id, row in stored_rows(data_root / "sf0.01").items():
        spans = base_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual[doc_id]["spans"] == serialized_spans
        assert all(
            actual[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in KINDS
        )


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    text = f"🙂 Token = '{'c' * 24}' password=short api_key:sixsix"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:2:35,hex:11:35,assign:52:66"
    actual = rows_of(
        secret_findings(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    assert actual == [
        (
            2,
            0,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    ]


def test_handles_edge_cases_and_pattern_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂é PassWord' :  'hunter2.x' apikey=short api_KEY=sixsix token=token: abcdefg secret==abcde ſecret=abcdefg",
        f"AKIA{'Z' * 15} xAKIAAKIA{'7' * 24}z {'a' * 23} {'b' * 24} token={'c' * 30}",
        random_text(1, 100_000) + f" passwd={'d' * 24}" * 3000 + " " + "q" * 100_000,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[9])]
    actual = with_secrets(
        with_clashing_columns(create_documents_df(spark, rows), "secrets", "candidate")
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        list(map(tuple, row["secrets"])) == base_spans(row["text"]) for row in actual
    )
    assert with_secrets(create_documents_df(spark, [])).isEmpty()


def test_detects_random_keys_but_not_words_or_identifiers(spark):
    random_keys = [
        key
        for alphabet in ALPHABETS.values()
        for length in (20, 32, 64)
        for key in keys(alphabet, length, 40)
    ]
    docs = create_documents_df(
        spark, enumerate(f"é {token}." for token in random_keys + NOT_RANDOM)
    )
    spans_df = (
        with_secrets(docs).select("text", inline("secrets")).where("kind = 'random'")
    )
    detected = {
        text[start:end]
        for text, start, end in rows_of(spans_df, "text", "start", "end")
    }
    assert detected <= set(random_keys)
    assert len(detected) >= 0.98 * len(random_keys)


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_p_values_of_random_strings_are_approximately_uniform(spark, encoding):
    tokens_df = create_documents_df(
        spark, enumerate(keys(ALPHABETS[encoding], 120, 400))
    )
    results = tokens_df.select(
        inline(array(run_randomness_tests(col("text"))))
    ).collect()
    assert mean(row["encoding"] == encoding for row in results) > 0.9
    for test in ("symbols", "classes", "runs", "serial", "log_p"):
        assert 0.04 < mean(row[test] < math.log(0.1) for row in results) < 0.16


def test_rejection_threshold_is_lower_for_mostly_non_random_length_buckets(spark):
    alphabet = ALPHABETS["base62"]
    short_tokens = keys(string.ascii_lowercase, 20, 3000) + keys(alphabet, 20, 1000)
    long_tokens = keys(string.ascii_lowercase, 50, 3) + keys(alphabet, 50, 1000)
    thresholds = compute_rejection_thresholds(
        create_documents_df(spark, enumerate(short_tokens + long_tokens)), 0.05
    )
    assert thresholds["base62/8"] < thresholds["base62/11"] / 2


def test_redaction_replaces_each_secret_once(spark):
    docs = create_documents_df(
        spark,
        [
            (1, f'é token = "{"0a" * 20}", key {keys(ALPHABETS["base62"], 40, 1)[0]}'),
            (2, None),
        ],
    )
    assert sorted_values(redact_secrets(with_secrets(docs)), "text") == [
        None,
        'é token = "[SECRET]", key [SECRET]',
    ]
