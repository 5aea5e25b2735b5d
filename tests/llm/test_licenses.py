"""Tests that license detection classifies unseen statements by family without false positives."""

import textwrap

import pytest

from sluicebox.llm.license_templates import PASSAGES
from sluicebox.llm.licenses import fit_licenses, with_licenses
from sluicebox.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_text,
    stored_rows,
    with_clashing_columns,
)

GENERATED_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}
# These statements and copyright holders are fictional test data.
UNSEEN_LINES = {
    "Our little parser is made available under the MIT license, so enjoy it.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "You may copy it under the terms of the GNU Lesser General Public License, v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photos are licensed under CC BY 2.5 unless noted.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "CC-BY-SA",
    "These notes are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "The toolkit is released under BSD-3-Clause.": "BSD",
    "© 2031 Example Kites Ltd. ALL RIGHTS RESERVED": "proprietary",
    "These recordings are hereby dedicated to the public domain.": "public-domain",
    "Anglers need a license, which is issued under the fisheries act.": "unknown",
    "The Apache and the general public met at MIT.": "unknown",
    "Licensed under the Moonbeam Research License.": "unknown",
    "We reserved a table and all went right.": "unknown",
    "Er kam mit dem Zug.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(
        create_documents_df(
            spark,
            enumerate(
                [*EDGE_CASE_TEXTS, *(random_text(seed, 30) for seed in range(200))]
            ),
        )
    )


def test_query_detects_license_lines_without_false_positives(spark, data_root):
    actual = by_id(license_findings(spark, str(data_root / "sf0.01")))
    for doc_id, row in stored_rows(data_root / "sf0.01").items():
        expected = sorted(
            family for line, family in GENERATED_LINES.items() if line in row["text"]
        )
        assert actual[doc_id]["license_families"] == expected
    assert {row["license"] for row in actual.values()} == {
        *GENERATED_LINES.values(),
        "unknown",
    }


def test_classifies_unseen_statements_by_family(spark, model):
    actual = with_licenses(
        create_documents_df(spark, enumerate(UNSEEN_LINES)), model
    ).collect()
    assert {row["text"]: row["license"] for row in actual} == UNSEEN_LINES


def test_detects_hard_wrapped_licenses(spark, model):
    families = ["Apache", "BSD", "ISC", "MIT"]
    texts = [
        textwrap.indent(textwrap.fill(" ".join(PASSAGES[family]), 72), " * ")
        for family in families
    ]
    actual = by_id(with_licenses(create_documents_df(spark, enumerate(texts)), model))
    assert [actual[doc_id]["license_families"] for doc_id in range(4)] == [
        [family] for family in families
    ]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    row = with_licenses(
        create_documents_df(spark, [(1, "A talk on the Mozilla Public License")]), model
    ).first()
    assert [
        (statement["family"], statement["confirmed"])
        for statement in row["license_statements"]
    ] == [("MPL", False)]
    assert row["license"] == "unknown"


def test_handles_edge_cases_and_reports_statement_spans(spark, model):
    line = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"é🙂\n{line}\n\n{line}"),
        *[(20, f"{random_text(1, 150_000)}\n{line}")] * 2,
    ]
    actual = with_licenses(
        with_clashing_columns(create_documents_df(spark, rows), "license").coalesce(1),
        model,
    ).collect()
    assert [row["license"] for row in actual] == ["unknown"] * len(EDGE_CASE_TEXTS) + [
        "MIT"
    ] * 3
    assert [
        row["text"][s["start"] : s["end"]]
        for row in actual
        for s in row["license_statements"]
    ] == [line] * 4


def test_empty_corpus_supports_training_and_returns_no_rows(spark):
    model = fit_licenses(
        create_documents_df(spark, []), {"House": ["for use within the house only"]}
    )
    assert with_licenses(create_documents_df(spark, []), model).isEmpty()
    assert (
        with_licenses(
            create_documents_df(spark, [(1, "For use within the house only!")]), model
        ).first()["license"]
        == "House"
    )
