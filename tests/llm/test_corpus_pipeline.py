"""Tests that each corpus pipeline stage removes only the content it targets."""

import pytest

import corpus_pipeline
from sluicebox.llm.frames import materialize_and_release_shuffle
from sluicebox.llm.queries import read_table
from sluicebox.session import create_small_df
from tests.compare import sorted_values
from tests.llm.corpora import by_id, random_text, with_clashing_columns

BANNER = "Subscribe to our newsletter for more"
QUESTION = random_text(99, 15)
CLEAN_DOCS = [(doc_id, random_text(doc_id, 60)) for doc_id in range(10)]
DIRTY_DOCS = [
    (10, None),
    (11, "12345 !!!"),
    (12, f"{BANNER}\n{random_text(12, 60)}"),
    (13, f"{random_text(13, 60)}\n{BANNER}!"),
    (14, random_text(0, 60)),
    (15, random_text(1, 60).upper()),
    (16, f"{random_text(16, 30)} {QUESTION}"),
    (17, random_text(17, 9000)),
    CLEAN_DOCS[2],
]


def write_corpus(spark, data_dir, rows):
    records = [
        (doc_id, text, "xx" if doc_id else None, None, len(text) if text else None)
        for doc_id, text in rows
    ]
    docs = create_small_df(
        spark,
        records,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    with_clashing_columns(docs, "score", "fingerprint", "spans").write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def steps(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + DIRTY_DOCS
    )
    results = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_release_shuffle(stage(spark, results[-1], data_dir), name)
        )
    return results


def test_each_stage_drops_expected_documents(steps):
    ids = [sorted_values(df, "doc_id") for df in steps[:-1]]
    assert [
        sorted(set(before) - set(after)) for before, after in zip(ids, ids[1:])
    ] == [[10, 11], [14], [15], [16]]
    assert ids[-1] == [*range(10), 12, 13, 17]


def test_retained_documents_preserve_schema_and_lose_only_duplicate_lines(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[:-1])
    retained = by_id(steps[-2])
    expected = {
        doc_id: text for doc_id, text in CLEAN_DOCS + DIRTY_DOCS if doc_id in retained
    } | {13: random_text(13, 60)}
    assert {doc_id: row["text"] for doc_id, row in retained.items()} == expected
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "x"
        for row in retained.values()
    )


def test_all_retained_documents_are_packed(steps):
    packed_doc_ids = sorted_values(steps[-1], "doc_id")
    assert sorted(set(packed_doc_ids)) == sorted_values(steps[-2], "doc_id")
    assert packed_doc_ids.count(17) > 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("simhash_near_dedup", [None, 1, 3]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3]),
        ("best_fit_packing", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, kept):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            (None, random_text(0, 30)),
            (1, None),
            (2, ""),
            *[(3, random_text(3, 30))] * 2,
        ],
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert sorted_values(result_df, "doc_id") == kept
