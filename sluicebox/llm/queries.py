"""Queries that run each operator over the full tables of a corpus directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). The SQL constants are DuckDB reference queries that
produce the expected results for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sluicebox.llm.decontamination import with_contamination
from sluicebox.llm.frames import sanitized_text
from sluicebox.llm.language import fit_languages, with_language
from sluicebox.llm.licenses import fit_licenses, with_licenses
from sluicebox.llm.line_dedup import with_repeated_lines
from sluicebox.llm.packing import tokenize_and_split, pack
from sluicebox.llm.quality import sample_positive_examples, importance_resample
from sluicebox.llm.secret_scan import KINDS, RANDOM, find_pattern_spans, with_secrets
from sluicebox.llm.simhash import find_near_duplicate_groups
from sluicebox.llm.token_counts import apply_edits, with_token_trees
from sluicebox.llm.top_k import quantize, top_k_search

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS wording
    FROM split
    WHERE NOT is_document AND len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE is_document
), onward AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), passages AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS wording
    FROM onward JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM passages JOIN windows USING (size, wording)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE is_document
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, quantizing in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the positive examples, and whether it is sampled.

    The sampling fraction is the fraction of positive labels, or 0.5 if there are no labels. ``score`` is the
    log weight per feature, which is comparable across documents of different lengths.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    fraction = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(0.5))
    ).first()[0]
    resampled = importance_resample(
        docs, sample_positive_examples(docs, labels), fraction
    )
    return resampled.withColumn(
        "score", col("log_weight") / greatest("n_features", lit(1))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after redacting credentials, and the characters re-encoded."""

    def to_redaction_edit(span: Column) -> Column:
        return span.dropFields("kind").withField("replacement", lit("[SECRET]"))

    trees = with_token_trees(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    edits = transform(find_pattern_spans(sanitized_text()), to_redaction_edit)
    return apply_edits(
        trees.withColumn("n_tokens_before", col("n_tokens")), edits
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_redacted"),
        "reencoded_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and hash the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(count_kind(kind) for kind in KINDS if kind != RANDOM),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_kind(RANDOM),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predicted = with_language(docs, fit_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, confirmed license families, and paragraphs containing a license statement."""
    docs = read_table(spark, data_dir, "documents")
    return with_licenses(docs, fit_licenses(docs)).select(
        "doc_id", "license", "license_families", "license_statements"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report the removed lines for each document."""
    deduplicated = with_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), max_edits=1
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_split(read_table(spark, data_dir, "documents"), capacity=4096)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=4096)
