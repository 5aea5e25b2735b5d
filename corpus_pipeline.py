"""Convert a raw corpus into packed training sequences in five stages.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages but the last
preserve the ``documents`` columns and any extra columns, regardless of their names. Every stage processes texts of
any length without truncation and returns no rows for empty input. Stages that send text to Python workers cap the
session's Arrow batches at 2 MB, unless ``spark.sql.execution.arrow.maxBytesPerBatch`` is already set.

Run it with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sluicebox.llm.decontamination import drop_contaminated
from sluicebox.llm.frames import limit_batch_size, materialize_and_release_shuffle
from sluicebox.llm.language import fit_languages, filter_by_language_score
from sluicebox.llm.line_dedup import drop_repeated_lines
from sluicebox.llm.packing import tokenize_and_split, pack
from sluicebox.llm.queries import read_table
from sluicebox.llm.simhash import drop_near_duplicates
from sluicebox.session import session_builder

SEQUENCE_TOKENS = 4096


def identify_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot confidently classify.

    Null texts, texts without letters and ties between languages are dropped. If no document has a ``lang``, all are.
    Filtering depends only on the text, so rows with a null or duplicate id, or a null ``lang``, may be kept.
    """
    limit_batch_size(spark)
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line, drop documents left empty, and recompute ``n_chars``.

    Null and blank texts are unchanged. Null ids sort first, and rows with the same id and text get the same result.
    """
    deduped_df = drop_repeated_lines(docs, max_edits=1)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster connected by a SimHash Hamming distance of at most three.

    Null and blank texts form one cluster. Null ids sort first, and only one copy of a duplicate row is kept.
    """
    limit_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and blank texts are kept. Filtering depends only on the text, not the id.
    """
    limit_batch_size(spark)
    return drop_contaminated(
        docs, read_table(spark, corpus_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence.

    A null or blank text yields only the end-of-document token. Rows with a null or duplicate id are all packed.
    """
    limit_batch_size(spark)
    # Shuffles from earlier stages have filled the executor heaps by now, leaving less memory for Python workers.
    chunks_df = tokenize_and_split(docs, SEQUENCE_TOKENS, batch_mb=2)
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read back by the next stage.

    The first stage drops null texts and texts without letters, and the third drops duplicate rows. Extra columns
    pass through until the last stage regardless of their names. An empty corpus returns no rows.
    """
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, corpus_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
