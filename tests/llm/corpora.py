"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluicebox.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é J̌ no-break wide\x1cfile\x00nul",
    "数据管道，没有空格。🙂🙂 it's 12,345 <|endoftext|> we'll\n\n\nend  ",
    "1234 ... !!!",
]

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CLASHING_NAMES = (
    "count col pos line place length rank _fields0 _key0 _found0 a.b c`d".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_small_df(spark, list(rows), "doc_id bigint, text string")


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the literal ``x`` for each name in ``CLASHING_NAMES`` and ``extra_names``."""
    return docs.select(
        "*", *(lit("x").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def by_id(df: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def stored_rows(data_dir: Path, table: str = "documents") -> dict:
    """Read the rows of a generated Parquet table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    }
