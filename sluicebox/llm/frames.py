"""Spark helpers shared by the operators: running Arrow UDFs on text slices, sampling, and materialization."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sluicebox.operators.joins import lookup_join
from sluicebox.session import materialize

# Takes texts and any additional columns as Arrow arrays, and returns one sequence of values per output column.
Annotator = Callable[..., Sequence]

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_SAMPLES_PER_BUCKET = 2000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls first."""
    return F.struct(
        col("doc_id").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating it once per row even if a filter uses them."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, explode(array(struct)))
    return struct_df.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def iter_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``most_bytes`` each, so working memory is independent of Spark batch size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // most_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def limit_batch_size(spark: SparkSession, most_mb: int = 2) -> None:
    """Limit Arrow batches to about ``most_mb`` MB for the rest of the session, unless a limit is already set.

    The JVM and Python hold several copies of each batch outside the executor heap. The limit does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, most_mb << 20)


def release_memory() -> None:
    """Release a Python worker's unused memory from Arrow's pool and from the C heap used by numpy and tokenizers.

    Workers are reused across tasks, and each would otherwise retain the combined peak memory of both allocators.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def annotate(
    df: DataFrame,
    annotator_factory: Callable[[], Annotator],
    schema: str,
    inputs: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by an annotator that ``annotator_factory`` creates once per task.

    Only ``inputs`` are sent to Python. They default to the sanitized text; the first must be a non-null text column.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        release_memory()
        for batch in batches:
            for text_slice in iter_slices(batch.field(0), slice_bytes):
                results = zip(
                    annotator(*batch[text_slice].flatten()), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            release_memory()

    result_struct = arrow_udf(annotate_batches, output_schema)(
        F.struct(*inputs or [sanitized_text()])
    )
    return with_fields(df, result_struct, output_schema.names)


def uniform_draw(*values: Column | str, seed: int = 0) -> Column:
    """Hash ``values`` to a pseudo-random number in the open interval (0, 1) that is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, max_rows: int, draw: Column, per: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows using the uniform ``draw``, overall or for each non-null value of ``per``.

    Groups are counted first and downsampled before the shuffle, so a large group is never shuffled in full. A large
    sample is hashed into buckets, each of which keeps the rows with the lowest draws.
    """
    n_buckets = max(1, ceil(max_rows / _SAMPLES_PER_BUCKET))
    rows_per_bucket = max_rows // n_buckets
    group_col, size_col, draw_col, rank_col = (
        unique_column_name(df, name) for name in ("group", "size", "draw", "rank")
    )
    keyed_df = df.withColumn(group_col, col(per) if per else lit(0))
    if per:
        sized_df = lookup_join(
            keyed_df,
            materialize(
                keyed_df.groupBy(group_col).agg(F.count("*").alias(size_col)), "sizes"
            ),
            group_col,
        )
    else:
        sized_df = keyed_df.withColumn(size_col, lit(df.count()))
    # Oversample by five standard deviations of the per-bucket row count.
    n_candidates = n_buckets * (rows_per_bucket + 5 * rows_per_bucket**0.5 + 10)
    candidates_df = sized_df.withColumn(draw_col, draw).where(
        col(draw_col) * col(size_col) <= n_candidates
    )
    bucket_window = Window.partitionBy(
        group_col, pmod(F.hash(draw_col), lit(n_buckets))
    ).orderBy(draw_col)
    ranked_df = candidates_df.withColumn(rank_col, row_number().over(bucket_window))
    return ranked_df.where(col(rank_col) <= rows_per_bucket).drop(
        group_col, size_col, draw_col, rank_col
    )


def materialize_and_release_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately, as they are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
