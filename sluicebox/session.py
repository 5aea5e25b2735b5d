"""Spark session utilities: configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
CacheFn = Callable[[DataFrame], DataFrame]

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # An update plans many similar queries across several streams. These settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # The v2 writer uses delta encoding for IDs and timestamps.
    "parquet.writer.version": "v2",
    "parquet.size.statistics.enabled": False,
}
_MAX_CONCURRENT_JOBS = 8


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for the pipeline. The settings are optional and do not affect results."""
    return SparkSession.builder.appName("sluicebox").config(map=_SETTINGS)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset; it then gets the machine's temporary folder.
    All paths of one application share a parent, which can be cleared once the application has ended.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/sluicebox-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for compact Parquet output.

    Min/max statistics are disabled for string columns, where they are slow to compute and do little for data skipping.
    """
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    stats_options = {
        f"parquet.column.statistics.enabled#{name}": False for name in string_columns
    }
    return df.write.options(**_PARQUET_OPTIONS, **stats_options)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def caching() -> Iterator[CacheFn]:
    """Yield a function that persists any DataFrame until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(cached(df))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=struct_type.names),
        struct_type,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
