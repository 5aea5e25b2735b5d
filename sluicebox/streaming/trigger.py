"""Run a file stream until all available data has been processed."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from sluicebox.session import create_empty_df
from sluicebox.sources.tables import Table
from sluicebox.sources.warehouse import Warehouse

ApplyBatch = Callable[[Table, DataFrame, int | None], None]

_BATCH_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which would make wide feeds several times slower.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # Concurrent writers let a task skip the sort when it writes only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    # A batch is cached only briefly, and compressing it would take as long as reading and parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    # Let AQE coalesce small cached id lists into a few tasks, rather than one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    # INT64 timestamps are faster to write and read than the default INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# PySpark starts its Python callback server on first use, and that initialisation is not thread-safe.
_INIT_LOCK = threading.Lock()


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch(batch_df, batch_no)`` for each new micro-batch since the checkpoint, then stop.

    Batches are numbered from 1. An interrupted batch is replayed with the same number and rows, so
    ``write_batch`` must pass the number to every table write to stay idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream runs in a cloned session, so the caller's configuration is unaffected.
        for setting, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(setting, value)
        write_batch(batch_df, batch_id + 1)

    with _INIT_LOCK:
        writer = stream_df.writeStream.foreachBatch(run_batch)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_table_from_stream(
    warehouse: Warehouse,
    layer: str,
    name: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
) -> Table:
    """Update the named table by calling ``apply_batch(table, batch_df, batch_no)`` for each new micro-batch.

    If no file has arrived yet, ``apply_batch`` gets an empty DataFrame and no batch number to create the table.
    """
    table = warehouse.table(layer, name)
    drain(
        stream_df,
        warehouse.checkpoint(name),
        lambda batch_df, batch_no: apply_batch(table, batch_df, batch_no),
    )
    if not table.exists():
        apply_batch(table, create_empty_df(warehouse.spark, stream_df.schema), None)
    return table


def append_stream(
    warehouse: Warehouse, layer: str, name: str, stream_df: DataFrame
) -> Table:
    """Append each new row of the stream to the named table exactly once."""
    return update_table_from_stream(warehouse, layer, name, stream_df, Table.append)
