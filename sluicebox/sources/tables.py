"""Parquet tables with exactly-once writes from ``foreachBatch``.

Each write is staged in a hidden directory and committed by a rename once Spark has finished it::

    orders_clean/_write=000001-update1-batch1-append/part-....parquet
    orders_clean/_write=000002-update2-batch2-append/part-....parquet

The directory name records the source micro-batch, so a replayed batch is detected and skipped.
Only ``rewrite`` modifies a committed write, so readers still see a complete snapshot during an overwrite. A table
supports one writer at a time and, like a streaming checkpoint, requires a file system with atomic renames.

A keyed table partitions each write by key range, and the latest write of a range supersedes earlier ones.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from sluicebox.session import compact_writer, create_empty_df
from sluicebox.sources.files import FileSystem, file_stream

KEY_RANGE = "_range"

_WRITE_NAME = re.compile(
    r"_write=(\d+)-update(\d+)-batch(\d+)-(append|replace|ranges|patch)"
)
_STAGED_NAME = re.compile(r"_staged-(\d+)-\w+")
_WRITE = "_write="
_REWRITTEN = "_rewritten-"
_ORIGINAL = "_original-"
_WRITE_UPDATE_COLUMN = "_stored_in"
# Write modes that overwrite the whole table.
_FULL_TABLE_MODES = ("replace", "ranges")


class Write(NamedTuple):
    """A committed write. ``batch_no`` is the table's latest committed micro-batch as of this write."""

    number: int
    update_no: int
    batch_no: int
    mode: str

    @property
    def name(self) -> str:
        return f"{_WRITE}{self.number:06d}-update{self.update_no}-batch{self.batch_no}-{self.mode}"


def stored_in_update() -> Column:
    """Return the number of the update that wrote each row. Use directly on ``Table.read`` or ``Table.stream``."""
    return substring_index(
        substring_index("_metadata.file_path", "-update", -1), "-", 1
    ).cast("int")


class Table:
    """A Parquet table stored at ``path``. ``current_update`` supplies the update number for new writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        current_update: Callable[[], int] = lambda: 1,
    ):
        self.spark = spark
        self.path = path
        self._current_update = current_update
        self._fs = FileSystem(spark, path)
        self._schemas: dict[str, StructType] = {}
        self._own_writes: set[str] = set()

    def writes(self) -> list[Write]:
        """List all committed writes, oldest first."""
        names = self._fs.names(self.path)
        if any(name.startswith(_REWRITTEN) for name in names):
            raise OSError(
                f"{self.path} is being rewritten; if that was stopped, run it again"
            )
        matches = filter(None, map(_WRITE_NAME.fullmatch, names))
        return sorted(
            Write(int(match[1]), int(match[2]), int(match[3]), match[4])
            for match in matches
        )

    def exists(self, as_of: int | None = None) -> bool:
        """Return whether the table has a committed write, optionally as of update ``as_of``."""
        return any(as_of is None or write.update_no <= as_of for write in self.writes())

    def last_batch(self) -> int:
        """Return the latest committed micro-batch number, or 0 if there is none."""
        return max((write.batch_no for write in self.writes()), default=0)

    def holds(self, batch_no: int | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch_no is not None and batch_no <= self.last_batch()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot after update ``as_of``.

        Uses the schema of the latest write. Schema evolution is additive, and new columns are null in older rows.
        """
        folders = self.folders(as_of)
        return self._scan(folders, folders[-1])

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_batches(self, batch_numbers: Collection[int | None]) -> DataFrame:
        """Read the rows appended by the given micro-batches."""
        active_writes = self._live()
        return self._scan(
            [write.name for write in active_writes if write.batch_no in batch_numbers],
            active_writes[-1].name,
        )

    def read_partitions(
        self, partition_values: Collection[str], after_batch: int = 0
    ) -> DataFrame | None:
        """Read the given partitions without the partition column, or return None if none match."""
        folders = [
            folder for _, folder in self._partitions(partition_values, after_batch)
        ]
        return self._scan(folders, folders[-1]) if folders else None

    def read_ranges(self, range_ids: Iterable[int]) -> DataFrame:
        """Read the given key ranges of a keyed table."""
        ranges = self.key_ranges()
        return self._scan(
            [ranges[range_id] for range_id in range_ids if range_id in ranges],
            [*ranges.values()][-1],
        )

    def key_ranges(self, as_of: int | None = None) -> dict[int, str]:
        """Map each key range to its current directory, oldest first. Empty unless the table is keyed."""
        folder_by_range = {}
        for write in reversed(self._live(as_of)):
            for name in (
                self._fs.names(f"{self.path}/{write.name}")
                if write.mode in ("ranges", "patch")
                else ()
            ):
                if name.startswith(KEY_RANGE):
                    folder_by_range.setdefault(
                        int(name.partition("=")[2]), f"{write.name}/{name}"
                    )
        return dict(reversed(folder_by_range.items()))

    def patches(self) -> int:
        """Count the partial (key range) overwrites since the last full overwrite."""
        return sum(write.mode == "patch" for write in self._live())

    def folders(self, as_of: int | None = None) -> list[str]:
        """List the snapshot's data directories relative to ``path``, oldest first."""
        return [*self.key_ranges(as_of).values()] or [
            write.name for write in self._live(as_of)
        ]

    def schema_of(self, folder: str) -> StructType:
        """Return the schema of a data directory, caching the result."""
        if folder not in self._schemas:
            self._schemas[folder] = self.spark.read.parquet(
                f"{self.path}/{folder}"
            ).schema
        return self._schemas[folder]

    def stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        return (
            file_stream(self.spark)
            .schema(self.schema_of(self._live()[-1].name))
            .parquet(self.path)
        )

    def append(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append ``df``, skipping the write if the micro-batch is already committed."""
        self._write(df, "append", batch_no, partition_by)

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the table with ``df``, skipping the write if the micro-batch is already committed."""
        self._write(df, "replace", batch_no, None)

    def replace_ranges(
        self, df: DataFrame, batch_no: int | None, keep_others: bool
    ) -> None:
        """Overwrite the key ranges present in the ``KEY_RANGE`` column of ``df``, which must not be empty."""
        self._write(df, "patch" if keep_others else "ranges", batch_no, KEY_RANGE)

    def take_partitions(self, source: "Table", partition_value: str) -> None:
        """Append the given partition from each newer write of ``source`` by moving its directory into this table."""
        for write, folder in source._partitions([partition_value], self.last_batch()):
            schema = source.schema_of(folder)
            write_name = self._publish(
                f"{source.path}/{folder}", "append", write.batch_no
            )
            self._schemas[write_name] = schema
            if write.name in source._own_writes:
                self._own_writes.add(write_name)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame | None]) -> None:
        """Apply ``transform`` to every write, including superseded ones. It must return all rows and columns, or None.

        File paths are preserved, so streams neither reprocess nor miss rows. A write is skipped if ``transform``
        returns None. Otherwise its original is deleted if this instance wrote it; an original from an
        earlier run is archived and listed by ``superseded``.
        """
        for write in self.writes():
            df = self._rows_by_file(write)
            rewritten_df = None if df is None else transform(df)
            if rewritten_df is not None:
                self._fs.move(
                    self._stage_by_file(rewritten_df),
                    f"{self.path}/{write.name.replace(_WRITE, _REWRITTEN)}",
                )
                self.finish_rewrite()
                self._own_writes.add(write.name)

    def finish_rewrite(self) -> None:
        """Swap each rewritten copy in for its original. The table is unavailable while a swap is pending."""
        for folder in self._fs.names(self.path):
            if folder.startswith(_REWRITTEN):
                write_name = folder.replace(_REWRITTEN, _WRITE)
                if write_name in self._own_writes:
                    self._own_writes.remove(write_name)
                    self._fs.remove_own(f"{self.path}/{write_name}")
                elif self._fs.exists(f"{self.path}/{write_name}"):
                    self._fs.move(
                        f"{self.path}/{write_name}",
                        f"{self.path}/{_ORIGINAL}{uuid.uuid4().hex}",
                    )
                self._fs.move(f"{self.path}/{folder}", f"{self.path}/{write_name}")

    def superseded(self, as_of: int) -> list[str]:
        """List the paths of writes that were overwritten or failed as of update ``as_of``, plus archived originals."""
        oldest_active = self._live(as_of)[0]
        names = self._fs.names(self.path)
        replaced = [write.name for write in self.writes() if write < oldest_active]
        staged_matches = filter(None, map(_STAGED_NAME.fullmatch, names))
        failed = [match[0] for match in staged_matches if int(match[1]) <= as_of]
        archived = [name for name in names if name.startswith(_ORIGINAL)]
        return [f"{self.path}/{name}" for name in replaced + failed + archived]

    def _live(self, as_of: int | None = None) -> list[Write]:
        """Return the active writes: the latest full overwrite and all writes after it."""
        writes = [
            write
            for write in self.writes()
            if as_of is None or write.update_no <= as_of
        ]
        if not writes:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        start = max(
            (
                index
                for index, write in enumerate(writes)
                if write.mode in _FULL_TABLE_MODES
            ),
            default=0,
        )
        return writes[start:]

    def _partitions(
        self, partition_values: Collection[str], after_batch: int
    ) -> list[tuple[Write, str]]:
        return [
            (write, f"{write.name}/{name}")
            for write in self.writes()
            if write.batch_no > after_batch
            for name in self._fs.names(f"{self.path}/{write.name}")
            if name.partition("=")[2] in partition_values
        ]

    def _scan(self, folders: Iterable[str], schema_folder: str) -> DataFrame:
        schema = self.schema_of(schema_folder)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _rows_by_file(self, write: Write) -> DataFrame | None:
        """Read one write, tagging each row with its relative file path. Return None if no files remain."""
        names = self._fs.names(f"{self.path}/{write.name}")
        first_entry = next(
            (name for name in names if "=" in name or name.endswith(".parquet")), None
        )
        if first_entry is None:
            return None
        schema = self.schema_of(
            f"{write.name}/{first_entry}" if "=" in first_entry else write.name
        )
        df = self.spark.read.schema(schema).parquet(
            f"{self.path}/{write.name}", recursiveFileLookup=True
        )
        return df.withColumn(
            _WRITE_UPDATE_COLUMN,
            substring_index("_metadata.file_path", f"/{write.name}/", -1),
        )

    def _stage_by_file(self, df: DataFrame) -> str:
        """Stage rows under their original file paths. Each file came from one task, so one task can rewrite it."""
        temp_dir = self._new_staged()
        staging_dir = self._new_staged()
        writer = compact_writer(df.repartition(_WRITE_UPDATE_COLUMN)).option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(temp_dir, partitionBy=_WRITE_UPDATE_COLUMN)
        for folder in self._fs.names(temp_dir):
            if folder.startswith(_WRITE_UPDATE_COLUMN):
                (file,) = (
                    name
                    for name in self._fs.names(f"{temp_dir}/{folder}")
                    if name.endswith(".parquet")
                )
                self._fs.move(
                    f"{temp_dir}/{folder}/{file}",
                    f"{staging_dir}/{unquote(folder.partition('=')[2])}",
                )
        self._fs.remove_own(temp_dir)
        return staging_dir

    def _new_staged(self) -> str:
        return f"{self.path}/_staged-{self._current_update()}-{uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, mode: str, batch_no: int | None, partition_by: str | None
    ) -> None:
        if self.holds(batch_no):
            return
        staging_dir = self._new_staged()
        compact_writer(df).parquet(staging_dir, partitionBy=partition_by)
        write_name = self._publish(staging_dir, mode, batch_no)
        self._own_writes.add(write_name)
        self._schemas[write_name] = df.schema
        if partition_by:
            folders = (
                f"{write_name}/{folder}"
                for folder in self._fs.names(f"{self.path}/{write_name}")
            )
            self._schemas.update(dict.fromkeys(folders, df.drop(partition_by).schema))

    def _publish(self, source_dir: str, mode: str, batch_no: int | None) -> str:
        last_write = max(self.writes(), default=Write(0, 0, 0, mode))
        write_name = Write(
            last_write.number + 1,
            self._current_update(),
            batch_no or last_write.batch_no,
            mode,
        ).name
        self._fs.move(source_dir, f"{self.path}/{write_name}")
        return write_name
