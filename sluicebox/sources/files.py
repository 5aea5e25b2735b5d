"""Stream from, list and move directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a streaming reader that recursively reads every file under a directory.

    By default, Spark ignores files more than a week older than the newest it has seen, which would silently
    drop late-arriving files that retain their original modification time.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that every reader resolves it the same way."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")

    def move(self, source: str, target: str) -> None:
        """Move a directory to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller named and wrote in this run."""
        if not self._fs.delete(self._path(directory), True):
            raise OSError(f"could not remove {directory}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@contextmanager
def replacing(spark: SparkSession, target_dir: str) -> Iterator[str]:
    """Yield a staging path that replaces ``target_dir`` once the write succeeds.

    Nothing is deleted: the previous contents are moved to a sibling directory, ``_<name>-replaced-<id>``.
    """
    fs = FileSystem(spark, target_dir)
    parent, _, name = fs.absolute(target_dir).rpartition("/")
    staging_dir, backup_dir = (
        f"{parent}/_{name}-{label}-{uuid.uuid4().hex[:12]}"
        for label in ("staged", "replaced")
    )
    yield staging_dir
    if fs.exists(target_dir):
        fs.move(target_dir, backup_dir)
    fs.move(staging_dir, f"{parent}/{name}")
