"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the Parquet files in `paths`, with their `path`, `modificationTime` and `length`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(paths).drop("content")


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))


class TemporaryFolder(FileSystem):
    """A uniquely named directory under `parent`, deleted by `remove` or on application exit.

    This is the only place where the library deletes files, and it can only delete the directory it created.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = self.qualified(f"{parent}/scratch-{uuid.uuid4().hex}")
        self._folder = self._path(self.path)
        self.make_folder(self.path)
        self._hadoop.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._hadoop.delete(self._folder, True)
        self._hadoop.cancelDeleteOnExit(self._folder)
