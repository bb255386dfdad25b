"""File operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, keeping the listing in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing folder."""
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).isDirectory()
        )

    def is_mounted(self) -> bool:
        """Return whether this is the local file system, accessible without Hadoop."""
        return self._files.getUri().getScheme() == "file"

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def file_sizes(self, path: str, at_most: int) -> dict[str, int]:
        """Return the sizes of up to ``at_most`` non-empty data files at or under the path."""
        statuses = self._files.listStatusIterator(self._path(path))
        sizes: dict[str, int] = {}
        while len(sizes) < at_most and statuses.hasNext():
            status = statuses.next()
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                sizes |= self.file_sizes(entry_path, at_most - len(sizes))
            elif size := status.getLen():
                sizes[entry_path] = size
        return sizes

    def total_bytes(self, path: str) -> int:
        """Return the total size of all files at or under the path."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def row_groups(self, path: str) -> int:
        """Return a Parquet file's row group count, which limits its read parallelism."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._settings, self._path(path))
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, if any."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent``, and delete only that folder on exit."""
        folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` rather than overwrite one."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
