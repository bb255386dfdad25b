"""Batch and streaming readers for a folder of Parquet tables."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from placekit.sources.filesystem import FileSystem
from placekit.sources.rules import Rules
from placekit.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
# Below this input size, task startup overhead outweighs the gain from parallelism.
_MIN_BYTES_PER_TASK = 192 << 10
# Tables with at least this many files keep Spark's default partitioning.
_FILE_COUNT_THRESHOLD = 8


class Tables:
    """Tables stored at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row processing.

        A table too small to give each core its own input split is repartitioned in blocks of
        consecutive IDs. Larger tables are not shuffled.
        """
        return self._dealt_out(self.read(name), name)

    def submissions(self, *columns: str) -> DataFrame:
        """Read the given school survey columns, deduplicating rows exported more than once."""
        return self.read("school_surveys").select("submission_id", *columns).distinct()

    def is_readable(self, name: str) -> bool:
        """Return whether a table exists and can be read as Parquet."""
        try:
            self.spark.read.option("ignoreCorruptFiles", True).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            log.warning("%s is absent or unreadable", self.path(name))
            return False
        return True

    def total_bytes(self) -> int:
        """Return the total size in bytes of all existing tables."""
        fs = FileSystem(self.spark, self.folder)
        return sum(map(fs.total_bytes, filter(fs.exists, map(self.path, SCHEMAS))))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source accepts a single file only through a glob pattern.
        return self._dealt_out(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}"), name
        )

    @cached_property
    def rules(self) -> Rules:
        """The rules loaded from the ``mapping_rules`` table."""
        return Rules.from_table(self.read("mapping_rules"))

    def _dealt_out(self, rows: DataFrame, name: str) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        fs = FileSystem(self.spark, self.folder)
        file_sizes = fs.file_sizes(self.path(name), at_most=_FILE_COUNT_THRESHOLD)
        num_partitions = min(num_cores, sum(file_sizes.values()) // _MIN_BYTES_PER_TASK)
        if num_partitions <= 2 or len(file_sizes) == _FILE_COUNT_THRESHOLD:
            return rows
        num_splits = sum(
            min(fs.row_groups(path), 1 + size // _MIN_SPLIT_BYTES)
            for path, size in file_sizes.items()
        )
        if num_partitions <= 2 * num_splits:
            return rows
        return rows.repartition(num_partitions, shiftright(rows.columns[0], 5))
