"""Helpers for running vectorized Arrow functions in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import placekit
from placekit.llm.memory import release_freed_memory
from placekit.llm.texts import text_slices
from placekit.session import new_output_folder
from placekit.sources.filesystem import FileSystem

_ARCHIVE = "placekit-library.zip"
_ROWS_PER_BATCH = 256
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(placekit.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_output_folder(spark, 'library')}/{_ARCHIVE}"
        FileSystem(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with this library on the executors, releasing memory after each task."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_freed_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_to_rows(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` yields large rows one at a time as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return map_batches(rows, process_partition, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each batch slice of a few megabytes of ``text`` to output columns using ``func``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return map_batches(rows, process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on a few megabytes of text at a time."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return arrow_udf(apply, return_type)
