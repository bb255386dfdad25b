"""Helpers for staging and joining large intermediate tables in corpus jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from placekit.session import (
    get_broadcast_threshold,
    new_output_folder,
    ensure_shared_folder,
    get_max_task_rows,
)
from placekit.sources.filesystem import FileSystem

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: rows hold full texts or arrays, and each batch has several copies in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Only the N most frequent keys are salted; any other key holds at most 1/N of the rows.
_SALTED_KEYS = 10_000
# Memory footprint of one id in a broadcast hash table.
_BYTES_PER_ID = 32

Stage = Callable[[DataFrame], DataFrame]
_temporary_stage: ContextVar[Stage | None] = ContextVar("temporary_stage", default=None)
_staging: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_switching = threading.Lock()


def stage(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet to the shared folder and read them back.

    This truncates the lineage, so downstream steps survive executor loss without recomputing
    upstream work. Spark is therefore configured to clean up this step's shuffle files immediately.
    """
    if stage_temp := _temporary_stage.get():
        return stage_temp(rows)
    return _write_and_read(rows, new_output_folder(rows.sparkSession, "staged/corpus"))


def stage_only_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, :func:`stage` its result and delete its intermediate staged tables."""
    with scratch(spark) as stage_temp:
        token = _temporary_stage.set(stage_temp)
        try:
            result = job()
        finally:
            _temporary_stage.reset(token)
        return stage(result)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of :func:`stage` whose tables are deleted when the context exits."""
    shared_folder = ensure_shared_folder(spark)
    with FileSystem(spark, shared_folder).temporary_folder(shared_folder) as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    with _staging_settings(rows.sparkSession):
        rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def _staging_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the staging config. It is session-wide, so the last concurrent caller restores it."""
    with _switching:
        ref_count, saved_conf = _staging.get(spark) or (
            0,
            {key: spark.conf.get(key) for key in _SETTINGS},
        )
        _staging[spark] = ref_count + 1, saved_conf
        for setting in _SETTINGS.items():
            spark.conf.set(*setting)
    try:
        yield
    finally:
        with _switching:
            ref_count, saved_conf = _staging.pop(spark)
            if ref_count > 1:
                _staging[spark] = ref_count - 1, saved_conf
            else:
                for setting in saved_conf.items():
                    spark.conf.set(*setting)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a staged lookup table with one row per ``key``.

    The lookup's ``count_column`` holds each key's row count. Rows with a hot key are salted by a
    hash of their ``salt_by`` column, and the matching lookup row is replicated once per task needed.
    """
    num_salts = greatest(
        ceil(col(count_column) / get_max_task_rows(rows.sparkSession)), lit(1)
    )
    hot_keys = lookup.select(key, num_salts.alias("salts")).where("salts > 1")
    hot_keys = broadcast(hot_keys.orderBy(desc("salts"), key).limit(_SALTED_KEYS))
    salt = pmod(xxhash64(salt_by), coalesce("salts", lit(1)))
    salted_rows = rows.join(hot_keys, key, "left").withColumn("salt", salt)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt", "salts")


def filter_by_ids(
    rows: DataFrame,
    ids_df: DataFrame,
    id_column: str = "doc_id",
    how: str = "left_semi",
) -> DataFrame:
    """Keep the rows whose id is in ``ids_df``, or exclude them with 'left_anti'.

    The rows are shuffled only if there are too many ids to broadcast.
    """
    ids = ids_df.select(col(id_column).alias("listed_id"))
    if ids.count() * _BYTES_PER_ID <= get_broadcast_threshold(rows.sparkSession):
        ids = broadcast(ids)
    join_condition = col(f"_rows.{id_column}") == col("_listed.listed_id")
    return rows.alias("_rows").join(ids.alias("_listed"), join_condition, how)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
