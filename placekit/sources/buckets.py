"""Bucketed Parquet storage that supports upserts and key lookups without shuffling stored data.

Each load writes a *part*: a folder of files bucketed by the hash of the key. Spark uses bucketed
joins between parts, so newer rows supersede older ones without a shuffle, and a lookup of a few
keys scans only their buckets. Each bucket is read by a single task, so a skewed key has only a
marker row in its bucket, and its rows are stored separately in any number of unbucketed files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, isnull, lit
from pyspark.sql.types import StructType

from placekit.functions.text import quoted
from placekit.operators.frames import (
    materialize_with_metrics,
    stage,
    union_all,
    union_preserving_strings,
)
from placekit.session import PARQUET_CODEC, get_max_task_rows

_MARKER_COLUMN = "_is_marker"
# Store at most the N largest keys unbucketed; any other key then holds at most 1/N of the rows.
_MAX_SKEWED_KEYS = 10_000


def write_part(rows: DataFrame, folder: str, key: str, num_buckets: int) -> dict:
    """Write a part to a new folder and return its metadata, excluding the folder and schema."""
    spark = rows.sparkSession
    rows, metrics = materialize_with_metrics(rows, stage)
    has_skew = False
    if metrics["rows"] > get_max_task_rows(spark):
        skewed_keys = (
            rows.groupBy(key).count().where(col("count") > get_max_task_rows(spark))
        )
        skewed_keys = skewed_keys.orderBy(desc("count"), key).limit(_MAX_SKEWED_KEYS)
        skewed_keys, skew_metrics = materialize_with_metrics(skewed_keys.select(key))
        if has_skew := skew_metrics["rows"] > 0:
            skewed_rows = _join_skewed_keys(rows, skewed_keys, key, "left_semi")
            skewed_rows.write.parquet(f"{folder}/crowded", compression=PARQUET_CODEC)
            markers = skewed_keys.withColumn(_MARKER_COLUMN, lit(True))
            rows = union_all(
                [_join_skewed_keys(rows, skewed_keys, key, "left_anti"), markers]
            )
    with _temporary_table_name(spark) as table:
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table, "parquet", path=f"{folder}/buckets", compression=PARQUET_CODEC
        )
    return {"buckets": num_buckets, "crowded": has_skew}


def read_parts(
    spark: SparkSession,
    root: str,
    parts: Sequence[dict],
    key: str,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each key's rows from the latest part containing it. Keep all rows with a null key."""
    part_dfs = [
        filter_rows(_read_bucketed_part(spark, f"{root}/{part['folder']}", part, key))
        for part in parts
    ]
    latest_dfs = []
    for next_index, (part, rows) in enumerate(zip(parts, part_dfs), start=1):
        for newer_df in part_dfs[next_index:]:
            newer_df = newer_df.select(col(key).alias("_newer"))
            rows = rows.join(newer_df, col(key) == col("_newer"), "left_anti")
        latest_dfs.append(rows.where(isnull(_MARKER_COLUMN)).drop(_MARKER_COLUMN))
        if part["crowded"]:
            skewed_rows = spark.read.parquet(f"{root}/{part['folder']}/crowded")
            latest_dfs.append(
                _join_skewed_keys(
                    skewed_rows, rows.where(_MARKER_COLUMN), key, "left_semi"
                )
            )
    return union_preserving_strings(latest_dfs)


def _join_skewed_keys(
    rows: DataFrame, skewed_keys: DataFrame, key: str, how: str
) -> DataFrame:
    broadcast_keys = broadcast(skewed_keys.select(col(key).alias("_crowded")))
    return rows.join(broadcast_keys, col(key).eqNullSafe(col("_crowded")), how)


def _read_bucketed_part(
    spark: SparkSession, folder: str, part: dict, key: str
) -> DataFrame:
    """Read a part through a temporary external table.

    Spark gets bucketing metadata only from the catalog. The query plan remains valid after the
    table is dropped.
    """
    schema = (
        StructType.fromJson(part["schema"]).toNullable().add(_MARKER_COLUMN, "boolean")
    )
    location = (
        f"{folder}/buckets".replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("{", "\\{")
    )
    with _temporary_table_name(spark) as table:
        spark.sql(f"""CREATE TABLE {table} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {part["buckets"]} BUCKETS
            OPTIONS (path '{location}')""")
        return spark.table(table).select("*")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"placekit_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
