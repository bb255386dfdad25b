"""Spark session setup and accessors for the library's session configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_THRESHOLD_KEY = "spark.placekit.broadcastBytes"
MAX_TASK_ROWS_KEY = "spark.placekit.taskRows"
COMPRESSION_THRESHOLD_KEY = "spark.placekit.plainBytes"

PARQUET_CODEC = "zstd"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state per facility or submission never expires, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("placekit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows one task may sort before they are split across tasks."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "250000"))


def get_compression_threshold(spark: SparkSession) -> int:
    """Return the input folder size, in bytes, above which jobs compress CSV and JSON Lines."""
    return int(spark.conf.get(COMPRESSION_THRESHOLD_KEY, str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    A local session falls back to a temporary folder. A cluster must configure shared
    storage, because data on a node's local disk is lost when that node fails.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placekit-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path under the shared folder."""
    return (
        f"{ensure_shared_folder(spark).rstrip('/')}/placekit/{label}-{uuid.uuid4().hex}"
    )
