"""Exactly-once writes of streaming micro-batches to a workspace."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from placekit.plans.workspace import Workspace
from placekit.sources.store import Output, StagedOutput

MICROSECONDS_PER_HOUR = 3_600_000_000
_MICROSECONDS_PER_DAY = 24 * MICROSECONDS_PER_HOUR


def start(
    name: str,
    stream: DataFrame,
    workspace: Workspace,
    build_outputs: Callable[[DataFrame], Sequence[Output | StagedOutput]],
    every: str | None = None,
    withdraw: Sequence[str] = (),
    notes: dict | None = None,
) -> StreamingQuery:
    """Publish each micro-batch's outputs, and unpublish the stale datasets named in ``withdraw``.

    If ``every`` sets a trigger interval (such as '1 minute'), the query keeps running; otherwise
    it stops after processing the available data. The batch ID is committed atomically with the
    outputs, so a batch that Spark replays after a restart is detected and skipped.

    ``build_outputs`` may store small metadata values in ``notes``, which go in the same commit.
    """
    last_batch_key = f"{name}/last_batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > workspace.notes.get(last_batch_key, -1):
            outputs = build_outputs(batch)
            workspace.publish(
                *outputs,
                notes={**(notes or {}), last_batch_key: batch_id},
                withdraw=withdraw,
            )
        else:
            # Spark commits a batch's state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.root}/checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def read_or_empty(workspace: Workspace, name: str, template: DataFrame) -> DataFrame:
    """Read a dataset, or return an empty DataFrame with ``template``'s schema if it is missing."""
    stored = workspace.read(name)
    return template.limit(0) if stored is None else stored


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay, so a row is new if it has been seen at only one timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return flagged.where("_new").drop("_new")


def update_running_totals(
    name: str,
    increments: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    **agg_overrides: Column,
) -> Output:
    """Add a batch's totals to the stored totals, upserting only the keys in the batch.

    Columns are summed unless ``agg_overrides`` specifies a different aggregate.
    """
    stored_totals = workspace.read(
        name, lambda stored: stored.join(increments, list(keys), "left_semi")
    )
    if stored_totals is not None:
        value_columns = (column for column in increments.columns if column not in keys)
        increments = (
            increments.unionByName(stored_totals)
            .groupBy(*keys)
            .agg(
                *(
                    agg_overrides.get(column, F.sum(column)).alias(column)
                    for column in value_columns
                )
            )
        )
    return Output(name, increments, "parquet", key=tuple(keys))


def to_utc_date(timestamp_column: str) -> Column:
    """Convert a timestamp column to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_column})"
    days = f"({micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")
