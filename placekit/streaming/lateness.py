"""Deduplication and late-arrival detection for streams of survey submissions.

The watermark trails the latest submission time by the lateness threshold. Spark's built-in
watermark would drop anything older. This one is stored with the results instead, so a job can
evict old state and still correct the results that a late submission affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from placekit.operators.frames import materialize_with_metrics
from placekit.operators.ordering import max_before, with_window_measures
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output
from placekit.streaming.runner import MICROSECONDS_PER_HOUR, start, read_or_empty

# A submission is late if one with a lower ID has an event time more than this many hours later.
LATE_HOURS = 168


class SubmissionDatasets(NamedTuple):
    """Names of the datasets in which a job records all submissions and late submissions."""

    seen: str
    late: str


class BatchChanges(NamedTuple):
    """The changes produced by a micro-batch. Times are in microseconds since the Unix epoch.

    Each row in ``rows`` is new (``is_new``), newly detected as late (``is_late``), or both.
    ``since`` is their minimum event time.
    """

    rows: DataFrame
    since: int
    watermark_before: int
    watermark: int


def start_submission_stream(
    name: str,
    submissions: DataFrame,
    workspace: Workspace,
    datasets: SubmissionDatasets,
    apply_changes: Callable[[BatchChanges, Workspace], Sequence[Output]],
    every: str | None = None,
) -> StreamingQuery:
    """Publish each batch's ``apply_changes`` outputs together with its appends to ``datasets``.

    A submission is flagged as new only once, regardless of duplicates or arrival order.
    """
    latest_key = f"{name}/newest"
    notes = {latest_key: workspace.notes.get(latest_key)}

    def build_outputs(batch: DataFrame) -> list[Output]:
        previous_latest = notes[latest_key]
        latest_expr = F.max(array(unix_micros("submitted_at"), "submission_id"))
        batch, batch_metrics = materialize_with_metrics(
            batch.distinct(), first_id=F.min("submission_id"), newest=latest_expr
        )
        stored_dfs = (read_or_empty(workspace, dataset, batch) for dataset in datasets)
        changed_rows, change_metrics = materialize_with_metrics(
            _judge(batch, batch_metrics["first_id"], previous_latest, *stored_dfs),
            at=F.min(unix_micros("submitted_at")),
        )
        notes[latest_key] = max(
            filter(None, [previous_latest, batch_metrics["newest"]]), default=None
        )
        append_outputs = (
            Output(
                dataset,
                changed_rows.where(flag_column).select(batch.columns),
                "parquet",
                append=True,
            )
            for dataset, flag_column in zip(datasets, ("is_new", "is_late"))
        )
        changes = BatchChanges(
            changed_rows,
            change_metrics["at"],
            _compute_watermark(previous_latest),
            _compute_watermark(notes[latest_key]),
        )
        return [*append_outputs, *apply_changes(changes, workspace)]

    return start(name, submissions, workspace, build_outputs, every, notes=notes)


def micros_to_timestamp(microseconds: int) -> Column:
    """Convert epoch microseconds, as used in :class:`BatchChanges`, to a timestamp column."""
    return timestamp_micros(lit(microseconds))


def _compute_watermark(latest: list[int] | None) -> int:
    return (latest or [0])[0] - LATE_HOURS * MICROSECONDS_PER_HOUR


def _judge(
    batch: DataFrame,
    min_id: int,
    previous_latest: list[int] | None,
    stored: DataFrame,
    known_late: DataFrame,
) -> DataFrame:
    """Return the new or newly late rows, given the ``stored`` and ``known_late`` submissions.

    A batch can only make submissions with higher IDs late, so no stored rows are read if IDs arrive
    in order. ``previous_latest`` holds the time and ID of the latest submission before this batch.
    """
    is_affected = col("submission_id") >= min_id
    event_time = unix_micros("submitted_at")
    previous_max_time, previous_latest_id = previous_latest or (None, None)
    if previous_latest and previous_latest_id >= min_id:
        previous_max_time = stored.where(~is_affected).agg(F.max(event_time)).first()[0]
    affected_rows = stored.where(is_affected)
    new_rows = batch.join(
        affected_rows.select("submission_id"), "submission_id", "left_anti"
    )
    combined = new_rows.withColumn("is_new", lit(True)).union(
        affected_rows.withColumn("is_new", lit(False))
    )
    combined = with_window_measures(
        combined, [], ["submission_id"], before=max_before(event_time)
    )
    delay = greatest("before", lit(previous_max_time), event_time) - event_time
    known_late = known_late.where(is_affected).selectExpr(
        "submission_id", "true AS was_late"
    )
    is_late = (delay > LATE_HOURS * MICROSECONDS_PER_HOUR) & isnull("was_late")
    flagged = combined.join(known_late, "submission_id", "left").withColumn(
        "is_late", is_late
    )
    return flagged.where("is_new OR is_late")
