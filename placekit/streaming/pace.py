"""Survey pace per district, over seven-day sliding windows that end at each midnight UTC.

Submissions are pre-aggregated into *panes* by district, team and day, so only panes are replicated
across the seven overlapping windows. A window is finalised and stored once the watermark passes
its end. Panes that no open window needs are then evicted from state to an archive. A late
submission reads back only the surrounding days to correct the finished windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.text import blank_if_null, present, trim
from placekit.operators.frames import checkpoint, union_all
from placekit.operators.places import clean_places
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output
from placekit.streaming.lateness import (
    SubmissionDatasets,
    BatchChanges,
    start_submission_stream,
    micros_to_timestamp,
)
from placekit.streaming.runner import MICROSECONDS_PER_HOUR, read_or_empty

SUBMISSION_DATASETS = SubmissionDatasets(
    "live/paced_submissions", "live/late_paced_submissions"
)
OPEN_PANES = "live/open_panes"
ARCHIVED_PANES = "live/archived_panes"
OPEN_WINDOWS = "live/open_windows"
FINISHED_WINDOWS = "live/finished_windows"

WINDOW_DAYS = 7

_MICROSECONDS_PER_DAY = 24 * MICROSECONDS_PER_HOUR
_PANE_KEY = ("district", "team", "day")
_METRIC_COLUMNS = ("submissions", "late_submissions", "learners")


def follow_pace(
    submissions: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain team, submission and learner counts per district for every non-empty window.

    Rows without a district are grouped under ''. Missing teams are not counted, and null learner
    counts are treated as zero.
    """
    cleaned = clean_places(
        submissions.select(
            "submission_id",
            "submitted_at",
            trim(present("submitted_by")).alias("team"),
            "district",
            "total_learners",
        ),
        workspace.rules,
    ).withColumn("district", blank_if_null("district"))
    return start_submission_stream(
        "survey_pace", cleaned, workspace, SUBMISSION_DATASETS, _update_windows, every
    )


def read_pace(workspace: Workspace) -> DataFrame:
    """Return all windows so far, with an ``is_finished`` flag."""
    datasets = ((FINISHED_WINDOWS, True), (OPEN_WINDOWS, False))
    return union_all(
        [
            workspace.require(name).withColumn("is_finished", lit(is_finished))
            for name, is_finished in datasets
        ]
    )


def _update_windows(news: BatchChanges, workspace: Workspace) -> list[Output]:
    day = window("submitted_at", "1 day")["start"].alias("day")
    batch_panes = news.rows.groupBy("district", "team", day).agg(
        count_if("is_new").alias("submissions"),
        count_if("is_late").alias("late_submissions"),
        expr("sum(if(is_new, coalesce(total_learners, 0), 0)) AS learners"),
    )
    open_panes, archive = (
        read_or_empty(workspace, name, batch_panes)
        for name in (OPEN_PANES, ARCHIVED_PANES)
    )
    has_changes = bool_or("has_news").alias("has_news")
    panes = union_all([batch_panes.withColumn("has_news", lit(True)), open_panes])
    panes = checkpoint(panes.groupBy(*_PANE_KEY).agg(*_sum_metrics(), has_changes))

    # On-time submissions need no archived days, so for them this filter skips the entire archive.
    archived_in_range = archive.where(
        col("day") >= _get_earliest_window_start(news.since)
    )
    windows = checkpoint(
        union_all([panes, archived_in_range])
        .groupBy("district", window("day", f"{WINDOW_DAYS} days", "1 day"))
        .agg(count_distinct("team").alias("teams"), *_sum_metrics(), has_changes)
        .where(
            col("has_news")
            | (col("window.start") >= _get_earliest_window_start(news.watermark_before))
        )
        .selectExpr(
            "district",
            "window.start window_start",
            "window.end window_end",
            "teams",
            *_METRIC_COLUMNS,
        )
    )
    earliest_open_start = _get_earliest_window_start(news.watermark)
    is_pane_open = col("day") >= earliest_open_start
    is_window_open = col("window_start") >= earliest_open_start
    panes = panes.drop("has_news")
    return [
        Output(OPEN_PANES, panes.where(is_pane_open), "parquet"),
        Output(ARCHIVED_PANES, panes.where(~is_pane_open), "parquet", append=True),
        Output(OPEN_WINDOWS, windows.where(is_window_open), "parquet"),
        Output(
            FINISHED_WINDOWS,
            windows.where(~is_window_open),
            "parquet",
            ("district", "window_start"),
        ),
    ]


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_COLUMNS]


def _get_earliest_window_start(microseconds: int) -> Column:
    """Return the start of the earliest window that contains the given time."""
    return micros_to_timestamp(
        (microseconds // _MICROSECONDS_PER_DAY - WINDOW_DAYS + 1)
        * _MICROSECONDS_PER_DAY
    )
