"""Streaming sessionisation of survey submissions by team.

Sessions that end before the watermark (see :mod:`placekit.streaming.lateness`) are finalised and
evicted from state, so a batch of on-time submissions processes only open sessions. A late
submission reopens the finished sessions that it may affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lit,
    make_interval,
    session_window,
    size,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.text import present, trim
from placekit.operators.frames import checkpoint, union_all
from placekit.operators.places import clean_places
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output
from placekit.streaming.corrections import build_upsert_output, read_active_rows
from placekit.streaming.lateness import (
    SubmissionDatasets,
    BatchChanges,
    start_submission_stream,
    micros_to_timestamp,
)
from placekit.streaming.runner import MICROSECONDS_PER_HOUR

SUBMISSIONS = "live/survey_submissions"
LATE_SUBMISSIONS = "live/late_submissions"
OPEN_SESSIONS = "live/open_sessions"
FINISHED_SESSIONS = "live/finished_sessions"

# A team's submissions belong to the same session if they are at most this many hours apart.
SESSION_GAP_HOURS = 8

_SESSION_KEY = ("team", "ended_at")


def follow_sessions(
    submissions: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain each team's sessions and record late submissions.

    Each submission is counted once, regardless of duplicates or arrival order.
    """
    cleaned = clean_places(
        submissions.select(
            "submission_id",
            "submitted_at",
            trim(present("submitted_by")).alias("team"),
            "district",
        ),
        workspace.rules,
    )
    name = "survey_sessions"
    datasets = SubmissionDatasets(SUBMISSIONS, LATE_SUBMISSIONS)
    return start_submission_stream(
        name, cleaned, workspace, datasets, _update_sessions, every
    )


def read_sessions(workspace: Workspace) -> DataFrame:
    """Return all sessions so far, both finished and open."""
    sessions = read_active_rows(workspace, FINISHED_SESSIONS).unionByName(
        workspace.read(OPEN_SESSIONS)
    )
    return sessions.withColumn("districts", size("districts").cast("bigint"))


def _update_sessions(news: BatchChanges, workspace: Workspace) -> list[Output]:
    gap_micros = SESSION_GAP_HOURS * MICROSECONDS_PER_HOUR
    # Pre-aggregate to reduce skew from busy teams. Rows in one tumbling window share a session.
    partial_sessions = (
        news.rows.where("team IS NOT NULL")
        .groupBy("team", window("submitted_at", f"{SESSION_GAP_HOURS} hours"))
        .agg(
            F.min("submitted_at").alias("started_at"),
            F.max("submitted_at").alias("ended_at"),
            count_if("is_new").alias("submissions"),
            collect_set("district").alias("districts"),
            count_if("is_late").alias("late_submissions"),
        )
        .drop("window")
    )

    def filter_affected_sessions(finished: DataFrame) -> DataFrame:
        recent = finished.where(
            col("ended_at") >= micros_to_timestamp(news.since - gap_micros)
        )
        return recent.join(news.rows.select("team").distinct(), "team", "left_semi")

    reopened = read_active_rows(workspace, FINISHED_SESSIONS, filter_affected_sessions)
    session_dfs = [partial_sessions, workspace.read(OPEN_SESSIONS), reopened]
    sessions = checkpoint(
        _merge_into_sessions(union_all([df for df in session_dfs if df is not None]))
    )
    is_finished = col("ended_at") < micros_to_timestamp(news.watermark - gap_micros)
    return [
        Output(OPEN_SESSIONS, sessions.where(~is_finished), "parquet"),
        build_upsert_output(
            FINISHED_SESSIONS, _SESSION_KEY, sessions.where(is_finished), reopened
        ),
    ]


def _merge_into_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each team's partial sessions that overlap or are at most the session gap apart."""
    duration_seconds = expr(
        "(unix_micros(ended_at) - unix_micros(started_at)) / 1000000.000000"
    )
    dynamic_gap = make_interval(hours=lit(SESSION_GAP_HOURS), secs=duration_seconds)
    return (
        partial_sessions.groupBy("team", session_window("started_at", dynamic_gap))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("submissions").alias("submissions"),
            array_distinct(flatten(collect_list("districts"))).alias("districts"),
            F.sum("late_submissions").alias("late_submissions"),
        )
        .drop("session_window")
    )
