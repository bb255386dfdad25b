"""Queries that run a streaming job over a whole table and return its final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.places import LEVELS
from placekit.operators.hierarchy import describe_nodes, with_parent_code
from placekit.plans.workspace import NODES, Workspace
from placekit.sources.tables import Tables
from placekit.streaming import (
    alerts,
    exams,
    facilities,
    intake,
    pace,
    schools,
    sessions,
)

StreamingJob = Callable[[DataFrame, Workspace], StreamingQuery]


def _run_stream_to_completion(
    tables: Tables, source_table: str, job: StreamingJob, result_table: str
) -> DataFrame:
    workspace = Workspace.scratch(tables, job.__name__)
    job(tables.stream(source_table), workspace).awaitTermination()
    return workspace.read(result_table)


def stream_facility_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live facility register, which holds the latest received row per facility."""
    register_df = _run_stream_to_completion(
        Tables(spark, data_dir),
        "health_facilities",
        facilities.keep_register_current,
        facilities.LIVE_REGISTER,
    )
    return register_df.select(
        "facility_id",
        "row_id",
        "received_at",
        "first_received_at",
        "reports",
        "facility_name",
        *LEVELS,
        "location_code",
    )


def stream_hierarchy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy incrementally from the health survey stream, starting empty."""
    tables = Tables(spark, data_dir)
    root = Workspace.scratch(tables, "grow_hierarchy").root
    workspace = Workspace(spark, root, rules=tables.rules)
    facilities.grow_hierarchy(
        tables.stream("health_facilities"), workspace
    ).awaitTermination()
    # Each id includes its parent's slugs, so stripping that prefix leaves the node's own slug.
    slugs = "transform(ids, (id, at) -> substr(id, coalesce(length(get(ids, at - 1)), 1) + 2))"
    nodes_df = describe_nodes(
        workspace.read(NODES), expr(f"array_join({slugs}, '/') slug_path")
    )
    return with_parent_code(nodes_df).select(
        "slug_path", "level", "id", "name", "code", "parent_code"
    )


def stream_enrolment_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running enrolment totals per location code and year."""
    tables = Tables(spark, data_dir)
    return _run_stream_to_completion(
        tables, "enrolment", schools.code_enrolment, schools.ENROLMENT_TOTALS
    )


def stream_survey_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count school survey submissions and coordinate issues per day and district."""
    tables = Tables(spark, data_dir)
    return _run_stream_to_completion(
        tables, "school_surveys", schools.monitor_survey, schools.SURVEY_PROGRESS
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested files and records per month, data type and theme."""
    return _run_stream_to_completion(
        Tables(spark, data_dir), "raw_files", intake.watch_files, intake.INTAKE_TOTALS
    )


def stream_survey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey team's fieldwork sessions, along with late-arriving submissions."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "follow_sessions")
    sessions.follow_sessions(
        tables.stream("school_surveys"), workspace
    ).awaitTermination()
    return sessions.read_sessions(workspace)


def stream_survey_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teams, submissions and learners per district in seven-day windows sliding daily."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "follow_pace")
    pace.follow_pace(tables.stream("school_surveys"), workspace).awaitTermination()
    return pace.read_pace(workspace)


def stream_overdue_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each gap of over a year in a known district's health surveys."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "watch_deliveries")
    alerts.watch_deliveries(
        tables.stream("health_facilities"), workspace
    ).awaitTermination()
    return alerts.read_alerts(workspace)


def stream_exam_enrolment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join exam results to final-grade enrolment by arrival, keeping unmatched rows."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "match_exams")
    streams = map(tables.stream, ("exam_results", "enrolment"))
    exams.match_exams(*streams, workspace).awaitTermination()
    return exams.read_matches(workspace)
