"""Streaming time-bounded full outer join of exam results and final-grade enrolment.

A row stays pending in state until the latest event time of either stream passes its match window.
It is then archived, and reported as unmatched if it has no match. Spark's built-in stream-stream
join would drop rows that arrive after that point. Here, a late row is joined to the archived rows
in its match window, and a match retracts their unmatched records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from placekit.operators.enrolment import SCHOOL_YEAR_KEY, with_school_year_keys
from placekit.operators.frames import (
    checkpoint,
    materialize_with_metrics,
    stage,
    union_all,
)
from placekit.operators.range_joins import Axis, range_join
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output, StagedOutput
from placekit.streaming.corrections import build_upsert_output, read_active_rows
from placekit.streaming.runner import MICROSECONDS_PER_HOUR, start, read_or_empty

MATCHES = "live/exam_matches"
UNMATCHED = "live/unmatched_exam_rows"
PENDING = "live/waiting_exam_rows"
ARCHIVE = "live/archived_exam_rows"

# Rows with the same school and year match if they were received at most this many days apart.
MATCH_WINDOW_DAYS = 180

_MATCH_WINDOW_MICROSECONDS = MATCH_WINDOW_DAYS * 24 * MICROSECONDS_PER_HOUR
_CURRENT_EVENT_TIME = "exam_matches/present"
_ROW_KEY = ["is_exam", "row_id"]


def match_exams(
    exams: DataFrame,
    enrolment: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Write matches immediately, and unmatched rows once their match window expires."""
    common_columns = (
        "row_id",
        "received_at",
        "district",
        "subcounty",
        "school_name",
        "year",
    )
    combined = exams.selectExpr(
        *common_columns, "true AS is_exam", "total AS figure"
    ).union(
        enrolment.where("p7 IS NOT NULL").selectExpr(*common_columns, "false", "p7")
    )
    notes = {_CURRENT_EVENT_TIME: workspace.notes.get(_CURRENT_EVENT_TIME, 0)}

    def build_outputs(batch: DataFrame) -> list[Output | StagedOutput]:
        keyed = with_school_year_keys(
            batch, workspace.rules, col("is_exam"), col("figure")
        ).selectExpr(
            *_ROW_KEY,
            *SCHOOL_YEAR_KEY,
            "figure",
            "unix_micros(received_at) AS at",
            "false AS is_matched",
        )
        new_rows, time_range = materialize_with_metrics(
            keyed, stage, first=F.min("at"), last=F.max("at")
        )
        notes[_CURRENT_EVENT_TIME] = max(notes[_CURRENT_EVENT_TIME], time_range["last"])
        stored_pending, archive = (
            read_or_empty(workspace, name, new_rows) for name in (PENDING, ARCHIVE)
        )
        archived_in_range = archive.where(
            col("at").between(
                time_range["first"] - _MATCH_WINDOW_MICROSECONDS,
                time_range["last"] + _MATCH_WINDOW_MICROSECONDS,
            )
        )
        new_matches = _find_new_matches(
            new_rows, stored_pending.union(archived_in_range)
        )
        staged_matches = workspace.write(
            Output(MATCHES, new_matches, "parquet", append=True)
        )

        unpivot_expr = (
            "stack(2, true, exam_row_id, false, enrolment_row_id) AS (is_exam, row_id)"
        )
        matched_keys = (
            workspace.reread(staged_matches)
            .selectExpr(unpivot_expr, "true AS has_met")
            .distinct()
        )
        pending = new_rows.union(stored_pending).join(matched_keys, _ROW_KEY, "left")
        is_matched = expr("is_matched OR has_met IS NOT NULL")
        pending = checkpoint(
            pending.withColumn("is_matched", is_matched).drop("has_met")
        )
        has_expired = (
            col("at") < notes[_CURRENT_EVENT_TIME] - _MATCH_WINDOW_MICROSECONDS
        )
        expired = pending.where(has_expired)
        retractions = archived_in_range.where("NOT is_matched").join(
            matched_keys, _ROW_KEY, "left_semi"
        )
        return [
            staged_matches,
            Output(PENDING, pending.where(~has_expired), "parquet"),
            Output(ARCHIVE, expired.sortWithinPartitions("at"), "parquet", append=True),
            build_upsert_output(
                UNMATCHED, _ROW_KEY, expired.where("NOT is_matched"), retractions
            ),
        ]

    return start("exam_matches", combined, workspace, build_outputs, every, notes=notes)


def read_matches(workspace: Workspace) -> DataFrame:
    """Return all matches so far, plus all unmatched rows, whether expired or still pending."""
    pending = workspace.read(PENDING).where("NOT is_matched")
    unmatched = read_active_rows(workspace, UNMATCHED).unionByName(pending)
    matched = workspace.read(MATCHES)
    return matched.unionByName(
        unmatched.selectExpr(
            *_build_side_exprs("row_id", "NULL", "exam_row_id", "enrolment_row_id"),
            "if(is_exam, 'exam_only', 'enrolment_only') AS status",
            *SCHOOL_YEAR_KEY,
            *_build_side_exprs("figure", "NULL", "exam_total", "p7"),
        )
    )


def _find_new_matches(new_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return pairs with at least one new row. If both are new, only the exam row emits the pair."""
    flagged_dfs = [
        new_rows.withColumn("is_new", lit(True)),
        existing_rows.withColumn("is_new", lit(False)),
    ]
    candidates = union_all(flagged_dfs).selectExpr(
        *SCHOOL_YEAR_KEY,
        "NOT is_exam AS is_exam",
        "(row_id, figure, at, is_new) AS partner",
    )
    time_axis = Axis(
        "partner.at",
        f"at - {_MATCH_WINDOW_MICROSECONDS}",
        f"at + {_MATCH_WINDOW_MICROSECONDS}",
    )
    pairs = range_join(candidates, new_rows, [time_axis], [*SCHOOL_YEAR_KEY, "is_exam"])
    return pairs.where("is_exam OR NOT partner.is_new").selectExpr(
        *_build_side_exprs(
            "row_id", "partner.row_id", "exam_row_id", "enrolment_row_id"
        ),
        "'matched' AS status",
        *SCHOOL_YEAR_KEY,
        *_build_side_exprs("figure", "partner.figure", "exam_total", "p7"),
    )


def _build_side_exprs(
    row_expr: str, partner_expr: str, exam_alias: str, enrolment_alias: str
) -> tuple[str, str]:
    return (
        f"if(is_exam, {row_expr}, {partner_expr}) {exam_alias}",
        f"if(is_exam, {partner_expr}, {row_expr}) {enrolment_alias}",
    )
