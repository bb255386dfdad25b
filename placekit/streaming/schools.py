"""Streaming jobs for enrolment rows and school survey submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.checks import coordinate_status
from placekit.functions.places import LEVELS
from placekit.functions.text import blank_if_null
from placekit.operators.enrolment import subtotal_fails
from placekit.operators.frames import checkpoint
from placekit.operators.places import clean_places
from placekit.plans.workspace import Workspace
from placekit.plans.yearly import assign_school_codes
from placekit.sources.store import Output, StagedOutput
from placekit.streaming.runner import (
    deduplicate_stream,
    update_running_totals,
    start,
    to_utc_date,
)

LIVE_ENROLMENT = "live/enrolment"
ENROLMENT_TOTALS = "live/enrolment_totals"
SURVEY_PROGRESS = "live/survey_progress"


def code_enrolment(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Store each enrolment row once, cleaned and coded, and update totals per place and year.

    A batch's rows and totals are published atomically, so they are always consistent.
    """
    rules, coder = workspace.rules, workspace.coder()
    keys = ["location_code", "year"]

    def build_outputs(batch: DataFrame) -> list[Output | StagedOutput]:
        coded = assign_school_codes(batch, rules, coder)
        staged_enrolment = workspace.write(
            Output(LIVE_ENROLMENT, coded, "parquet", append=True)
        )
        increments = (
            workspace.reread(staged_enrolment)
            .where("year IS NOT NULL")
            .groupBy(*keys)
            .agg(
                count("*").alias("records"),
                expr("sum(coalesce(subtotal, 0)) AS reported_learners"),
                count_if(subtotal_fails()).alias("failed_totals"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        totals = update_running_totals(
            ENROLMENT_TOTALS,
            increments,
            keys,
            workspace,
            last_received_at=F.max("last_received_at"),
        )
        return [staged_enrolment, totals]

    return start("enrolment", rows, workspace, build_outputs, every)


def monitor_survey(
    submissions: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of submissions and missing or invalid coordinates per district.

    There is no watermark, because duplicates must be dropped and late submissions counted on their
    event date no matter how late they arrive. The state holds one small row per submission.
    """
    keys = ["survey_day", "district"]
    cleaned = clean_places(submissions.drop(*LEVELS[1:]), workspace.rules).select(
        "submission_id",
        to_utc_date("submitted_at").alias("survey_day"),
        blank_if_null("district").alias("district"),
        coordinate_status("latitude", "longitude").alias("status"),
        "total_learners",
    )

    def build_outputs(batch: DataFrame) -> list[Output]:
        increments = batch.groupBy(*keys).agg(
            expr("count(*) AS submissions"),
            expr("count_if(status = 'missing') AS missing_coordinates"),
            expr(
                "count_if(status IN ('bad_format', 'outside')) AS invalid_coordinates"
            ),
            expr("sum(coalesce(total_learners, 0)) AS learners"),
        )
        return [
            update_running_totals(
                SURVEY_PROGRESS, checkpoint(increments), keys, workspace
            )
        ]

    return start(
        "survey_progress", deduplicate_stream(cleaned), workspace, build_outputs, every
    )
