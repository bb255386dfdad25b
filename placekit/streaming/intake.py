"""Streaming file ingestion: parse and classify files as they land in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.files import RAW_FOLDER, matches_path
from placekit.operators.catalogue import classify
from placekit.operators.frames import checkpoint
from placekit.plans.workspace import Workspace
from placekit.sources.raw_csv import parse_files
from placekit.sources.store import Output
from placekit.streaming.runner import update_running_totals, start, to_utc_date

INTAKE_LOG = "live/intake_log"
INTAKE_TOTALS = "live/intake_totals"


def watch_files(
    files: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Log each raw CSV file once, with its classification or error, and update monthly totals."""
    conventions = workspace.rules.conventions
    keys = ["intake_month", "data_type", "thematic_area"]

    def build_outputs(batch: DataFrame) -> list[Output]:
        log_entries = checkpoint(
            classify(parse_files(batch), conventions).selectExpr(
                "file_id",
                "path",
                "modified_at",
                *(
                    f"if(error IS NULL, {name}, 'unreadable') AS {name}"
                    for name in keys[1:]
                ),
                "records",
                "error",
            )
        )
        increments = (
            log_entries.withColumn(
                "intake_month", trunc(to_utc_date("modified_at"), "month")
            )
            .groupBy(*keys)
            .agg(count("*").alias("files"), F.sum("records").alias("records"))
        )
        return [
            Output(INTAKE_LOG, log_entries, "json", append=True),
            update_running_totals(INTAKE_TOTALS, increments, keys, workspace),
        ]

    return start(
        "file_intake",
        files.where(matches_path("path", RAW_FOLDER)),
        workspace,
        build_outputs,
        every,
    )
