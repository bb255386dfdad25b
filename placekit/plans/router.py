"""Entry point for processing an entire data folder.

Each file is routed to exactly one job based on its folder and file name, falling back to
its headers. Jobs that extend the hierarchy run first so that later jobs can assign codes
for the new places. Each job publishes independently and skips already processed files,
so an interrupted run resumes at the job where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, get, isnotnull, when

from placekit.functions import files
from placekit.functions.places import LEVELS
from placekit.functions.text import present
from placekit.operators.catalogue import classify
from placekit.operators.frames import (
    run_concurrently,
    materialize_with_metrics,
    stage,
    union_all,
)
from placekit.operators.hierarchy import leaves
from placekit.operators.ordering import with_row_number
from placekit.operators.schools import ANY_ENROLMENT
from placekit.plans import areas, facilities, maintenance, school_surveys, trend_files
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.conventions import Conventions
from placekit.sources.raw_csv import get_file_metadata
from placekit.sources.store import StagedOutput

BatchJob = Callable[[DataFrame, Workspace], DataFrame]

IGNORED_JOB = "none"
_COMBINE_EXAMS = "combine_exams"
_PROCESSED_FOLDER = "processed/"
_JOBS = (
    "facility",
    "school_survey",
    *trend_files.JOB_NAMES,
    areas.AGGREGATED_FILES,
    _COMBINE_EXAMS,
)


def route(chunks: DataFrame, conventions: Conventions) -> DataFrame:
    """Add each file's ``data_type`` and ``thematic_area`` and assign it a single ``job``."""
    jobs_by_path = (
        when(condition, job) for job, condition in files.batch_jobs("path").items()
    )
    job_by_content = (
        when(
            files.matches_path("path", _PROCESSED_FOLDER) | isnotnull("error"),
            IGNORED_JOB,
        )
        .when(isnotnull(files.school_level_by_header("header")), ANY_ENROLMENT.name)
        .when(col("data_type") == "facility", "facility")
        .otherwise(areas.AGGREGATED_FILES)
    )
    return classify(chunks, conventions).withColumn(
        "job", coalesce(*jobs_by_path, job_by_content)
    )


def filter_chunks_by_jobs(routed_df: DataFrame, *jobs: str) -> DataFrame:
    """Return the chunks that :func:`route` assigned to any of the given jobs."""
    return routed_df.where(col("job").isin(*jobs)).drop("data_type", "thematic_area")


def process_data_folder(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Process all files and return each file's job, ``status``, ``records`` and ``error``.

    The status is 'completed', 'failed', or 'ignored' for a readable file without a job.
    """
    count_exprs = {job: count_if(col("job") == job) for job in _JOBS}
    routed_df, counts = materialize_with_metrics(
        route(chunks, workspace.rules.conventions), stage, **count_exprs
    )

    def run_job(batch_job: BatchJob, *jobs: str) -> DataFrame | None:
        has_input = any(counts[job] for job in jobs)
        return (
            batch_job(filter_chunks_by_jobs(routed_df, *jobs), workspace)
            if has_input
            else None
        )

    # Jobs that run concurrently write to different datasets.
    facility_outcomes, _ = run_concurrently(
        workspace.spark,
        lambda: run_job(facilities.load_facility_files, "facility"),
        lambda: run_job(trend_files.combine_exam_files, _COMBINE_EXAMS),
    )
    survey_outcomes = run_job(school_surveys.merge_questionnaire_files, "school_survey")
    trend_outcomes, area_outcomes, master_outputs = run_concurrently(
        workspace.spark,
        lambda: run_job(trend_files.process_trend_files, *trend_files.JOB_NAMES),
        lambda: run_job(areas.clean_aggregated_files, areas.AGGREGATED_FILES),
        lambda: _write_master(workspace),
    )

    unlogged_files = get_file_metadata(
        filter_chunks_by_jobs(routed_df, _COMBINE_EXAMS, IGNORED_JOB)
    )
    results = (
        facility_outcomes,
        survey_outcomes,
        trend_outcomes,
        area_outcomes,
        unlogged_files,
    )
    outcomes = [df for df in results if df is not None]
    summary = build_findings_output(
        "data_folder", _build_file_summary(get_file_metadata(routed_df), outcomes)
    )
    workspace.publish(*master_outputs, summary)
    return workspace.read(summary.name)


def _write_master(workspace: Workspace) -> list[StagedOutput]:
    """Merge the hierarchy's leaf nodes into the location master in document order and stage it."""
    nodes = workspace.nodes()
    if nodes is None:
        return []
    places = leaves(nodes).select(
        "position",
        *(
            present(get("names", depth)).alias(level)
            for depth, level in enumerate(LEVELS)
        ),
    )
    numbered_df = with_row_number(places, [], ["position"], "row_id")
    return maintenance.write_merged_master(numbered_df, workspace)[1]


def _build_file_summary(
    routed_files: DataFrame, outcomes: list[DataFrame]
) -> DataFrame:
    metadata_df = routed_files.selectExpr(
        "file_id",
        "path",
        "if(error IS NULL, data_type, NULL) AS data_type",
        "if(error IS NULL, thematic_area, NULL) AS thematic_area",
        "job",
    )
    results_df = union_all(
        [df.select("file_id", "records", "error") for df in outcomes]
    )
    return metadata_df.join(results_df, "file_id").selectExpr(
        "* EXCEPT (records, error)",
        f"nvl2(error, 'failed', if(job = '{IGNORED_JOB}', 'ignored', 'completed')) AS status",
        "nvl2(error, 0, records) AS records",
        "error",
    )
