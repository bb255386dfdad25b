"""Jobs that process raw yearly statistics files and combine cleaned exam files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, transform, when

from placekit.functions.checks import collect_findings
from placekit.functions.files import trend_jobs
from placekit.functions.headers import rename_header
from placekit.functions.text import file_name
from placekit.operators.frames import checkpoint, run_concurrently, union_all
from placekit.operators.schools import EXAM, SCHOOL_JOBS, SchoolJob
from placekit.operators.tabulate import Tabulation
from placekit.plans import yearly
from placekit.plans.batch import BatchResult, batch_totals, lacking_columns, run_batch
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.raw_csv import get_file_metadata, stage_chunks
from placekit.sources.schemas import GRADES, SCHOOL_COLUMNS
from placekit.sources.store import Output, StagedOutput

JOB_NAMES = (*(job.name for job in SCHOOL_JOBS), yearly.INSTITUTIONS)
COMBINED_EXAM_FILES = "combined/exam_files"

# Header variants accepted by all trend jobs, followed by those specific to the exam job.
HEADER_VARIANTS = {"subtotal": "total", **{grade.upper(): grade for grade in GRADES}}
EXAM_HEADER_VARIANTS = {
    name.capitalize(): name
    for name in ("subcounty", "parish", "school_name", "ownership")
}
_REQUIRED_COLUMNS = [name for name in SCHOOL_COLUMNS if name != "parish"]


def assign_jobs_by_filename(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per ``job`` that matches its file name."""
    return chunks.withColumn("job", explode(collect_findings(trend_jobs("path"))))


def process_trend_files(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the ``job`` assigned to each file's chunks, all in one pass, and return the outcomes."""
    column_names = transform(
        "header",
        lambda header: when(
            col("job") == EXAM.name,
            rename_header(header, HEADER_VARIANTS | EXAM_HEADER_VARIANTS),
        ).otherwise(rename_header(header, HEADER_VARIANTS)),
    )
    validation_error = when(
        col("job") != yearly.INSTITUTIONS, lacking_columns(_REQUIRED_COLUMNS)
    )
    return run_batch(
        "trend_files",
        chunks.withColumn("names", column_names),
        workspace,
        lambda valid_chunks: _process_files(valid_chunks, workspace),
        validation_error,
    )


def aggregate_job_totals(outcomes: DataFrame) -> DataFrame:
    """Return batch totals for every job, including jobs with no input files."""
    jobs_df = outcomes.sparkSession.range(1).select(
        explode(lit(list(JOB_NAMES))).alias("job")
    )
    return batch_totals(union_all([outcomes, jobs_df]))


def _process_files(chunks: DataFrame, workspace: Workspace) -> BatchResult:
    rules, coder = workspace.rules, workspace.coder()
    input_columns = (*SCHOOL_COLUMNS, "year", "level", *GRADES)
    table = Tabulation(
        chunks, group="job", wanted=input_columns, order=["file_id", "job"]
    )
    records = checkpoint(
        table.records("job").withColumns(
            {name: table.cell(name) for name in input_columns}
        )
    )
    is_institution_job = col("job") == yearly.INSTITUTIONS

    def upsert_register() -> list[StagedOutput]:
        return yearly.upsert_schools(
            records.where(~is_institution_job), SCHOOL_JOBS, coder, workspace
        )[1]

    def clean_school_rows(job: SchoolJob) -> list[StagedOutput]:
        coded_df = yearly.assign_school_codes(
            records.where(col("job") == job.name), rules, coder
        )
        code_columns = ("location_code", "facility_id")
        cleaned_df = table.widen(
            coded_df, job.name, computed=SCHOOL_COLUMNS, after=code_columns
        )
        return yearly.write_cleaned(job, cleaned_df, workspace)

    def clean_institution_counts() -> list[StagedOutput]:
        job = yearly.INSTITUTIONS
        if not table.is_used_by(job):
            return []
        coded_df = yearly.assign_institution_count_codes(
            records.where(is_institution_job), rules, coder
        )
        cleaned_df = table.widen(
            coded_df,
            job,
            computed=("district", "subcounty"),
            after=("location_code", "thematic_area"),
        )
        reports = yearly.build_institution_reports(coded_df, workspace.validator())
        return [
            workspace.write(workspace.cleaned_output(job, cleaned_df)),
            workspace.write(yearly.build_institution_output(reports, workspace)),
        ]

    cleaning_tasks = (
        partial(clean_school_rows, job)
        for job in SCHOOL_JOBS
        if table.is_used_by(job.name)
    )
    task_outputs = run_concurrently(
        workspace.spark, upsert_register, clean_institution_counts, *cleaning_tasks
    )
    return BatchResult([output for outputs in task_outputs for output in outputs])


def combine_exam_files(
    chunks: DataFrame, workspace: Workspace, columns: Sequence[str] = ()
) -> DataFrame:
    """Publish cleaned exam files as one dataset with all their columns, plus a per-file report.

    Returns the records with their file's name and record count and the given ``columns``,
    which are null when missing from a file. Unreadable files are skipped.
    """
    staged_chunks = stage_chunks(chunks.withColumn("names", col("header")))
    table = Tabulation(staged_chunks, wanted=columns, order=())
    records = table.records("file_id", "records").withColumn(
        "source_file", file_name("source_file")
    )
    lineage_columns = ("file_id", "record_no", "source_file")
    combined_df = table.widen(records, before=lineage_columns)
    counts_df = get_file_metadata(staged_chunks).selectExpr(
        "path", "records", "error AS skipped_because"
    )
    workspace.publish(
        Output(COMBINED_EXAM_FILES, combined_df),
        build_findings_output("combined_exam_files", counts_df),
    )
    column_exprs = (table.cell(name).alias(name) for name in columns)
    return records.select(
        *lineage_columns, col("records").alias("file_records"), *column_exprs
    )
