"""End-to-end jobs on the input tables. Each writes to a new workspace in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from placekit.functions.files import RAW_FOLDER, TRENDS_FOLDER, batch_jobs, matches_path
from placekit.functions.places import LEVELS
from placekit.functions.text import whole_number
from placekit.operators import schools
from placekit.operators.frames import fill_null_strings, checkpoint, map_columns
from placekit.plans import (
    areas,
    audits,
    facilities,
    maintenance,
    router,
    school_surveys,
    trend_files,
    yearly,
)
from placekit.plans.workspace import Workspace
from placekit.sources.raw_csv import split_into_chunks, parse_files
from placekit.sources.schemas import (
    EXAM_COUNTS,
    PRIMARY_GRADES,
    SCHOOL_COLUMNS,
    SECONDARY_GRADES,
)
from placekit.sources.tables import Tables

_CODE_COLUMNS = ("location_code", "facility_id")


def _set_up_job(
    spark: SparkSession, data_dir: str, job_name: str, **options
) -> tuple[Tables, Workspace]:
    tables = Tables(spark, data_dir)
    return tables, Workspace.scratch(tables, job_name, **options)


def _read_chunks(tables: Tables, file_filter: Column) -> DataFrame:
    return split_into_chunks(parse_files(tables.spread("raw_files").where(file_filter)))


def clean_health_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all survey files into the health register in order and return the register."""
    tables, workspace = _set_up_job(spark, data_dir, "clean_health_facilities")
    register_df = facilities.load_health_facilities(
        tables.spread("health_facilities"), workspace
    )
    name_expr = "health_facility_name AS facility_name"
    return register_df.selectExpr(
        "row_id", "source_file", *LEVELS, name_expr, *_CODE_COLUMNS, "thematic_area"
    ).fillna("")


def batch_clean_facility_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the facility job on the raw facility folder and return each file's status."""
    tables, workspace = _set_up_job(spark, data_dir, "batch_clean_facility_files")
    chunks_df = _read_chunks(tables, batch_jobs("path")["facility"])
    return facilities.load_facility_files(chunks_df, workspace).selectExpr(
        "file_id",
        "path",
        "nvl2(error, 'error', 'completed') AS status",
        "data_type",
        "thematic_area",
        "register_name",
        "records",
        "valid_coordinates",
        "facilities",
    )


def merge_school_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge survey submissions into the school register field by field and return the register."""
    tables, workspace = _set_up_job(spark, data_dir, "merge_school_surveys")
    return _merge_surveys(tables, workspace)


def batch_school_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the school survey exports into the register in order and return each file's status."""
    tables, workspace = _set_up_job(spark, data_dir, "batch_school_survey_files")
    chunks_df = _read_chunks(tables, batch_jobs("path")["school_survey"])
    return school_surveys.merge_questionnaire_files(chunks_df, workspace).selectExpr(
        "file_id",
        "path",
        "nvl2(error, 'failed', 'success') AS status",
        "records",
        "schools",
        "known_schools",
    )


def process_primary_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the primary enrolment job and return its cleaned rows with location codes and IDs."""
    tables, workspace = _set_up_job(spark, data_dir, "process_primary_enrolment")
    result = yearly.process_school_rows(
        schools.PRIMARY_ENROLMENT, tables.spread("enrolment"), workspace
    )
    return result.cleaned.drop("received_at", *SECONDARY_GRADES).fillna("")


def process_secondary_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the secondary enrolment job and return its cleaned rows with location codes and IDs."""
    tables, workspace = _set_up_job(spark, data_dir, "process_secondary_enrolment")
    enrolment_df = tables.spread("enrolment")
    result = yearly.process_school_rows(
        schools.SECONDARY_ENROLMENT, enrolment_df, workspace
    )
    return result.cleaned.drop("received_at", "parish", *PRIMARY_GRADES).fillna("")


def process_enrolment_any_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert schools from all enrolment files into the school register and return the register."""
    tables, workspace = _set_up_job(spark, data_dir, "process_enrolment_any_level")
    result = yearly.process_school_rows(
        schools.ANY_ENROLMENT, tables.spread("enrolment"), workspace
    )
    return fill_null_strings(
        result.entries.selectExpr(
            "if(_is_added, 'enrolment', 'stored') AS origin",
            "row_id",
            "facility_id",
            *SCHOOL_COLUMNS,
            "institution_type",
            "location_code",
        )
    )


def enrolment_processing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a processing report per enrolment file and write it as JSON under the file's name."""
    tables, workspace = _set_up_job(
        spark, data_dir, "enrolment_processing_reports", folder_per_file=True
    )
    enrolment_df = tables.spread("enrolment").withColumn(
        "job", lit(schools.ANY_ENROLMENT.name)
    )
    reports_df = checkpoint(
        yearly.SchoolUpsert(enrolment_df, [schools.ANY_ENROLMENT], workspace).reports()
    )
    workspace.publish(yearly.build_processing_output(reports_df, workspace))
    return reports_df.drop("job", "recommendations")


def process_exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows the exam job writes and combines, with location codes and IDs."""
    tables, workspace = _set_up_job(spark, data_dir, "process_exam_results")
    result = yearly.process_school_rows(
        schools.EXAM, tables.spread("exam_results"), workspace
    )
    columns = (
        "row_id",
        "output_name",
        *SCHOOL_COLUMNS,
        "year",
        *EXAM_COUNTS,
        *_CODE_COLUMNS,
    )
    return yearly.with_output_name(result.cleaned).select(*columns).fillna("")


def combine_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all cleaned exam files into one schema, tagging each record with its source file."""
    tables, workspace = _set_up_job(spark, data_dir, "combine_exam_files")
    chunks_df = _read_chunks(tables, batch_jobs("path")["combine_exams"])
    columns = (*SCHOOL_COLUMNS, "year", "gender", *EXAM_COUNTS, *_CODE_COLUMNS)
    combined_df = trend_files.combine_exam_files(chunks_df, workspace, columns)
    return map_columns(combined_df, {whole_number: ("year", *EXAM_COUNTS)})


def process_institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the institution count job and return its cleaned rows with location codes."""
    tables, workspace = _set_up_job(spark, data_dir, "process_institution_counts")
    cleaned_df = yearly.process_institution_counts(
        tables.read("institution_counts"), workspace
    )
    return cleaned_df.drop("received_at").fillna("")


def institution_count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a processing report per count file and write it as JSON under the file's name."""
    tables, workspace = _set_up_job(
        spark, data_dir, "institution_count_reports", folder_per_file=True
    )
    counts_df = tables.read("institution_counts")
    reports_df = checkpoint(yearly.report_on_institution_counts(counts_df, workspace))
    workspace.publish(yearly.build_institution_output(reports_df, workspace))
    return reports_df.drop("recommendations")


def batch_trend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five yearly statistics jobs on the trends folder and return totals per job."""
    tables, workspace = _set_up_job(spark, data_dir, "batch_trend_files")
    chunks_df = trend_files.assign_jobs_by_filename(
        _read_chunks(tables, matches_path("path", TRENDS_FOLDER))
    )
    return trend_files.aggregate_job_totals(
        trend_files.process_trend_files(chunks_df, workspace)
    )


def clean_area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write and return population figures with location codes and validation results."""
    tables, workspace = _set_up_job(spark, data_dir, "clean_area_statistics")
    cleaned_df = areas.clean_area_statistics(
        tables.spread("area_statistics"), workspace
    )
    return cleaned_df.select(
        "row_id",
        *LEVELS[:3],
        "year",
        "population_total",
        "location_code",
        "thematic_area",
        "totals_ok",
        "percentages_ok",
    ).fillna("")


def batch_clean_aggregated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw aggregate files (census, market, etc.) and return status and quality per file."""
    tables, workspace = _set_up_job(spark, data_dir, "batch_clean_aggregated_files")
    routed_df = router.route(
        _read_chunks(tables, matches_path("path", RAW_FOLDER)), tables.rules.conventions
    )
    chunks_df = router.filter_chunks_by_jobs(routed_df, areas.AGGREGATED_FILES)
    return areas.clean_aggregated_files(chunks_df, workspace).select(
        "file_id",
        "path",
        "error",
        "thematic_area",
        "records",
        "failed_totals",
        "failed_percentages",
        "quality_score",
    )


def rekey_education_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the school register to subcounty-based IDs and return it."""
    _, workspace = _set_up_job(spark, data_dir, "rekey_education_facilities")
    return maintenance.rekey_school_register(
        workspace, f"{workspace.root}/backup"
    ).select(
        "facility_id",
        "row_id",
        "old_facility_id",
        "changed",
        "removed",
        "school_name",
        *LEVELS[:2],
    )


def recode_school_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the register and return each entry's old and new location code and change type."""
    _, workspace = _set_up_job(spark, data_dir, "recode_school_register")
    return maintenance.recode_school_register(
        workspace, f"{workspace.root}/backup"
    ).select("row_id", "facility_id", "old_location_code", "location_code", "change")


def route_and_clean_any_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole data folder and return each CSV file's assigned job and status."""
    tables, workspace = _set_up_job(spark, data_dir, "route_and_clean_any_file")
    return router.process_data_folder(
        _read_chunks(tables, matches_path("path")), workspace
    )


def compare_school_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school register entries that the enrolment job would add, remove or change."""
    tables, workspace = _set_up_job(spark, data_dir, "compare_school_registers")
    preview_df = yearly.preview_register(
        schools.ANY_ENROLMENT, tables.spread("enrolment"), workspace
    )
    return audits.compare_registers(workspace.school_register(), preview_df, workspace)


def update_health_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load older rows, upsert the latest 365 days of data and return the health register."""
    tables, workspace = _set_up_job(spark, data_dir, "update_health_register")
    health_df = tables.spread("health_facilities")
    cutoff_micros = health_df.selectExpr(
        "unix_micros(max(received_at) - INTERVAL 8760 HOURS)"
    ).first()[0]
    is_recent = col("received_at") > timestamp_micros(lit(cutoff_micros or 0))
    facilities.load_health_facilities(health_df.where(~is_recent), workspace)
    register_df = facilities.load_health_facilities(
        health_df.where(is_recent), workspace
    )
    return register_df.select(
        "row_id", "source_file", "facility_id", is_recent.alias("is_recent")
    )


def update_school_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrolment job, merge in the survey submissions and return the school register."""
    tables, workspace = _set_up_job(spark, data_dir, "update_school_register")
    yearly.process_school_rows(
        schools.ANY_ENROLMENT, tables.spread("enrolment"), workspace
    )
    return _merge_surveys(tables, workspace).drop("row_id")


def _merge_surveys(tables: Tables, workspace: Workspace) -> DataFrame:
    return school_surveys.merge_submissions(
        tables.read("school_surveys"), workspace
    ).selectExpr(
        "row_id",
        "submission_id",
        "action",
        "facility_id",
        "district",
        "county",
        *LEVELS[1:],
        "school_name",
        "ownership",
        "institution_type",
        "latitude",
        "longitude",
        "location_code",
        "int(total_learners) AS total_learners",
    )
