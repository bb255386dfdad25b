"""Queries on raw files in the data folder: parsing, discovery, classification and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekit.functions.files import RAW_FOLDER, TRENDS_FOLDER, batch_jobs, matches_path
from placekit.operators import catalogue
from placekit.plans import audits, columns
from placekit.plans.workspace import SCHOOL_REGISTER, Workspace, build_findings_output
from placekit.sources.conventions import ROLE_COLUMNS, Conventions
from placekit.sources.raw_csv import (
    get_file_metadata,
    split_into_chunks,
    parse_files,
    explode_records,
    stage_chunks,
)
from placekit.sources.store import Output
from placekit.sources.tables import Tables


def _parse_readable_files(tables: Tables) -> DataFrame:
    return parse_files(tables.spread("raw_files")).where("error IS NULL")


def _load_raw_chunks(tables: Tables) -> DataFrame:
    raw_files = tables.spread("raw_files").where(matches_path("path", RAW_FOLDER))
    return stage_chunks(split_into_chunks(parse_files(raw_files)))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data records of all readable CSV files and publish header and error reports."""
    tables = Tables(spark, data_dir)
    chunks = stage_chunks(split_into_chunks(parse_files(tables.spread("raw_files"))))
    files = get_file_metadata(chunks).select(
        "file_id", "path", "header", "records", "error"
    )
    Workspace.scratch(tables, "read_csv_files").publish(
        build_findings_output(
            "file_headers", files.where("error IS NULL").drop("error")
        ),
        build_findings_output(
            "unreadable_files", files.dropna(subset="error").drop("header", "records")
        ),
    )
    return explode_records(chunks, "file_id")


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each readable file from all of its values."""
    return catalogue.infer_column_types(
        stage_chunks(split_into_chunks(_parse_readable_files(Tables(spark, data_dir))))
    )


def discover_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each file to batch jobs using only its folder and file name."""
    return catalogue.jobs_per_file(Tables(spark, data_dir).read("raw_files"))


def detect_data_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as facility records or aggregated data and include both scores."""
    classified_df = catalogue.with_classification_scores(
        _parse_readable_files(Tables(spark, data_dir)), Conventions()
    )
    return classified_df.select(
        "file_id", "data_type", "facility_score", "aggregated_score"
    )


def detect_thematic_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's thematic area from keywords in its name, falling back to its headers."""
    classified_df = catalogue.with_classification_scores(
        _parse_readable_files(Tables(spark, data_dir)), Conventions()
    )
    return classified_df.select("file_id", "thematic_area", "score", "basis")


def detect_institution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each yearly statistics file covers primary or secondary schools."""
    files = _parse_readable_files(Tables(spark, data_dir))
    return catalogue.school_levels(files.where(matches_path("path", TRENDS_FOLDER)))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's standardized name and flag name collisions within a file."""
    tables = Tables(spark, data_dir)
    return catalogue.standard_columns(_parse_readable_files(tables), tables.rules)


def standardize_headers_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's standardized name by its file's data type and by its thematic area."""
    tables = Tables(spark, data_dir)
    return catalogue.columns_by_context(_parse_readable_files(tables), tables.rules)


def select_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each questionnaire export are dropped, renamed, kept or missing."""
    tables = Tables(spark, data_dir)
    survey_files = _parse_readable_files(tables).where(
        batch_jobs("path")["school_survey"]
    )
    return catalogue.questionnaire_columns(survey_files, tables.rules)


def resolve_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the place level, name and coordinate columns in each file."""
    tables = Tables(spark, data_dir)
    standardized_df = catalogue.with_standard_names(
        _parse_readable_files(tables), tables.rules
    )
    return catalogue.with_roles(standardized_df, tables.rules.conventions).select(
        "file_id", *ROLE_COLUMNS
    )


def preview_settings_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-file effect of adding an exams theme and more specific keywords."""
    tables = Tables(spark, data_dir)
    conventions = tables.rules.conventions
    overrides = {
        "thematic_detection": {**conventions.themes, "exams": ["analysis", "division"]},
        "facility_indicators": [*conventions.facility_keywords, "borehole"],
        "aggregated_indicators": [*conventions.aggregated_keywords, "census"],
        "fallback_rules": {
            "remove_prefixes": [*conventions.prefixes, "Name of the "],
            "remove_suffixes": [*conventions.suffixes, " (average)"],
            "abbreviations": {**conventions.abbreviations, "Population": "pop"},
        },
        "standard_location_columns": {
            "subcounty": [*conventions.roles["subcounty"], "sub_county", "town_council"]
        },
        "facility_name_columns": [*conventions.roles["name"], "health_facility"],
        "coordinate_columns": {"latitude": ["latitude"]},
    }
    parsed_df = parse_files(tables.spread("raw_files"))
    updated_rules = tables.rules.with_sections(overrides)
    return catalogue.diff_file_descriptions(
        parsed_df, tables.rules, updated_rules
    ).drop("path")


def register_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the school register as fully quoted CSV and read it back."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "register_csv_roundtrip")
    workspace.publish(Output(SCHOOL_REGISTER, tables.read("education_facilities")))
    return workspace.school_register()


def validate_files_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed items per raw file and data type rule, and publish the reports."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(
        tables, "validate_files_by_type", folder_per_file=True
    )
    return audits.validate_files(_load_raw_chunks(tables), workspace)


def match_columns_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict column names from cell values for every fifth raw file, training on the rest."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "match_columns_by_content")
    chunks = _load_raw_chunks(tables)
    columns.learn_columns(chunks.where("file_id % 5 != 0"), workspace)
    return columns.name_columns(chunks.where("file_id % 5 = 0"), workspace).drop(
        "header"
    )
