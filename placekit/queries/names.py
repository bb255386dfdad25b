"""Queries for name normalization and name-based ID generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placekit.functions.facilities import expand_school_name, facility_id
from placekit.functions.places import LEVELS, strip_qualifiers
from placekit.operators import registers, schools
from placekit.operators.facilities import clean_fields
from placekit.operators.places import to_base_places, clean_places
from placekit.plans.workspace import Workspace
from placekit.sources.schemas import FACILITY_DETAILS, REGISTER_COLUMNS, STAFF_COLUMNS
from placekit.sources.tables import Tables


def clean_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the spelling of the four place names in each health survey row."""
    tables = Tables(spark, data_dir)
    return clean_places(
        tables.read("health_facilities").select("row_id", *LEVELS), tables.rules
    )


def base_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize health survey subcounties and parishes to the base names used in the hierarchy."""
    health_df = (
        Tables(spark, data_dir)
        .read("health_facilities")
        .select("row_id", "subcounty", "parish")
    )
    return to_base_places(clean_places(health_df))


def strip_place_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all qualifiers from each submission's place names, as the survey job does."""
    submissions_df = Tables(spark, data_dir).submissions(*LEVELS)
    return submissions_df.withColumns(
        {level: strip_qualifiers(level, level) for level in LEVELS}
    )


def expand_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in each survey submission's school name."""
    submissions_df = Tables(spark, data_dir).submissions("school_name")
    return submissions_df.withColumn("school_name", expand_school_name("school_name"))


def clean_facility_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the names, contacts and staff counts in each health survey row."""
    health_df = Tables(spark, data_dir).spread("health_facilities")
    return clean_fields(health_df.select("row_id", *FACILITY_DETAILS, *STAFF_COLUMNS))


def facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each register entry's ID by subcounty, and by district for data without subcounties."""
    tables = Tables(spark, data_dir)
    register_df = tables.read("education_facilities").select(
        "row_id", "school_name", *LEVELS[:2]
    )
    return clean_places(register_df, tables.rules).select(
        "row_id",
        facility_id("school_name", "subcounty").alias("facility_id"),
        facility_id("school_name", "district").alias("district_facility_id"),
    )


def extract_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct schools from each exam file using the school register schema."""
    tables = Tables(spark, data_dir)
    exams_df = tables.spread("exam_results").withColumn("job", lit(schools.EXAM.name))
    coder = Workspace.scratch(tables, "extract_schools").coder()
    extraction = schools.extract(exams_df, [schools.EXAM], tables.rules)
    entries_df = schools.as_register_entries(extraction.schools, coder)
    return entries_df.select(
        "row_id", "source_file", "records", "first_year", *REGISTER_COLUMNS
    )


def duplicate_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the school register and report whether they span districts."""
    tables = Tables(spark, data_dir)
    register_df = tables.read("education_facilities").select(
        "row_id", "facility_id", "district"
    )
    return registers.duplicate_ids(clean_places(register_df, tables.rules))


def orphans_after_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in enrolment and exam rows that would have no register match after ID migration."""
    tables = Tables(spark, data_dir)
    datasets = {
        "enrolment_rows": tables.read("enrolment"),
        "exam_rows": tables.read("exam_results"),
    }
    return schools.find_orphan_ids(datasets, tables.read("education_facilities"))
