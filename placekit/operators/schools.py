"""Extract distinct schools from yearly records and map them to the school register schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr, lit, min_by, when

from placekit.functions.checks import has_any_value
from placekit.functions.facilities import facility_id, migrated_id
from placekit.functions.files import school_level_by_name
from placekit.functions.text import blank_if_null, is_present, lookup_value, present
from placekit.operators.frames import aggregate, checkpoint, compute_once, union_all
from placekit.operators.location_codes import LocationCoder
from placekit.operators.lookup import GROUP_ROWS, GroupSummary
from placekit.operators.places import clean_places
from placekit.sources.rules import Rules
from placekit.sources.schemas import (
    PRIMARY_GRADES,
    REGISTER_COLUMNS,
    SCHOOL_COLUMNS,
    SECONDARY_GRADES,
)

# A file can be read by several jobs and is counted once per job.
FILE_KEY = ["job", "source_file"]
_IDENTITY_COLUMNS = [name for name in SCHOOL_COLUMNS if name != "parish"]


@dataclass(frozen=True)
class SchoolJob:
    """Configuration for identifying schools in one type of yearly file.

    ``parish`` is 'groups' to include the parish in the grouping key for files that have one,
    'first' to use each school's first non-null parish, or 'ignored'. If ``institution_type``
    is None, it is inferred from each file's name or grade columns.
    """

    name: str
    parish: Literal["groups", "first", "ignored"]
    institution_type: str | None
    report_label: str


PRIMARY_ENROLMENT = SchoolJob(
    "primary_enrolment", "groups", "Primary", "primary_enrollment"
)
SECONDARY_ENROLMENT = SchoolJob(
    "secondary_enrolment", "ignored", "Secondary", "secondary_enrollment"
)
ANY_ENROLMENT = SchoolJob("any_enrolment", "first", None, "enrollment")
EXAM = SchoolJob("exam", "groups", "Primary", "ple_analysis")
SCHOOL_JOBS = (PRIMARY_ENROLMENT, SECONDARY_ENROLMENT, ANY_ENROLMENT, EXAM)


@dataclass(frozen=True)
class Extraction:
    """Source ``files`` (record count and first district) and their cleaned, keyed ``schools``."""

    files: DataFrame
    schools: DataFrame


def extract(rows: DataFrame, jobs: Sequence[SchoolJob], rules: Rules) -> Extraction:
    """Extract distinct schools from rows whose ``job`` column names one of ``jobs``.

    Rows are grouped by their raw values before cleaning, so the yearly data needs only one simple
    aggregation. That yields one group per school, unless a job uses the 'first' parish mode.
    """
    parish_modes = {job.name: job.parish for job in jobs}
    parish = when(
        lookup_value("job", parish_modes) != "ignored", present("parish")
    ).alias("parish")
    has_grades = {
        level: has_any_value([grade for grade in grades if grade in rows.columns])
        for level, grades in (
            ("primary", PRIMARY_GRADES),
            ("secondary", SECONDARY_GRADES),
        )
    }
    raw_schools = rows.groupBy(*FILE_KEY, *_IDENTITY_COLUMNS, parish).agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("records"),
        expr("min(if(year IS NULL, NULL, row_id)) AS year_row"),
        expr("min_by(year, if(year IS NULL, NULL, row_id)) AS first_year"),
        *(bool_or(condition).alias(level) for level, condition in has_grades.items()),
    )
    raw_schools = checkpoint(
        raw_schools.withColumns({name: present(name) for name in _IDENTITY_COLUMNS})
    )
    file_summary = GroupSummary(_describe_files(raw_schools, jobs), FILE_KEY)
    valid_schools = (
        file_summary.onto(raw_schools)
        .dropna(subset=_IDENTITY_COLUMNS)
        .where("parish IS NOT NULL OR parish_use != 'groups'")
    )
    keys = [*FILE_KEY, "_batch", "institution_type", *_IDENTITY_COLUMNS]
    if "first" in parish_modes.values():
        valid_schools = aggregate(
            valid_schools.withColumn(
                "grouping_parish", expr("if(parish_use = 'groups', parish, NULL)")
            ),
            [*keys, "grouping_parish"],
            expr("min(row_id) AS row_id"),
            expr("sum(records) AS records"),
            expr("min_by(first_year, year_row) AS first_year"),
            expr("min_by(parish, if(parish IS NULL, NULL, row_id)) AS parish"),
        )
    cleaned = clean_places(
        valid_schools.select(*keys, "row_id", "records", "first_year", "parish"), rules
    )
    keyed = compute_once(
        cleaned, {"facility_id": facility_id("school_name", "subcounty")}
    )
    file_stats = file_summary.table.selectExpr(
        *FILE_KEY, "file_records AS records", "first_district AS district"
    )
    return Extraction(clean_places(file_stats, rules), keyed)


def _describe_files(raw_schools: DataFrame, jobs: Sequence[SchoolJob]) -> DataFrame:
    configured_types = {
        job.name: job.institution_type for job in jobs if job.institution_type
    }
    type_from_grades = when(bool_or("primary"), "Primary").when(
        bool_or("secondary"), "Secondary"
    )
    institution_type = coalesce(
        lookup_value("job", configured_types),
        school_level_by_name("source_file"),
        type_from_grades,
        lit("Unknown"),
    )
    parish_mode = lookup_value("job", {job.name: job.parish for job in jobs})
    return raw_schools.groupBy(*FILE_KEY).agg(
        count("*").alias(GROUP_ROWS),
        F.sum("records").alias("file_records"),
        F.min("row_id").alias("_batch"),
        min_by("district", "row_id").alias("first_district"),
        when(count("parish") > 0, parish_mode).otherwise("ignored").alias("parish_use"),
        institution_type.alias("institution_type"),
    )


def as_register_entries(
    schools: DataFrame, coder: LocationCoder, among: DataFrame | None = None
) -> DataFrame:
    """Assign location codes to schools and fill in the register columns, placing them last.

    If ``schools`` is a subset of an extraction, pass the full set as ``among``.
    """
    with_codes = coder.assign_or_abbreviate(schools, among).withColumns(
        {
            "parish": blank_if_null("parish"),
            "thematic_area": lit("education"),
            **dict.fromkeys(("village", "latitude", "longitude"), lit("")),
        }
    )
    extra_columns = (
        name for name in with_codes.columns if name not in REGISTER_COLUMNS
    )
    return with_codes.select(*extra_columns, *REGISTER_COLUMNS)


def find_orphan_ids(
    yearly_tables: Mapping[str, DataFrame], register: DataFrame
) -> DataFrame:
    """Return ids in the yearly data that would be missing from the register after id migration.

    ``yearly_tables`` maps each output count column to the table it counts. ``lost_by_rekey``
    flags ids that are currently in the register.
    """
    rows = union_all(
        [
            table.select("school_name", "subcounty", "year", lit(1).alias(count_column))
            for count_column, table in yearly_tables.items()
        ]
    )
    raw_schools = rows.groupBy("school_name", "subcounty").agg(
        *(count(count_column).alias(count_column) for count_column in yearly_tables),
        F.max("year").alias("year"),
    )
    referenced_ids = clean_places(raw_schools.where(is_present("school_name"))).select(
        facility_id("school_name", "subcounty").alias("facility_id"),
        *yearly_tables,
        "year",
    )
    current_ids = register.select("facility_id", lit(True).alias("is_held"))
    migrated_ids = register.select(
        migrated_id("school_name", "subcounty").alias("facility_id"),
        lit(True).alias("stays"),
    )
    id_summary = (
        union_all([referenced_ids, current_ids, migrated_ids])
        .groupBy("facility_id")
        .agg(
            *(
                F.sum(count_column).alias(count_column)
                for count_column in yearly_tables
            ),
            F.max("year").alias("last_year"),
            expr("count(is_held) > 0 AS lost_by_rekey"),
            expr("count(stays) > 0 AS stays"),
        )
    )
    return (
        id_summary.dropna(subset=list(yearly_tables)).where("NOT stays").drop("stays")
    )
