"""Analytical queries on the cleaned data: enrolment, exams, coverage and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekit.operators import enrolment, facilities
from placekit.operators.population import current_area_lines, with_population_as_of
from placekit.plans import summaries
from placekit.plans.workspace import Workspace
from placekit.sources.tables import Tables


def _load_current_enrolment(tables: Tables) -> DataFrame:
    return enrolment.current_figures(tables.spread("enrolment"), tables.rules)


def current_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enrolment, keeping the latest figure per school, year and gender."""
    return _load_current_enrolment(Tables(spark, data_dir))


def enrolment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly enrolment by gender to subcounty, district and national level."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "enrolment_rollup")
    return enrolment.roll_up(_load_current_enrolment(tables), workspace.coder())


def enrolment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year enrolment growth per school and flag sudden changes."""
    return enrolment.trends(_load_current_enrolment(Tables(spark, data_dir)))


def school_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment, exam results and rank within the district per school and year."""
    tables = Tables(spark, data_dir)
    exams_df = tables.spread("exam_results")
    return enrolment.school_year_profiles(
        _load_current_enrolment(tables), exams_df, tables.rules
    )


def reconcile_institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported school counts with the schools found in the enrolment files."""
    tables = Tables(spark, data_dir)
    counts_df = tables.read("institution_counts")
    return enrolment.reconcile_counts(
        counts_df, _load_current_enrolment(tables), tables.rules
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct schools and places in the enrolment files."""
    tables = Tables(spark, data_dir)
    return enrolment.estimate_distinct_counts(tables.spread("enrolment"), tables.rules)


def approx_enrolment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported enrolment totals by year and ownership."""
    return enrolment.subtotal_quantiles(Tables(spark, data_dir).read("enrolment"))


def health_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count health facilities, midwives and facilities per 10,000 people by subcounty."""
    tables = Tables(spark, data_dir)
    area_stats_df = current_area_lines(tables.read("area_statistics"), tables.rules)
    return facilities.coverage(
        tables.spread("health_facilities"), area_stats_df, tables.rules
    )


def facility_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each facility's level, ownership and officer."""
    tables = Tables(spark, data_dir)
    facilities_df = tables.spread("health_facilities").drop("parish", "village")
    return facilities.change_history(facilities.identify(facilities_df, tables.rules))


def enrolment_population_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the population as of each enrolment row's arrival, with its validity end time."""
    tables = Tables(spark, data_dir)
    enrolment_df = tables.read("enrolment")
    stats_df = tables.read("area_statistics")
    return with_population_as_of(enrolment_df, stats_df, tables.rules).drop(
        *enrolment_df.columns[1:]
    )


def district_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back service coverage rates of schools and health facilities by district."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "district_service_scorecard")
    survey_dfs = map(tables.spread, ("school_surveys", "health_facilities"))
    summaries.publish_scorecard(*survey_dfs, workspace)
    return summaries.read_scorecard(workspace)


def approx_school_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the school overlap between each pair of enrolment years from stored sketches."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "approx_school_overlap")
    summaries.update_school_sketches(tables.spread("enrolment"), workspace)
    return summaries.estimate_school_overlaps(workspace)
