"""Queries that check coordinates, totals and percentages, and score the quality of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekit.operators import coordinates, percentages, population, quality, totals
from placekit.operators.frames import checkpoint, run_concurrently
from placekit.operators.places import clean_places
from placekit.plans import areas, audits, facilities
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.schemas import GRADES
from placekit.sources.tables import Tables

_COORDINATE_COLUMNS = ("geo_points_latitude", "geo_points_longitude")


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each health survey row's coordinate status and write counts and invalid rows."""
    tables = Tables(spark, data_dir)
    checked_df = coordinates.check_coordinates(
        tables.read("health_facilities"), *_COORDINATE_COLUMNS, "row_id"
    )
    Workspace.scratch(tables, "validate_coordinates").publish(
        build_findings_output(
            "coordinate_counts", checked_df.agg(*coordinates.coordinate_counts())
        ),
        build_findings_output(
            "invalid_coordinates", coordinates.invalid_coordinates(checked_df)
        ),
    )
    return checked_df.select("row_id", "status", "latitude", "longitude")


def district_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities inside the country that are spatial outliers for their district."""
    tables = Tables(spark, data_dir)
    points_df = coordinates.valid_points(
        tables.read("health_facilities"), *_COORDINATE_COLUMNS, "row_id", "district"
    )
    return coordinates.district_outliers(clean_places(points_df, tables.rules))


def check_enrolment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment rows whose total differs from the grade sum and write summary counts."""
    tables = Tables(spark, data_dir)
    reported_df = tables.read("enrolment").where("subtotal IS NOT NULL")
    totals_df = totals.with_totals(reported_df, {"subtotal": list(GRADES)})
    checked_df = totals.check_totals(totals_df)
    counts_df = checked_df.selectExpr(
        "count(passes) AS checked", "count_if(passes) AS passed"
    )
    Workspace.scratch(tables, "check_enrolment_totals").publish(
        build_findings_output("enrolment_totals", counts_df)
    )
    return totals.failed_totals(checked_df).drop("total_column")


def check_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows passing the totals check per file and total column, and write the failed rows."""
    tables = Tables(spark, data_dir)
    checked_df = totals.check_totals(totals.with_totals(tables.read("area_statistics")))
    Workspace.scratch(tables, "check_area_totals").publish(
        build_findings_output("failed_totals", totals.failed_totals(checked_df))
    )
    return totals.totals_summary(checked_df)


def check_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid percentages per file and column, and write the invalid values."""
    tables = Tables(spark, data_dir)
    measures_df = percentages.with_measures(tables.spread("area_statistics"))
    column_stats_df = checkpoint(percentages.percentage_columns(measures_df))
    Workspace.scratch(tables, "check_percentages").publish(
        build_findings_output(
            "bad_percentages", percentages.bad_percentages(measures_df, column_stats_df)
        )
    )
    return column_stats_df


def check_area_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district and subcounty populations with the sums of their child locations."""
    tables = Tables(spark, data_dir)
    areas_df = population.current_area_lines(
        tables.read("area_statistics"), tables.rules
    )
    return population.check_rollups(areas_df)


def check_population_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-positive populations, jumps between reports and mismatches with household counts."""
    tables = Tables(spark, data_dir)
    areas_df = population.current_area_lines(
        tables.read("area_statistics"), tables.rules
    )
    return population.implausible_populations(areas_df)


def facility_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality report per health survey file and write it as JSON under the file's name."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(
        tables, "facility_quality_report", folder_per_file=True
    )
    checks = facilities.check_health_rows(tables.spread("health_facilities"), workspace)
    reports_df = checkpoint(checks.reports())
    workspace.publish(facilities.build_quality_output(reports_df, workspace))
    return reports_df.select(
        "source_file",
        "records",
        "valid_locations",
        "with_coordinates",
        "valid_coordinates",
        "duplicate_groups",
        "similar_pairs",
        "quality_score",
        "recommendations",
    )


def facility_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown places, invalid coordinates and duplicates for districts to correct."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "facility_issues")
    return facilities.check_health_rows(
        tables.spread("health_facilities"), workspace
    ).issues()


def area_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score of each population file and write it as JSON."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "area_quality_report")
    validator, areas_df = run_concurrently(
        spark,
        workspace.validator,
        lambda: areas.prepare_area_rows(tables.spread("area_statistics"), tables.rules),
    )
    reports_df = checkpoint(
        quality.area_reports(
            validator.check(areas_df), percentages.percentage_columns(areas_df)
        )
    )
    workspace.publish(areas.quality_output(reports_df, workspace))
    return reports_df.drop("data_type", "thematic_area", "first_district")


def check_district_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that facilities and schools lie in their district, or find the containing district."""
    tables = Tables(spark, data_dir)
    checked_df = audits.check_survey_bounds(
        tables, Workspace.scratch(tables, "check_district_bounds")
    )
    return checked_df.selectExpr(
        "dataset",
        "row_id AS record_id",
        "district",
        "status",
        "distance_degrees",
        "found_in",
    )


def repair_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust population figures so totals reconcile by sex and place, and write every change."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "repair_area_totals")
    return audits.repair_areas(tables.spread("area_statistics"), workspace).selectExpr(
        "row_id",
        "status",
        "population_total AS reported_total",
        "male",
        "female",
        "total",
    )
