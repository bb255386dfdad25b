"""Queries on location codes and the location master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekit.functions.places import LEVELS
from placekit.operators import location_codes, location_master, places
from placekit.operators.frames import checkpoint, run_concurrently
from placekit.operators.hierarchy import flatten
from placekit.plans import exchange, maintenance
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.schemas import DATASETS
from placekit.sources.tables import Tables


def _load_cleaned_places(tables: Tables) -> DataFrame:
    health_df = tables.read("health_facilities").select("row_id", *LEVELS)
    return places.clean_places(health_df, tables.rules)


def _datasets(tables: Tables) -> dict[str, DataFrame]:
    return {name: tables.read(name) for name in DATASETS}


def _compute_place_usage(tables: Tables) -> DataFrame:
    return places.place_usage(
        _datasets(tables) | {"school_surveys": tables.submissions(*LEVELS)}
    )


def assign_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each health survey row the code of its most specific match in the hierarchy."""
    tables = Tables(spark, data_dir)
    coder = Workspace.scratch(tables, "assign_location_codes").coder()
    return coder.assign(_load_cleaned_places(tables), "matched_level").drop(*LEVELS)


def place_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a type and an abbreviation for each place name in the health survey rows."""
    return location_codes.abbreviations(_load_cleaned_places(Tables(spark, data_dir)))


def fallback_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign health survey rows the fallback codes used when no hierarchy is available."""
    places_df = _load_cleaned_places(Tables(spark, data_dir))
    return (
        location_codes.LocationCoder(None).assign_or_abbreviate(places_df).drop(*LEVELS)
    )


def unified_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable, dot-separated code for each place path in the health survey rows."""
    return location_master.unified_codes(_load_cleaned_places(Tables(spark, data_dir)))


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every place name used in any dataset, with its frequency and sources."""
    return places.names_in_use(_compute_place_usage(Tables(spark, data_dir)))


def cross_reference_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's district spellings with and without a location master match."""
    tables = Tables(spark, data_dir)
    return places.cross_check_districts(
        _datasets(tables), tables.read("location_master")
    )


def location_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's match rates by level against the stored hierarchy."""
    tables = Tables(spark, data_dir)
    coder = Workspace.scratch(tables, "location_match_rates").coder()
    usage_df = places.clean_places(_compute_place_usage(tables), tables.rules)
    return location_codes.match_rates(
        coder.assign(usage_df, "matched_level", are_distinct=True)
    )


def unmatched_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place names at which hierarchy lookups first fail, with suggested corrections."""
    tables = Tables(spark, data_dir)
    nodes_df = flatten(tables.spread("location_hierarchy"))
    return location_codes.unmatched_places(_load_cleaned_places(tables), nodes_df)


def resolve_location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location master names with known spelling variants resolved to canonical names."""
    return location_master.resolve_variants(
        Tables(spark, data_dir).read("location_master")
    )


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each health survey row's places missing from the master and write count reports."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "validate_locations")
    validator, places_df = run_concurrently(
        spark, workspace.validator, lambda: _load_cleaned_places(tables)
    )
    checked_df = checkpoint(validator.check(places_df).drop(*LEVELS))
    workspace.publish(
        build_findings_output(
            "place_validation", location_master.validation_summary(checked_df)
        ),
        build_findings_output(
            "unknown_places", location_master.unknown_names(checked_df)
        ),
    )
    return checked_df.selectExpr(
        "row_id",
        "is_valid",
        "unknown.level AS unknown_levels",
        "unknown.name AS unknown_names",
    )


def update_location_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the health survey places into the location master and return its records."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "update_location_master")
    health_df = tables.read("health_facilities").select("row_id", *LEVELS)
    merged_df = maintenance.update_location_master(health_df, workspace)
    return merged_df.drop("record_id").fillna("", list(LEVELS))


def export_master_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the location master, export it as one JSON document and read its entries back."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "export_master_json")
    health_df = tables.read("health_facilities").select("row_id", *LEVELS)
    maintenance.update_location_master(health_df, workspace)
    return exchange.export_master(workspace)


def reconcile_place_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each facility and school row's place path for consistency and fill missing levels."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "reconcile_place_paths")
    table_names = ("health_facilities", "enrolment", "exam_results")
    datasets = {name: tables.spread(name) for name in table_names}
    return maintenance.reconcile_places(datasets, workspace).select(
        "dataset", "row_id", "status", "candidates", *LEVELS, "location_code"
    )
