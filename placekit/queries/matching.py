"""Queries that find duplicates, similar names and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from placekit.functions.places import LEVELS
from placekit.functions.text import camel_case
from placekit.operators import duplicates, word_overlap
from placekit.operators.coordinates import valid_points
from placekit.operators.frames import checkpoint, compute_once
from placekit.operators.name_matching import match_school_names
from placekit.operators.nearest import nearest
from placekit.operators.places import to_base_places, clean_places, place_usage
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.tables import Tables

WALKING_DISTANCE_KM = 5
_NAME_COLUMN = "health_facility_name"


def exact_duplicate_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities duplicated within a file by name and place path."""
    tables = Tables(spark, data_dir)
    health_df = tables.read("health_facilities").select(
        "row_id", "source_file", _NAME_COLUMN, *LEVELS
    )
    cleaned_df = compute_once(
        clean_places(health_df, tables.rules),
        {"facility_name": camel_case(_NAME_COLUMN)},
    )
    return duplicates.exact_duplicates(cleaned_df, list_rows=True)


def similar_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facility name pairs with high token overlap and write a report of their rows."""
    tables = Tables(spark, data_dir)
    health_df = tables.read("health_facilities").select("row_id", _NAME_COLUMN)
    pairs_df = checkpoint(
        word_overlap.similar_pairs(word_overlap.distinct_names(health_df, _NAME_COLUMN))
    )
    Workspace.scratch(tables, "similar_facility_names").publish(
        build_findings_output(
            "similar_name_rows",
            duplicates.rows_with_similar_names(health_df, _NAME_COLUMN, pairs_df),
        )
    )
    return pairs_df


def facility_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster health survey rows into facilities by transitive name similarity per subcounty."""
    tables = Tables(spark, data_dir)
    health_df = tables.read("health_facilities").select(
        "row_id", _NAME_COLUMN, *LEVELS[:2]
    )
    return duplicates.cluster_facilities(
        to_base_places(clean_places(health_df, tables.rules)), _NAME_COLUMN
    )


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar parish spellings and return each with its proposed canonical spelling."""
    tables = Tables(spark, data_dir)
    table_names = ("enrolment", "exam_results", "health_facilities")
    usage_df = place_usage(
        {name: tables.read(name).select(*LEVELS[:3]).dropna() for name in table_names}
    )
    spellings_df = to_base_places(
        clean_places(usage_df.drop("dataset", "village"), tables.rules)
    )
    return duplicates.cluster_parish_spellings(spellings_df.dropna())


def approx_school_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match surveyed schools to register entries by name."""
    tables = Tables(spark, data_dir)
    submissions_df = tables.submissions("district", "school_name").withColumnRenamed(
        "submission_id", "row_id"
    )
    register_df = tables.read("education_facilities").select(*submissions_df.columns)
    matches_df = match_school_names(
        *(clean_places(df, tables.rules) for df in (submissions_df, register_df))
    )
    return matches_df.toDF("submission_id", "row_id", "similarity")


def nearest_health_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest health facility for each surveyed school with valid coordinates."""
    tables = Tables(spark, data_dir)
    submissions_df = tables.submissions("latitude", "longitude").withColumnRenamed(
        "submission_id", "row_id"
    )
    nearest_df = nearest(
        valid_points(submissions_df, "latitude", "longitude", "row_id"),
        valid_points(
            tables.read("health_facilities"),
            "geo_points_latitude",
            "geo_points_longitude",
            "row_id",
        ),
    ).toDF("submission_id", "health_row_id", "distance_km")
    is_walkable = coalesce(col("distance_km") <= WALKING_DISTANCE_KM, lit(False))
    return nearest_df.withColumn(f"within_{WALKING_DISTANCE_KM}_km", is_walkable)
