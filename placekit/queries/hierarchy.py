"""Queries that build, extend, validate and repair the place hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from placekit.functions.places import LEVELS
from placekit.operators import hierarchy_repair
from placekit.operators.hierarchy import (
    describe_nodes,
    flatten,
    nest_nodes,
    with_parent_code,
)
from placekit.operators.hierarchy_growth import new_nodes
from placekit.operators.places import clean_places
from placekit.plans import maintenance
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output
from placekit.sources.tables import Tables


def _read_hierarchy_nodes(tables: Tables) -> DataFrame:
    return flatten(tables.spread("location_hierarchy"))


def _read_facility_places(tables: Tables) -> DataFrame:
    return tables.read("health_facilities").select("row_id", *LEVELS)


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored hierarchy to one row per place, with ancestor names and child count."""
    return describe_nodes(
        _read_hierarchy_nodes(Tables(spark, data_dir)),
        expr("try_element_at(ids, -2) AS parent_id"),
        *(get("names", depth).alias(level) for depth, level in enumerate(LEVELS)),
        expr("element_at(fanouts, -1) AS children"),
    )


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hierarchy from the health survey rows, numbering nodes by first occurrence."""
    tables = Tables(spark, data_dir)
    nodes = new_nodes(clean_places(_read_facility_places(tables), tables.rules))
    return with_parent_code(describe_nodes(nodes)).select(
        "code", "parent_code", "level", "id", "name"
    )


def extend_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the health survey places into the stored hierarchy, then publish and return it."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "extend_hierarchy")
    return describe_nodes(
        maintenance.extend_hierarchy(_read_facility_places(tables), workspace), "is_new"
    )


def export_hierarchy_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hierarchy, publish it as nested JSON with one district per line and read it back."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "export_hierarchy_json")
    nodes = new_nodes(clean_places(_read_facility_places(tables), tables.rules))
    districts_output = Output("exports/districts", nest_nodes(nodes), "json")
    workspace.publish(districts_output)
    return workspace.read(districts_output.name).select(
        "code", "id", "name", "subcounties"
    )


def validate_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per level of the stored hierarchy and check for duplicate sibling names."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(tables, "validate_hierarchy")
    return maintenance.validate_hierarchy(_read_hierarchy_nodes(tables), workspace)


def audit_hierarchy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose code or ID is missing, duplicated or inconsistent with their tree position."""
    issues = hierarchy_repair.audit_codes(
        _read_hierarchy_nodes(Tables(spark, data_dir))
    )
    issue_details = describe_nodes(issues, "issue")
    return issue_details.select(
        *issue_details.columns[:4], "issue", "level", "id", "code"
    )


def clean_hierarchy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored hierarchy by merging siblings with the same name and return it."""
    workspace = Workspace.scratch(Tables(spark, data_dir), "clean_hierarchy_duplicates")
    return describe_nodes(
        maintenance.merge_hierarchy_duplicates(workspace, f"{workspace.root}/backup")
    )
