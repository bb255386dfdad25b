"""Maintenance jobs that modify the stored hierarchy, location master and school register."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from placekit.functions.places import LEVELS, classify_code_change
from placekit.functions.text import blank_if_null
from placekit.operators import hierarchy_repair, location_master, place_paths, registers
from placekit.operators.frames import (
    checkpoint,
    run_concurrently,
    stage,
    union_all,
    with_text_columns,
)
from placekit.operators.hierarchy_growth import extend
from placekit.operators.location_codes import LocationCoder, known_places
from placekit.operators.places import clean_places
from placekit.plans.workspace import (
    MASTER_CODES,
    MASTER_NAMES,
    MASTER_RECORDS,
    SCHOOL_REGISTER,
    Workspace,
    build_findings_output,
    build_nodes_output,
)
from placekit.sources.schemas import SCHOOL_COLUMNS
from placekit.sources.store import Output, Store, StagedOutput

SCHOOL_SPREADSHEET = "exports/education_facilities"
RECONCILED_PLACES = "locations/reconciled"


def extend_hierarchy(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add the places in ``rows`` to the stored hierarchy; return all nodes with ``is_new``."""
    nodes = checkpoint(extend(workspace.nodes(), clean_places(rows, workspace.rules)))
    workspace.publish(*workspace.write_hierarchy(nodes))
    return nodes


def validate_hierarchy(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish the summary per level and the list of duplicate names; return the summary."""
    summary, duplicates = _build_validation_outputs(nodes)
    workspace.publish(summary, duplicates)
    return workspace.read(summary.name)


def merge_hierarchy_duplicates(workspace: Workspace, backup_root: str) -> DataFrame:
    """Back up the hierarchy, merge sibling nodes with the same name, and validate the output.

    Returns the nodes as read back.
    """
    existing_nodes = _require_nodes(workspace)
    _, (staged_nodes, staged_document) = run_concurrently(
        workspace.spark,
        lambda: _back_up(build_nodes_output(existing_nodes), backup_root),
        lambda: workspace.write_hierarchy(
            hierarchy_repair.merge_duplicates(existing_nodes)
        ),
    )
    nodes = workspace.reread(staged_nodes)
    workspace.publish(staged_nodes, staged_document, *_build_validation_outputs(nodes))
    return nodes


def reconcile_places(
    datasets: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Validate the places in each ``dataset``, fill in missing levels and assign location codes.

    Stores the result, the conflicts and the record counts per dataset and status.
    See :func:`place_paths.reconcile`.
    """
    rows = union_all(
        [
            with_text_columns(table, LEVELS).select(
                lit(name).alias("dataset"), "row_id", *LEVELS
            )
            for name, table in datasets.items()
        ]
    )
    known_paths = checkpoint(known_places(_require_nodes(workspace)).select("path"))
    reconciled = stage(
        place_paths.reconcile(clean_places(rows, workspace.rules), known_paths)
    )
    coded = workspace.coder().assign(reconciled, are_base_names=True)
    staged = workspace.write(Output(RECONCILED_PLACES, coded, "parquet"))
    result = workspace.reread(staged)
    counts = result.groupBy("dataset", "status").agg(count("*").alias("records"))
    workspace.publish(
        staged,
        build_findings_output(
            "place_conflicts", place_paths.find_path_conflicts(result, known_paths)
        ),
        build_findings_output("place_statuses", counts),
    )
    return result


def recode_school_register(workspace: Workspace, backup_root: str) -> DataFrame:
    """Back up the register and reassign its location codes using the deduplicated hierarchy.

    Only the codes change. Also publishes a sorted spreadsheet export and entry counts per
    change type. Returns the entries with ``old_location_code`` and ``change``.
    """
    register = workspace.school_register()
    _back_up(Output(SCHOOL_REGISTER, register), backup_root)
    coder = LocationCoder(hierarchy_repair.merge_duplicates(_require_nodes(workspace)))
    places = clean_places(
        register.select(struct("*").alias("old"), *LEVELS), workspace.rules
    )
    coded = stage(coder.assign(places).select("old", "location_code"))
    entries = coded.select(
        col("old").withField("location_code", col("location_code")).alias("new"),
        col("old.location_code").alias("old_location_code"),
        classify_code_change("old.location_code", "location_code").alias("change"),
    )
    recoded = entries.select("new.*")
    change_counts = entries.groupBy("change").agg(count("*").alias("entries"))
    sorted_register = recoded.orderBy(*map(blank_if_null, SCHOOL_COLUMNS), "row_id")
    workspace.publish(
        Output(SCHOOL_REGISTER, recoded),
        Output(SCHOOL_SPREADSHEET, sorted_register, "spreadsheet"),
        build_findings_output("code_changes", change_counts),
    )
    return entries.select("new.*", "old_location_code", "change")


def rekey_school_register(workspace: Workspace, backup_root: str) -> DataFrame:
    """Back up the register, migrate all ids to the subcounty format and deduplicate by id.

    Returns the retained entries with ``old_facility_id``, ``changed`` and the ``removed`` count.
    """
    register = workspace.school_register()
    _back_up(Output(SCHOOL_REGISTER, register), backup_root)
    rekeyed = registers.rekey(register)
    changed_ids = rekeyed.where("_changed").selectExpr(
        "row_id", "_old_id old_facility_id", "facility_id"
    )
    duplicates = rekeyed.where("_entries > 1").selectExpr(
        "facility_id",
        "_entries AS entries",
        "row_id",
        "subcounty",
        "parish",
        "_kept AS kept",
    )
    deduplicated = rekeyed.where("_kept").drop("_kept")
    workspace.publish(
        Output(SCHOOL_REGISTER, deduplicated.drop("_old_id", "_changed", "_entries")),
        build_findings_output("changed_ids", changed_ids),
        build_findings_output("duplicate_ids", duplicates),
    )
    return deduplicated.selectExpr(
        "* EXCEPT (_old_id, _changed, _entries)",
        "_old_id AS old_facility_id",
        "_changed AS changed",
        "_entries - 1 AS removed",
    )


def update_location_master(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge the places in ``rows`` into the master's name lists, records and code map.

    Returns the merged records with ``is_new``. Existing records keep their ids.
    """
    merged, staged = write_merged_master(rows, workspace)
    workspace.publish(*staged)
    return merged


def write_merged_master(
    rows: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[StagedOutput]]:
    """Merge and stage the outputs for :func:`update_location_master` without publishing them."""
    places = clean_places(rows, workspace.rules)
    merged = location_master.merge_into_master(workspace.master(), places)
    merged = registers.appended(merged, "is_new").selectExpr(
        "_stored_id AS record_id", "* EXCEPT (row_id, _stored_id)"
    )
    datasets = {
        MASTER_RECORDS: merged.drop("is_new"),
        MASTER_NAMES: location_master.accepted_names(merged).orderBy("level", "name"),
        MASTER_CODES: merged.where("owns_code").select("location_code", *LEVELS),
    }
    now = lit(datetime.now(UTC))

    def write_dataset(name: str) -> StagedOutput:
        return workspace.write(
            Output(name, datasets[name].withColumn("last_updated", now), "json")
        )

    return merged, run_concurrently(
        workspace.spark, *(partial(write_dataset, name) for name in datasets)
    )


def _require_nodes(workspace: Workspace) -> DataFrame:
    nodes = workspace.nodes()
    if nodes is None:
        raise LookupError(f"there is no readable hierarchy in {workspace.root}")
    return nodes


def _build_validation_outputs(nodes: DataFrame) -> tuple[Output, Output]:
    return (
        build_findings_output(
            "hierarchy_levels", hierarchy_repair.level_summary(nodes)
        ),
        build_findings_output(
            "hierarchy_duplicates", hierarchy_repair.duplicate_names(nodes)
        ),
    )


def _back_up(original: Output, backup_root: str) -> None:
    """Write a backup only if none exists, so that a restarted job cannot overwrite it."""
    backup = Store(original.rows.sparkSession, backup_root)
    if original.name not in backup.names():
        backup.publish(original)
