"""Jobs that validate, compare or repair data submitted by districts and store the findings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from placekit.operators import balancing, coordinates, outlines
from placekit.operators.differences import Comparison
from placekit.operators.file_checks import FileChecks
from placekit.operators.frames import checkpoint, union_all
from placekit.operators.lookup import Lookup
from placekit.operators.places import clean_places
from placekit.operators.population import current_area_lines
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.raw_csv import get_file_metadata
from placekit.sources.store import Output, Store
from placekit.sources.tables import Tables

OUTLINES = "locations/district_outlines"
REPAIRED_AREAS = "cleaned/repaired_areas"


def validate_files(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate raw files against the rules configured for their data type; return counts per rule.

    Stores a report per file, every failure, and the unreadable files with their errors.
    Revalidating a file replaces its previous findings.
    """
    checks = FileChecks(chunks.where("error IS NULL"), workspace.rules)
    counts = checkpoint(checks.counts())
    results = counts.groupBy("file_id").agg(
        expr("sum(failed) AS failed"),
        expr("sort_array(collect_list((rule, checked, failed))) AS results"),
    )
    reports = checks.files.join(results, "file_id", "left").selectExpr(
        "path AS source_file",
        "data_type",
        "records",
        "nvl(failed, 0) = 0 AS passed",
        "results",
    )
    path_lookup = Lookup(checks.files.selectExpr("file_id AS key", "path AS value"))
    failures = path_lookup.probe(checks.failures(), ["file_id"], "paths").selectExpr(
        "paths[0] AS source_file", "* EXCEPT (paths)"
    )
    input_files = get_file_metadata(chunks).selectExpr(
        "path AS source_file", "file_id", "error"
    )
    workspace.publish(
        workspace.report_output(
            "validation", reports, expr("source_file || '_validation'")
        ),
        workspace.file_findings_output("validation_failures", failures, input_files),
        workspace.file_findings_output(
            "validation_unreadable", input_files.dropna(), input_files
        ),
    )
    return counts


def check_bounds(
    datasets: Mapping[str, DataFrame], reference_dataset: str, workspace: Workspace
) -> DataFrame:
    """Check points (``row_id``, ``district``, latitude, longitude) against their district outline.

    The outlines are computed from the points in ``reference_dataset``, excluding outliers. They
    are stored along with record counts per dataset, district and status.
    """
    tagged = [rows.withColumn("dataset", lit(name)) for name, rows in datasets.items()]
    points = checkpoint(clean_places(union_all(tagged), workspace.rules))
    flagged = coordinates.judge_offsets(
        points.where(col("dataset") == reference_dataset)
    )
    boundaries = outlines.district_outlines(flagged.where("NOT is_outlier"))
    staged = workspace.write(Output(OUTLINES, boundaries, "json"))
    checked_points = outlines.check_points_in_outlines(points, workspace.reread(staged))
    counts = checked_points.groupBy("dataset", "district", "status").agg(
        count("*").alias("records")
    )
    workspace.publish(staged, build_findings_output("district_bounds", counts))
    return checked_points


def check_survey_bounds(tables: Tables, workspace: Workspace) -> DataFrame:
    """Run :func:`check_bounds` on both surveys, with health facilities as the reference dataset."""
    axes = ("latitude", "longitude")
    health = tables.read("health_facilities").withColumnsRenamed(
        {f"geo_points_{axis}": axis for axis in axes}
    )
    schools = tables.submissions("district", *axes).withColumnRenamed(
        "submission_id", "row_id"
    )
    datasets = {
        name: coordinates.valid_points(rows, *axes, "row_id", "district")
        for name, rows in (("health_facilities", health), ("school_surveys", schools))
    }
    return check_bounds(datasets, "health_facilities", workspace)


def repair_areas(statistics: DataFrame, workspace: Workspace) -> DataFrame:
    """Reconcile current population totals; store the result, changes and largest remaining gap."""
    population_columns = [f"population_{name}" for name in balancing.FIGURES]
    area_rows = current_area_lines(statistics, workspace.rules, population_columns)
    staged = workspace.write(
        Output(REPAIRED_AREAS, balancing.repair_totals(area_rows), "parquet")
    )
    repaired = workspace.reread(staged)
    workspace.publish(
        staged,
        build_findings_output("repaired_figures", balancing.changed_figures(repaired)),
        build_findings_output("repair_gap", balancing.largest_gap(repaired)),
    )
    return repaired


def compare_registers(
    old: DataFrame, new: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return added, removed and changed entries; store them with the changed fields and counts."""
    comparison = Comparison(old, new)
    workspace.publish(
        build_findings_output("register_changes", comparison.changes()),
        build_findings_output("register_changed_fields", comparison.changed_fields()),
        build_findings_output("register_change_counts", comparison.counts()),
    )
    return comparison.changes()


def compare_versions(
    workspace: Workspace, register: str, old: int, new: int | None
) -> DataFrame:
    """Run :func:`compare_registers` on two workspace versions; ``new=None`` selects the latest."""
    snapshots = [
        Store(workspace.spark, workspace.root, version) for version in (old, new)
    ]
    for snapshot in snapshots:
        if register not in snapshot.names():
            raise LookupError(
                f"version {snapshot.version} of {workspace.root} has no {register}"
            )
    return compare_registers(
        *(snapshot.read(register) for snapshot in snapshots), workspace
    )
