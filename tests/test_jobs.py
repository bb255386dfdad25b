"""Test job outputs and their consistency across reruns, single-file loads and restarts."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from placekit.operators import schools
from placekit.operators.hierarchy import NODE_COLUMNS, describe_nodes, flatten
from placekit.plans import areas, facilities, maintenance, yearly
from placekit.plans.workspace import (
    HIERARCHY,
    MASTER_CODES,
    MASTER_NAMES,
    MASTER_RECORDS,
    NODES,
    SCHOOL_REGISTER,
    Workspace,
)
from placekit.sources.store import Store
from placekit.sources.tables import Tables
from tests.brute_force import facilities as expected_facilities
from tests.brute_force import places as expected_places
from tests.brute_force import schools as expected_schools
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    inject_publish_failure,
)


@pytest.fixture
def tables(spark, small):
    return Tables(spark, small.folder)


@pytest.fixture
def reopen(spark, tmp_path, tables):
    """Return a factory that reopens the test workspace to simulate a new run."""
    return lambda **options: Workspace(spark, tmp_path / "workspace", tables, **options)


def get_ordered_source_files(rows):
    return list(dict.fromkeys(row["source_file"] for row in rows))


def test_incremental_facility_load_matches_full_load(tables, reopen, small):
    source_df, (first_file, *_) = tables.read(
        "health_facilities"
    ), get_ordered_source_files(small.health_facilities)
    facilities.load_health_facilities(source_df, reopen(), source_file=first_file)
    remaining_df = source_df.where(col("source_file") != first_file)
    register_rows = collect_sorted_rows(
        facilities.load_health_facilities(remaining_df, reopen())
    )

    workspace = reopen()
    stored_df = facilities.read_register(workspace, "health")
    assert stored_df.columns == [
        *source_df.columns,
        "location_code",
        "facility_id",
        "thematic_area",
    ]
    assert_same_rows(
        stored_df.select("row_id", "location_code", "facility_id"),
        [
            (row[0], *row[7:9])
            for row in expected_facilities.clean_health_facilities(small)
        ],
    )
    expected_hierarchy = [row[:-1] for row in expected_places.extend_hierarchy(small)]
    assert_same_rows(describe_nodes(workspace.nodes()), expected_hierarchy)
    reports = workspace.read("reports/facility_quality").collect()
    assert sorted(row.source_file for row in reports) == sorted(
        get_ordered_source_files(small.health_facilities)
    )
    assert all(row.new_records + row.updated_records == row.records for row in reports)

    assert (
        collect_sorted_rows(facilities.load_health_facilities(source_df, reopen()))
        == register_rows
    )
    assert_same_rows(describe_nodes(reopen().nodes()), expected_hierarchy)
    assert_same_rows(reopen().read("reports/facility_quality"), reports)


def test_exam_job_recovers_from_publish_failure_and_is_idempotent(
    tables, reopen, small
):
    def run_job(workspace):
        yearly.process_school_rows(schools.EXAM, tables.read("exam_results"), workspace)
        output_names = (
            SCHOOL_REGISTER,
            "cleaned/exam",
            yearly.COMBINED_EXAMS,
            "reports/processing",
        )
        return [collect_sorted_rows(reopen().read(name)) for name in output_names]

    with pytest.raises(Stopped):
        run_job(inject_publish_failure(reopen()))
    assert reopen().names() == []
    register_rows, cleaned_rows, combined_rows, _ = first_outputs = run_job(reopen())
    assert (
        len(cleaned_rows)
        == len(combined_rows)
        == len(list(expected_schools.process_exam_results(small)))
    )
    assert (
        len({row[0] for row in register_rows})
        == len(register_rows)
        > len(small.education_facilities)
    )
    assert run_job(reopen()) == first_outputs

    source_file = cleaned_rows[0][1]
    assert collect_sorted_rows(reopen().cleaned_rows("exam", source_file)) == [
        row for row in cleaned_rows if row[1] == source_file
    ]


def test_secondary_schools_are_inserted_into_new_register_with_null_parish(
    spark, tmp_path, tables
):
    workspace = Workspace(spark, tmp_path)
    enrolment_df = tables.read("enrolment").withColumn("parish", lit("Mir"))
    result = yearly.process_school_rows(
        schools.SECONDARY_ENROLMENT, enrolment_df, workspace
    )
    register_rows = workspace.school_register().collect()
    assert {
        (row.parish, row.institution_type, row.thematic_area) for row in register_rows
    } == {(None, "Secondary", "education")}
    assert all(
        re.fullmatch(r"UG\.\w+\.\w+\.UNK\.UNK", row.location_code)
        for row in register_rows
    )
    assert collect_sorted_rows(result.cleaned.select("location_code").distinct()) == [
        ("UG.UNK.UNK",)
    ]


def test_rows_and_reports_can_be_partitioned_by_source_file(tables, reopen):
    workspace = reopen(folder_per_file=True)
    cleaned_df = yearly.process_institution_counts(
        tables.read("institution_counts"), workspace
    )
    file_count = cleaned_df.select("source_file").distinct().count()
    assert (
        len(list(Path(workspace.folders("cleaned/institutions")[0]).glob("*=*")))
        == file_count
    )
    reports = [
        (part.parent.name, json.loads(line))
        for part in Path(workspace.folders("reports/institutions")[0]).glob("*/*.json")
        for line in part.read_text().splitlines()
    ]
    assert len(reports) == file_count
    for folder, report in reports:
        assert re.fullmatch(
            re.escape(report["report_prefix"]) + r"_\d{8}_\d{6}", report["report_name"]
        )
        assert folder.endswith(report["report_name"][-35:])

    stored_reports = collect_sorted_rows(workspace.read("reports/institutions"))
    rerun_workspace = reopen(folder_per_file=True)
    rerun_df = yearly.process_institution_counts(
        tables.read("institution_counts"), rerun_workspace
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(cleaned_df)
    assert (
        collect_sorted_rows(rerun_workspace.read("reports/institutions"))
        == stored_reports
    )


def test_area_job_reports_on_every_file(tables, reopen, small):
    cleaned_df = areas.clean_area_statistics(tables.read("area_statistics"), reopen())
    assert set(small.area_statistics[0]) < set(cleaned_df.columns)
    assert_same_rows(
        reopen().read("reports/area_quality").select("source_file", "quality_score"),
        [(row[0], row[5]) for row in expected_facilities.area_quality_report(small)],
    )
    expected_unmatched = (
        expected_places.unknown_places(small, expected_places.t.places(small, row))
        for row in small.area_statistics
    )
    assert_same_rows(
        reopen().read("reports/unmatched_places").select("level", "name").distinct(),
        {pair for pairs in expected_unmatched for pair in pairs},
    )


def test_maintenance_jobs_are_idempotent_and_preserve_first_backup(
    spark, tmp_path, tables, reopen
):
    backup_dir = tmp_path / "backup"
    merged_rows = collect_sorted_rows(
        describe_nodes(maintenance.merge_hierarchy_duplicates(reopen(), backup_dir))
    )
    assert (
        collect_sorted_rows(
            describe_nodes(maintenance.merge_hierarchy_duplicates(reopen(), backup_dir))
        )
        == merged_rows
    )
    assert all(
        row.validation_passed
        for row in reopen().read("reports/hierarchy_levels").collect()
    )

    assert (
        maintenance.rekey_school_register(reopen(), backup_dir).where("changed").count()
        > 0
    )
    rerun_df = maintenance.rekey_school_register(reopen(), backup_dir)
    assert rerun_df.where("changed OR removed > 0").isEmpty()

    backup_store = Store(spark, backup_dir)
    original_df = flatten(tables.read("location_hierarchy")).select(*NODE_COLUMNS)
    assert collect_sorted_rows(backup_store.read(NODES)) == collect_sorted_rows(
        original_df
    )
    assert collect_sorted_rows(
        backup_store.read(SCHOOL_REGISTER).fillna("")
    ) == collect_sorted_rows(tables.read("education_facilities").fillna(""))


def test_master_starts_empty_and_merge_is_idempotent(spark, tmp_path, tables):
    def run_job():
        workspace = Workspace(spark, tmp_path)
        merged_df = maintenance.update_location_master(
            tables.read("health_facilities"), workspace
        )
        master_dfs = (
            workspace.read(name)
            for name in (MASTER_RECORDS, MASTER_NAMES, MASTER_CODES)
        )
        return merged_df.where("is_new").count(), [
            collect_sorted_rows(df.drop("last_updated")) for df in master_dfs
        ]

    inserted_count, first_outputs = run_job()
    assert inserted_count == len(first_outputs[0]) > 0
    assert run_job() == (0, first_outputs)


def test_unreadable_hierarchy_is_treated_as_missing(spark, tmp_path, tables, small):
    (tmp_path / "location_hierarchy.parquet").write_text("deliberately not Parquet")
    workspace = Workspace(
        spark, tmp_path / "workspace", Tables(spark, tmp_path), tables.rules
    )
    nodes_df = maintenance.extend_hierarchy(tables.read("health_facilities"), workspace)
    assert_same_rows(
        nodes_df.select("code"),
        [row[:1] for row in expected_places.build_hierarchy(small)],
    )

    assert workspace.nodes() is not None
    corrupt_file = Path(workspace.folders(NODES)[0]) / "part-damaged.parquet"
    corrupt_file.write_text("deliberately not Parquet")
    (Path(workspace.folders(HIERARCHY)[0]) / "part-damaged.txt").write_text(
        "deliberately not JSON"
    )
    assert workspace.nodes() is None


def test_corrupt_nodes_are_restored_from_json_with_original_codes(
    spark, tmp_path, tables
):
    def run_job(df):
        workspace = Workspace(spark, tmp_path, rules=tables.rules)
        workspace.publish(*workspace.write_new_places(df)[1])
        return workspace, collect_sorted_rows(
            workspace.nodes().select("ids", "names", "code")
        )

    source_df = tables.read("health_facilities")
    workspace, original_nodes = run_job(source_df)
    corrupt_file = Path(workspace.folders(NODES)[0]) / "part-damaged.parquet"
    corrupt_file.write_text("deliberately not Parquet")
    workspace, restored_nodes = run_job(source_df.withColumn("row_id", -col("row_id")))
    assert restored_nodes == original_nodes
    assert workspace.read(NODES).count() == len(original_nodes)
