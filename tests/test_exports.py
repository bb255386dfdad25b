"""Test that exports match the formats downstream tools expect, regardless of data size."""

import csv
import json
from pathlib import Path

from pyspark.sql.functions import expr

from placekit.operators.hierarchy import flatten
from placekit.plans import exchange, maintenance
from placekit.plans.workspace import HIERARCHY, SCHOOL_REGISTER, Workspace
from placekit.sources.schemas import SCHEMAS, SCHOOL_COLUMNS
from placekit.sources.store import Store
from placekit.sources.tables import Tables
from tests.brute_force import places
from tests.support import collect_sorted_rows, create_df_from_dicts


def list_part_files(workspace, output_name):
    return sorted(Path(workspace.folders(output_name)[0]).glob("part-*"))


def read_json_document(workspace, output_name):
    return json.loads(
        b"".join(part.read_bytes() for part in list_part_files(workspace, output_name))
    )


def test_large_district_export_is_split_across_tasks(spark, tmp_path):
    def make_node(name, **children):
        return {"id": name, "name": f'"{name}"\n', "code": None, **children}

    parishes = [
        make_node(f"p{p}", villages=[make_node(f"v{v}") for v in range(p)])
        for p in range(80)
    ]
    district = make_node(
        "d",
        subcounties=[make_node("s", parishes=parishes), make_node("t", parishes=[])],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hierarchy_df = create_df_from_dicts(
        session, [{"district_no": 7, **district}], SCHEMAS["location_hierarchy"]
    )
    workspace = Workspace(session, tmp_path)
    workspace.publish(*workspace.write_hierarchy(flatten(hierarchy_df)))

    assert read_json_document(workspace, HIERARCHY) == {"districts": [district]}
    part_sizes = [part.stat().st_size for part in list_part_files(workspace, HIERARCHY)]
    assert max(part_sizes) < sum(part_sizes) / 4


def test_master_export_is_single_document_overwritten_on_rerun(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert exchange.export_master(workspace).count() == 0
    assert (
        read_json_document(workspace, exchange.MASTER_DOCUMENT)["location_codes"] == {}
    )
    records = [{"district": "Abo", "parish": 'Mír"s'}, {"district": "Kel"}]
    rows = [{"row_id": i, **record} for i, record in enumerate(records)]
    rows = create_df_from_dicts(
        spark, rows, "row_id bigint, district string, parish string"
    )
    maintenance.update_location_master(rows, workspace)
    exchange.export_master(workspace)

    document = read_json_document(workspace, exchange.MASTER_DOCUMENT)
    assert document.pop("last_updated") and document == {
        "districts": ["Abo", "Kel"],
        "subcounties": [],
        "parishes": ['Mír"s'],
        "villages": [],
        "hierarchy": records,
        "location_codes": {
            "UG.abo.unknown.mir_s.unknown": records[0],
            "UG.kel.unknown.unknown.unknown": records[1],
        },
    }


def test_recoded_register_is_backed_up_and_exported_as_csv_with_bom(
    spark, tmp_path, awkward
):
    workspace = Workspace(spark, tmp_path / "workspace", Tables(spark, awkward.folder))
    for _ in range(2):
        maintenance.recode_school_register(workspace, tmp_path / "backup")
    source_rows = awkward.education_facilities
    assert collect_sorted_rows(workspace.read("reports/code_changes")) == [
        ("unchanged", len(source_rows))
    ]
    backup_df = Store(spark, tmp_path / "backup").read(SCHOOL_REGISTER)
    old_codes = dict(backup_df.select("row_id", "location_code").collect())
    assert old_codes == {
        row["row_id"]: row["location_code"] or None for row in source_rows
    }

    exported_rows = []
    for part in list_part_files(workspace, maintenance.SCHOOL_SPREADSHEET):
        assert part.read_bytes().startswith(b"\xef\xbb\xbfrow_id,district,")
        with part.open(newline="", encoding="utf-8-sig") as file:
            exported_rows += csv.DictReader(file)
    new_codes = {row[0]: row[3] for row in places.recode_school_register(awkward)}
    expected = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        | {"location_code": new_codes[row["row_id"]]}
        for row in source_rows
    ]
    assert exported_rows == sorted(
        expected, key=lambda row: [row[name] for name in SCHOOL_COLUMNS]
    )


def test_report_partition_names_are_unique_and_length_limited(spark, tmp_path):
    workspace = Workspace(spark, tmp_path, folder_per_file=True)
    reports_df = spark.range(1500).selectExpr("string(id) AS source_file")
    output = workspace.report_output(
        "many", reports_df, expr("repeat('abo', 50) || source_file")
    )
    folders = {row.file_folder for row in output.rows.collect()}
    assert output.partition_by == ("file_folder",) and len(folders) == 1500
    assert all(folder.startswith("aboabo") and len(folder) < 140 for folder in folders)
