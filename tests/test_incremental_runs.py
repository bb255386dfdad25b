"""Test the outputs of file ingestion jobs across incremental runs, using synthetic files."""

import pytest
from placekit.operators.hierarchy import describe_nodes, flatten
from placekit.plans import facilities
from placekit.plans.workspace import SCHOOL_REGISTER, Workspace
from placekit.sources.raw_csv import split_into_chunks, parse_files
from placekit.sources.schemas import SCHEMAS
from placekit.sources.store import Output
from tests.support import collect_sorted_rows, create_df_from_dicts

HEADER = "district,subcounty,parish,village,school_name"
QUESTIONNAIRES = {
    "1.csv": f"{HEADER},boys\nAbo,Lek,Mir,Tuk-A,Abo C/U,40\nKel,Vel,,,Vel PS,1\n",
    "2.csv": f"{HEADER}\nAbo,Lek,Mir,Tuk A,Mir PS\nAbo,Lek,Dor,Zem,Abo C/U\nAbo,Lek,Mir,,Mir PS\n",
    "3.csv": "district,subcounty,parish,school_name,girls\nAbo,Lek,Nol,Abo C/U,50\n",
}


def chunks(spark, files):
    rows = [
        {"file_id": i, "path": path, "content": files[path]}
        for i, path in enumerate(files)
    ]
    return split_into_chunks(
        parse_files(create_df_from_dicts(spark, rows, SCHEMAS["raw_files"]))
    )


def seed(workspace):
    """Seed the workspace with two schools and a legacy-ID subcounty that the job re-adds."""
    subcounty = {"id": "lek", "name": "Lek", "code": "D01S07"}
    district = {
        "district_no": 1,
        "id": "d-abo",
        "name": "Abo",
        "code": "D01",
        "subcounties": [subcounty],
    }
    nodes_df = flatten(
        create_df_from_dicts(workspace.spark, [district], SCHEMAS["location_hierarchy"])
    )
    schools = [
        {"row_id": 5, "district": "Old", "facility_id": "vel-primary-school_vel"},
        {
            "row_id": 9,
            "district": "Nor",
            "school_name": "Nor C/U",
            "facility_id": "nor",
        },
    ]
    register_df = create_df_from_dicts(
        workspace.spark, schools, SCHEMAS["education_facilities"]
    )
    workspace.publish(
        *workspace.write_hierarchy(nodes_df), Output(SCHOOL_REGISTER, register_df)
    )


def test_incremental_load_updates_issues_totals_and_row_ids(spark, tmp_path):
    def make_clinic_csv(name, latitude):
        header = "district,subcounty,name,latitude,longitude,Laboratory technician"
        return f"{header}\nAbo,Lek,{name},{latitude},32,2.5\n"

    initial_files = {
        "health_a.csv": make_clinic_csv("Tuk", 77),
        "health_b.csv": make_clinic_csv("Mir", 88),
    }
    updated_files = initial_files | {
        "health_b.csv": make_clinic_csv("Mir", 1),
        "health_c.csv": make_clinic_csv("Dor", 99),
    }
    workspace = Workspace(spark, tmp_path)
    for files in (initial_files, updated_files):
        facilities.load_facility_files(chunks(spark, files), workspace)

    issues_df = workspace.read("reports/facility_issues").select(
        "source_file", "row_id", "detail"
    )
    assert collect_sorted_rows(issues_df) == [
        ("health_a.csv", 1, "77 32"),
        ("health_c.csv", 4, "99 32"),
    ]
    assert collect_sorted_rows(workspace.read("reports/facility_files_totals")) == [
        ("facility", 3, 3, 0, 3)
    ]
    assert collect_sorted_rows(facilities.read_register(workspace, "health")) == [
        (
            1,
            "health_a.csv",
            "Abo",
            "Lek",
            "Tuk",
            "77",
            "32",
            "2",
            "D01S01",
            "tuk_lek",
            "health",
        ),
        (
            3,
            "health_b.csv",
            "Abo",
            "Lek",
            "Mir",
            "1",
            "32",
            "2",
            "D01S01",
            "mir_lek",
            "health",
        ),
        (
            4,
            "health_c.csv",
            "Abo",
            "Lek",
            "Dor",
            "99",
            "32",
            "2",
            "D01S01",
            "dor_lek",
            "health",
        ),
    ]
    assert sum(name.startswith("facilities/") for name in workspace.names()) == 1


def test_abbreviations_stay_unique_across_runs(spark, tmp_path):
    def assign_codes(*places):
        rows = [
            {"row_id": i, "district": d, "subcounty": s}
            for i, (d, s) in enumerate(places)
        ]
        rows = create_df_from_dicts(
            spark, rows, "row_id bigint, district string, subcounty string"
        )
        coded_df = Workspace(spark, tmp_path).coder().assign_or_abbreviate(rows)
        return [row.location_code for row in sorted(coded_df.collect())]

    assert assign_codes(("Abo", "Lek")) == ["UG.AB.LE.UNK.UNK"]
    assert assign_codes(("Abu", "Lem"), ("Abo", "Lek")) == [
        "UG.AB1.LE1.UNK.UNK",
        "UG.AB.LE.UNK.UNK",
    ]
