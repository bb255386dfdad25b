"""End-to-end tests that process a small data folder on disk. All data is synthetic."""

import json

import pytest

from placekit.cli import main
from placekit.operators.hierarchy import describe_nodes
from placekit.plans import facilities, router
from placekit.plans.workspace import Workspace
from placekit.sources.folder import read_csv_folder
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    inject_publish_failure,
)

FILES = {
    "raw/facilities/health/a_health_facilities.csv": """\
District,Subcounty/Towncouncil,Facility name,Gate, Gate,Medical officers,Latitude,Longitude
abo,lek subcounty,tuk HC II,,Yes,2.5,0.5,32.5
Abo,Lek TC,Mir Clinic,No,,two,0,0
""",
    "raw/facilities/health/b_health_facilities.csv": """\
district,subcounty,facility_name,beds,Staff housing
Abo,Lek TC,MIR CLINIC,4,Yes
""",
    "raw/facilities/health/broken.csv": 'District,Name\nAbo,"never closed\n',
    "raw/facilities/water/wells.csv": "District,Depth\nAbo,12\nAbo,12\n",
    "raw/facilities/education/a_primary_school_dataset.csv": """\
District name,Sub county,Parish,Name of the school,Number of boys,School photo
Abo,Lek SC,Dorvan Parish,Abo P/S,40,x.jpg
""",
    "raw/trends/a_secondary_enrolment.csv": """\
district,county,subcounty,school_name,ownership,year,S1,subtotal
abo,Vel,SC Lek,Kel Sec School,Private,2020,30,30
""",
    "raw/trends/returns.csv": """\
district,county,subcounty,parish,school_name,ownership,year,p1
Abo,Vel,Lek,Dorvan,Tuk School,Private,2020,5
""",
    "raw/trends/a_ple_analysis.csv": "district,year\nAbo,2020\n",
    "raw/demographics/census.csv": """\
District,people_male,people_female,people_total,Urban (%)
Abo,1,2,3,45
Kel,1,2,9,45%
""",
    "processed/ple_analysis/a_ple_analysis_cleaned.csv": "school_name,total\nA,1\n",
    "processed/ple_analysis/b_ple_analysis_cleaned.csv": "absent,school_name\n2,B\n",
    "processed/other.csv": "a\n1\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("data")
    for path, content in FILES.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content)
    return root


@pytest.fixture(scope="module")
def workspace(spark, folder, tmp_path_factory):
    """Return the workspace of a run interrupted after the questionnaire merge, then restarted."""
    root = tmp_path_factory.mktemp("workspace")
    with pytest.raises(Stopped):
        failing_workspace = inject_publish_failure(Workspace(spark, root), after=3)
        router.process_data_folder(read_csv_folder(spark, folder), failing_workspace)
    main(["folder", str(folder), "--workspace", str(root)])
    return Workspace(spark, root)


def test_reports_one_job_and_status_per_file(workspace):
    assert_same_rows(
        workspace.read("reports/data_folder").selectExpr(
            "substring_index(path, '/', -1)", "job", "status", "records"
        ),
        [
            ("a_health_facilities.csv", "facility", "completed", 2),
            ("b_health_facilities.csv", "facility", "completed", 1),
            ("broken.csv", "facility", "failed", 0),
            ("wells.csv", "facility", "completed", 2),
            ("a_primary_school_dataset.csv", "school_survey", "completed", 1),
            ("a_secondary_enrolment.csv", "secondary_enrolment", "completed", 1),
            ("returns.csv", "any_enrolment", "completed", 1),
            ("a_ple_analysis.csv", "exam", "failed", 0),
            ("census.csv", "aggregated", "completed", 2),
            ("a_ple_analysis_cleaned.csv", "combine_exams", "completed", 1),
            ("b_ple_analysis_cleaned.csv", "combine_exams", "completed", 1),
            ("other.csv", "none", "ignored", 1),
        ],
    )


def test_restart_skips_completed_jobs(workspace):
    assert len(workspace.folders("logs/facility_files")) == 1
    assert len(workspace.folders("logs/questionnaire_files")) == 1
    assert (
        "Village" in workspace.read("logs/questionnaire_files").first().absent_headers
    )


def test_registers_merge_schemas_and_prefer_latest_file(workspace):
    columns = (
        "facility_id",
        "facility_name",
        "gate",
        "medical_officers",
        "beds",
        "location_code",
    )
    assert collect_sorted_rows(
        facilities.read_register(workspace, "health").select(*columns)
    ) == [
        ("mir-clinic_lek-tc", "MIR Clinic", None, None, "4", "D01S02"),
        ("tuk-hc-ii_lek-subcounty", "Tuk HC II", "Yes", "2", None, "D01S01"),
    ]
    housing = facilities.read_register(workspace, "health").select("staff_housing")
    assert collect_sorted_rows(housing) == [("Yes",), (None,)]
    columns = ("facility_id", "institution_type", "boys_count", "location_code")
    assert collect_sorted_rows(workspace.school_register().select(*columns)) == [
        ("abo-primary-school_lek", "Primary", "40", "D01S01"),
        ("kel-secondary-school_sc-lek", "Secondary", None, "D01S01"),
        ("tuk-school_lek", "Primary", None, "D01S01P01"),
    ]


def test_statistics_are_cleaned_validated_and_combined(workspace):
    enrolment = workspace.cleaned_rows("secondary_enrolment").select(
        "district", "s1", "total"
    )
    assert collect_sorted_rows(enrolment) == [("Abo", "30", "30")]
    census = workspace.cleaned_rows("aggregated").select(
        "location_code", "totals_ok", "percentages_ok"
    )
    assert collect_sorted_rows(census) == [
        ("D01", True, True),
        ("UG.UNK.UNK", False, False),
    ]
    exams = workspace.read("combined/exam_files").select(
        "school_name", "total", "absent"
    )
    assert collect_sorted_rows(exams) == [("A", "1", None), ("B", None, "2")]
    assert ("Abo", "Lek", "Dorvan") in collect_sorted_rows(
        workspace.master().select("district", "subcounty", "parish")
    )


def test_corrected_file_without_ids_replaces_its_previous_rows(spark, tmp_path):
    csv_path = tmp_path / "wells.csv"
    root = tmp_path / "workspace"
    for content in ("District,Depth\nAbo,12\nAbo,12\n", "District,Depth\nAbo,13\n"):
        csv_path.write_text(content)
        main(["facilities", str(csv_path), "--workspace", str(root)])
    register = facilities.read_register(Workspace(spark, root), "water")
    assert collect_sorted_rows(register.select("depth", "facility_id")) == [
        ("13", None)
    ]


def test_questionnaire_upsert_overwrites_only_surveyed_fields(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        "facility_id,parish,village,latitude\nabo-primary-school_lek,Mir,Tuk,0.5\n"
    )
    (tmp_path / "export.csv").write_text(
        "Sub county,Name of the school,Parish,_Geo location of the school_latitude\nLek,Abo PS,,\n"
    )
    workspace_args = ["--workspace", str(tmp_path / "workspace")]
    main(["import", "--register", str(tmp_path / "register.csv"), *workspace_args])
    main(["questionnaires", str(tmp_path / "export.csv"), *workspace_args])
    register = Workspace(spark, workspace_args[1]).school_register()
    assert collect_sorted_rows(
        register.select("school_name", "parish", "village", "latitude")
    ) == [("Abo Primary School", None, "Tuk", "0.5")]


def test_existing_documents_can_be_imported_and_exported(spark, tmp_path):
    parish = {
        "id": "p-abo-lek-mir",
        "name": 'Mír "old"',
        "code": "D01S01P01",
        "villages": [],
    }
    subcounty = {
        "id": "s-abo-lek",
        "name": "Lek",
        "code": "D01S01",
        "parishes": [parish],
    }
    hierarchy = {
        "districts": [
            {"id": "d-abo", "name": "Abo", "code": "D01", "subcounties": [subcounty]},
            {"id": "d-kel", "name": "Kel", "code": None, "subcounties": []},
        ]
    }
    master = {
        "districts": ["Abo", "Kel"],
        "hierarchy": [{"district": "Abo", "parish": "Mir"}],
    }
    (tmp_path / "hierarchy.json").write_text(json.dumps(hierarchy, indent=2))
    (tmp_path / "master.json").write_text(json.dumps(master, indent=2))
    (tmp_path / "register.csv").write_text("school_name,facility_id\nAbo P/S,007\n")
    workspace_args = ["--workspace", str(tmp_path / "workspace")]
    source_args = (
        f"--{name.split('.')[0]}={tmp_path / name}"
        for name in ("hierarchy.json", "master.json", "register.csv")
    )
    main(["import", *source_args, *workspace_args])
    main(["export-hierarchy", str(tmp_path / "export"), *workspace_args])

    part_files = sorted((tmp_path / "export").glob("part-*"))
    assert (
        json.loads("".join(part_file.read_text() for part_file in part_files))
        == hierarchy
    )
    workspace = Workspace(spark, workspace_args[1])
    assert describe_nodes(workspace.nodes()).count() == 4
    assert collect_sorted_rows(workspace.master()) == [
        (1, "Abo", None, "Mir", None),
        (2, "Kel", None, None, None),
    ]
    register = workspace.school_register().select("row_id", "facility_id", "parish")
    assert collect_sorted_rows(register) == [(1, "007", None)]
