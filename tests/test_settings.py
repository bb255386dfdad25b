"""Tests that settings control job behaviour. All input files are synthetic."""

import pytest

from placekit.cli import main
from placekit.operators import catalogue
from placekit.operators.places import clean_places
from placekit.plans import facilities
from placekit.plans.workspace import Workspace
from placekit.sources.raw_csv import parse_files
from placekit.sources.rules import Rule, Rules
from placekit.sources.tables import Tables
from tests.brute_force import files
from tests.support import assert_same_rows, collect_sorted_rows

SETTINGS = """
thematic_detection: {energy: [Solar]}
fallback_rules: {remove_prefixes: ["How many "]}
standard_location_columns: {subcounty: [Division]}
facility_name_columns: [plant]
staff_columns: [fitters]
colour_scheme: dark
"""


@pytest.fixture
def folder(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "settings.yaml").write_text(SETTINGS)
    content = "District,Division,Plant,How many fitters\nAbo,Lek,tuk,2.5\n"
    (tmp_path / "solar.csv").write_text(content)
    return tmp_path


def test_yaml_sections_override_only_matching_rule_kinds(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "headers.yaml").write_text(
        'global_mappings: {"Area": district}\nfile_patterns: {"*water*": {"Site": name}}\n'
    )
    (tmp_path / "places.yaml").write_text("district_mappings: {abo: [Abo City]}\n")
    rules = Rules.standard().with_yaml(tmp_path)
    assert rules.in_order("file") == [("water", {"Site": "name"})]
    assert rules.targets("global") == {"Area": "district"}
    assert rules.targets("district") == {"Abo City": "abo"}
    assert rules.targets("survey") == Rules.standard().targets("survey")
    assert rules.conventions == Rules().conventions


def test_job_applies_custom_theme_role_prefix_and_staff_column(spark, folder, caplog):
    root = folder / "workspace"
    main(
        [
            "facilities",
            f"{folder}/solar.csv",
            f"--workspace={root}",
            f"--settings={folder}",
        ]
    )
    register_df = facilities.read_register(Workspace(spark, root), "energy")
    assert collect_sorted_rows(
        register_df.select("facility_id", "location_code", "fitters")
    ) == [("tuk_lek", "D01S01", "2")]
    assert "colour_scheme is unknown" in caplog.text


def test_preview_reports_changes_from_new_settings(spark, folder):
    output_args = [f"--output={folder}/out", "--format=parquet"]
    main(["preview", str(folder), f"{folder}/settings.yaml", *output_args])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/out").drop("file_id", "path")
    ) == [
        ("name_col", 0, None, "3"),
        ("standard_name", 4, "how_many_fitters", "fitters"),
        ("subcounty_col", 0, None, "2"),
        ("thematic_area", 0, "general", "energy"),
    ]


def test_large_and_small_alias_sets_give_same_result(either_spark):
    targets = ["abo  HILLS", "KCC east", "n/a", "NA", "émir"]
    small_ruleset = Rules(
        tuple(Rule("district", "", f"Alias{i}", name) for i, name in enumerate(targets))
    )
    rules_df = either_spark.range(20_005).selectExpr(
        "id AS rule_no",
        "'district' AS rule_kind",
        "'' AS selector",
        "'Alias' || (id % 20000) AS source_text",
        f"coalesce(get(array{tuple(targets)}, int(id)), 'other') AS target_text",
    )
    large_ruleset = Rules(
        (
            *small_ruleset.entries,
            *(Rule("district", "", f"X{i}", "y") for i in range(20_000)),
        )
    )
    districts_df = either_spark.range(-1, 5).selectExpr("'alias' || id AS district")
    expected = [
        ("Abo Hills",),
        ("Alias-1",),
        ("KCC East",),
        ("N/a",),
        ("NA",),
        ("Émir",),
    ]
    for rules in (small_ruleset, Rules.from_table(rules_df), large_ruleset):
        assert (
            sorted(collect_sorted_rows(clean_places(districts_df, rules))) == expected
        )


def test_large_header_ruleset_uses_join_and_gives_same_result(either_spark, small):
    tables = Tables(either_spark, small.folder)
    extra_rules_df = either_spark.range(20_000).selectExpr(
        "1000 + id",
        "if(id % 2 = 0, 'global', 'file')",
        "''",
        "'Question ' || id",
        "'answer'",
    )
    rules = Rules.from_table(tables.read("mapping_rules").union(extra_rules_df))
    assert len(rules.entries) < 100
    parsed_df = parse_files(tables.read("raw_files")).where("error IS NULL")
    assert_same_rows(
        catalogue.standard_columns(parsed_df, rules), files.standardize_headers(small)
    )
    context_columns_df = catalogue.columns_by_context(parsed_df, rules)
    assert_same_rows(context_columns_df, files.standardize_headers_by_context(small))

    file_df = either_spark.sql(
        "SELECT 'a.csv' path, array('Question 2', 'Question 3', 'Area') header"
    )
    updated_rules = rules.with_sections({"global_mappings": {"Area": "district"}})
    mapped_row = catalogue.with_standard_names(file_df, updated_rules).first()
    assert mapped_row.names == ["question_2", "answer", "district"]
