"""Tests for the reports that validation queries write, and for physical query plans."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placekit.session import ensure_shared_folder
from placekit.sources.store import Store
from placekit.sources.tables import Tables
from tests.brute_force import facilities, files, places, schools
from tests.brute_force import text as t
from tests.support import QUERIES, assert_same_rows


@pytest.fixture
def reports(spark, awkward, caplog):
    """Provide a function that runs a query on the edge-case tables and returns a report reader.

    The reader uses the workspace path logged by the query.
    """

    def run_query(query):
        with caplog.at_level("INFO", "placekit"):
            QUERIES[query](spark, awkward.folder)
        root = next(
            record.args[0] for record in caplog.records if record.msg == "writing to %s"
        )
        assert root.startswith(ensure_shared_folder(spark))
        return lambda name: Store(spark, root).read(f"reports/{name}")

    return run_query


def test_unreadable_files_are_reported(reports, awkward):
    unreadable_paths = [
        (file["path"],)
        for file in awkward.raw_files
        if file["path"].endswith(".csv") and files.parse_csv(file["content"]) is None
    ]
    report_df = reports("read_csv_files")("unreadable_files")
    assert_same_rows(report_df.select("path"), unreadable_paths)
    assert report_df.select("error").distinct().count() == 3


def test_invalid_coordinates_are_counted_and_reported(reports, awkward):
    read_report = reports("validate_coordinates")
    rows_by_status = t.group_by(awkward.health_facilities, t.health_status)
    invalid_rows = rows_by_status["outside"] + rows_by_status["bad_format"]
    assert_same_rows(
        read_report("invalid_coordinates").select("row_id", "raw_latitude"),
        [t.pick(row, "row_id", "geo_points_latitude") for row in invalid_rows],
    )
    num_valid = len(rows_by_status["valid"])
    num_missing = len(rows_by_status["missing"])
    counts = (
        len(awkward.health_facilities),
        num_valid + len(invalid_rows),
        num_valid,
        num_missing,
    )
    assert_same_rows(read_report("coordinate_counts"), [counts])


def test_unknown_places_are_reported_with_recommendations(reports, awkward):
    read_report = reports("validate_locations")
    expected = list(places.validate_locations(awkward))
    summary = read_report("place_validation").first()
    assert summary.invalid_records == sum(not row[1] for row in expected)
    assert len(summary.recommendations) == 2
    unknown_places = {pair for row in expected for pair in zip(row[2], row[3])}
    assert_same_rows(
        read_report("unknown_places").select("level", "name"), unknown_places
    )


def test_checked_enrolment_totals_are_counted(reports, awkward):
    num_checked = sum(row["subtotal"] is not None for row in awkward.enrolment)
    num_failed = len(list(schools.check_enrolment_totals(awkward)))
    counts_df = reports("check_enrolment_totals")("enrolment_totals")
    assert_same_rows(counts_df, [(num_checked, num_checked - num_failed)])


def test_failed_area_totals_are_reported(reports, awkward):
    report_rows = reports("check_area_totals")("failed_totals").collect()
    assert len(report_rows) == sum(
        row[4] for row in facilities.check_area_totals(awkward)
    )
    assert all(
        row.difference == row.total - row.component_sum != 0 for row in report_rows
    )


def test_invalid_percentages_are_reported(reports, awkward):
    report_rows = reports("check_percentages")("bad_percentages").collect()
    assert len(report_rows) == sum(
        sum(row[5:]) for row in facilities.check_percentages(awkward)
    )
    assert {("45%", "bad_format"), ("-0.1", "out_of_range")} < {
        row[-2:] for row in report_rows
    }


def test_duplicate_siblings_are_reported(reports, awkward):
    report_df = reports("validate_hierarchy")("hierarchy_duplicates")
    assert report_df.count() == sum(
        row[2] for row in places.validate_hierarchy(awkward)
    )


def test_rows_with_similar_names_are_reported(reports, awkward):
    similar_names = {
        name
        for pair in facilities.similar_facility_names(awkward)
        for name in pair[2:4]
    }
    name_rows = [
        (t.normalize_text(row["health_facility_name"]), row["row_id"])
        for row in awkward.health_facilities
    ]
    report_df = reports("similar_facility_names")("similar_name_rows")
    assert_same_rows(report_df, [row for row in name_rows if row[0] in similar_names])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_location_coding_prunes_columns_and_avoids_shuffle(spark, small, plan_of):
    plan = plan_of(QUERIES["assign_location_codes"](spark, small.folder))
    columns = (
        "row_id:bigint,district:string,subcounty:string,parish:string,village:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_file_scans_prune_content_column_and_push_down_path_filter(
    spark, small, plan_of
):
    assert "content" not in plan_of(
        QUERIES["discover_input_files"](spark, small.folder)
    )
    plan = plan_of(QUERIES["detect_institution_type"](spark, small.folder))
    assert "StringStartsWith(path,raw/trends/)" in plan


def test_table_is_repartitioned_only_when_it_has_too_few_splits(
    spark, medium, tmp_path, plan_of
):
    arrow_table = pq.read_table(f"{medium.folder}/enrolment.parquet")
    tables = Tables(spark, tmp_path)
    folder = Path(tables.path("enrolment"))
    folder.mkdir()
    pq.write_table(arrow_table, folder / "0.parquet", compression="none")
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert ("Exchange" in plan_of(tables.spread("enrolment"))) == has_multiple_cores
    for file_index in range(1, 8):
        pq.write_table(arrow_table, folder / f"{file_index}.parquet")
    assert "Exchange" not in plan_of(tables.spread("enrolment"))
