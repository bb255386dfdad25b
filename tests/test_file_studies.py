"""Test file validation by data type and content-based column name prediction."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placekit.cli import main
from placekit.models.column_matcher import STANDARD_NAMES
from placekit.plans import columns
from placekit.plans.workspace import Workspace
from placekit.sources.folder import read_csv_folder
from placekit.sources.raw_csv import split_into_chunks, parse_files, stage_chunks
from placekit.sources.rules import Rules
from placekit.sources.store import Store
from placekit.sources.tables import Tables
from tests.brute_force import files
from tests.support import QUERIES, assert_same_rows, collect_sorted_rows

# Synthetic files with a violation of every validation rule.
FILES = {
    "clinics.csv": "Facility name,lat,lon\nTuk,0.5,32\ntuk ,9,32\n,0.5,32\n",
    "population.csv": "district,a,a,total,rate %\nAbo,0.1,0.2,0.31,x\nAbo,500,500,1020,5\n",
    "broken.csv": 'a\n"open',
}


def write_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_text(content)
    return str(folder)


def test_settings_select_rules_and_rerun_clears_failures_for_fixed_file(
    spark, tmp_path
):
    pytest.importorskip("yaml")
    folder = write_files(tmp_path / "data", FILES)
    command = [
        "validate",
        folder,
        "--data-folder",
        folder,
        "--workspace",
        str(tmp_path / "work"),
    ]

    def read_report(name, *cols):
        return collect_sorted_rows(
            Store(spark, tmp_path / "work").read(f"reports/{name}").select(*cols)
        )

    main(command)
    assert read_report("validation_unreadable", "source_file", "error") == [
        ("broken.csv", "unclosed quote")
    ]
    assert read_report("validation_failures", "source_file", "rule", "record_no") == [
        ("clinics.csv", "coordinates", 2),
        ("clinics.csv", "location", None),
        ("clinics.csv", "unique_names", 2),
        ("population.csv", "percentage_bounds", 1),
        ("population.csv", "sum_consistency", 2),
    ]

    (tmp_path / "types.yaml").write_text("""data_types:
          facility: {required_columns: [latitude, phone], validation: {unique_names: false}}
          aggregated: {validation: {percentage_bounds: false}}""")
    write_files(tmp_path / "data", {"population.csv": "district,a,total\nAbo,1,1\n"})
    main([*command, "--settings", str(tmp_path / "types.yaml")])
    assert read_report("validation", "source_file", "passed", "results") == [
        (
            "clinics.csv",
            False,
            (("coordinates", 3, 1), ("latitude", 1, 0), ("phone", 1, 1)),
        ),
        ("population.csv", True, (("location", 1, 0), ("sum_consistency", 1, 0))),
    ]
    assert read_report("validation_failures", "rule") == [("coordinates",), ("phone",)]


@pytest.mark.parametrize(
    "section", [{"roads": {}}, {"facility": {"validation": {"colour": True}}}]
)
def test_rejects_unknown_data_types_and_checks(section):
    with pytest.raises(ValueError, match="there is no"):
        Rules().with_sections({"data_types": section})


@pytest.fixture(scope="module")
def held_out(spark, medium, tmp_path_factory):
    """Train on most sample files and return the workspace and held-out predictions."""
    tables = Tables(spark, medium.folder)
    chunks_df = stage_chunks(
        split_into_chunks(
            parse_files(tables.read("raw_files").where("path LIKE 'raw/%'"))
        )
    )
    root = tmp_path_factory.mktemp("columns")
    columns.learn_columns(
        chunks_df.where("file_id % 5 != 0"), Workspace(spark, root, tables)
    )
    workspace = Workspace(spark, root, rules=tables.rules)
    return workspace, columns.name_columns(
        chunks_df.where("file_id % 5 = 0"), workspace
    )


def test_held_out_predictions_are_accurate_and_unique_per_file(held_out, medium):
    workspace, predictions_df = held_out
    rows = predictions_df.collect()
    for is_labelled in (True, False):
        eval_rows = [
            row
            for row in rows
            if row.filled_cells >= 3 and bool(row.label) == is_labelled
        ]
        assert (
            sum(row.predicted == row.label for row in eval_rows)
            >= 0.8 * len(eval_rows)
            > 200
        )
    assert (
        max(
            Counter(
                (row.file_id, row.predicted) for row in rows if row.predicted
            ).values()
        )
        == 1
    )
    assert not any(row.predicted for row in rows if not row.filled_cells)

    held_out_ids = {
        file[0]
        for file in files._get_readable_files(medium, "raw/")
        if file[0] % 5 == 0
    }
    column_metadata = zip(
        files.infer_csv_schemas(medium), files.standardize_headers(medium)
    )
    expected = [
        (*column[:2], column[4], header[3] if header[3] in STANDARD_NAMES else None)
        for column, header in column_metadata
        if column[0] in held_out_ids
    ]
    assert_same_rows(predictions_df.drop("header", "predicted"), expected)
    correct_counts = Counter(
        row.label for row in rows if row.filled_cells and row.predicted == row.label
    )
    assert_same_rows(
        workspace.read("reports/column_accuracy").select("label", "right"),
        [(label, correct_counts[label]) for label in (*STANDARD_NAMES, None)],
    )


def test_saved_model_ignores_headers_and_column_order(held_out, medium, tmp_path):
    district = next(
        row["district"] for row in medium.location_master if row["district"]
    )
    records = [
        (
            district,
            f"Abo{'abcdef'[i]} Primary School",
            f"{2018 + i}",
            gender,
            f"{37 * i}",
            "",
        )
        for i, gender in enumerate(["Boys", "Girls"] * 3)
    ]
    header = "year,gender,district,school_name,parish,village\n"
    contents = {
        name: header + "\n".join(",".join(record[::step]) for record in records)
        for name, step in (("a.csv", 1), ("b.csv", -1))
    }
    workspace = held_out[0]
    chunks_df = read_csv_folder(workspace.spark, write_files(tmp_path, contents))
    predictions_df = columns.name_columns(stage_chunks(chunks_df), workspace).orderBy(
        "file_id", "column_no"
    )
    expected = ["district", "school_name", "year", "gender", None, None]
    assert [row.predicted for row in predictions_df.collect()] == expected + expected[
        ::-1
    ]


def test_prediction_is_null_without_training_files(spark, empty, tmp_path):
    for table_name in ("location_master", "mapping_rules"):
        shutil.copy(f"{empty.folder}/{table_name}.parquet", tmp_path)
    raw_file = {"file_id": 5, "path": "raw/a.csv", "content": "year\n2020\n"}
    schema = pq.read_schema(f"{empty.folder}/raw_files.parquet")
    pq.write_table(
        pa.Table.from_pylist([raw_file], schema), tmp_path / "raw_files.parquet"
    )
    predictions_df = QUERIES["match_columns_by_content"](spark, tmp_path)
    assert collect_sorted_rows(predictions_df) == [(5, 1, 1, "year", None)]
