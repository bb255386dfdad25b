"""Tests for partitioned report output, where tasks directly write one folder per report."""

from pathlib import Path

from placekit.sources.formats import write_files
from placekit.sources.store import Output, Store
from tests.support import collect_sorted_rows


def read_lines_by_folder(folder):
    lines_by_folder = {}
    for part_file in Path(folder).glob("*/*.json"):
        lines_by_folder.setdefault(part_file.parent.name, []).extend(
            part_file.read_text().splitlines()
        )
    return {name: sorted(lines) for name, lines in lines_by_folder.items()}


def test_report_partitions_match_spark_writer_without_extra_files(spark, tmp_path):
    reports_df = spark.range(60, numPartitions=3).selectExpr(
        "id",
        "array('a', 'b/c=d: 5%', '', NULL, '../e')[int(id % 5)] AS name",
        r"if(id % 2 = 0, NULL, 'é\n') AS `a.note`",
        "timestamp_micros(id) AS at",
    )
    store = Store(spark, tmp_path / "own store")
    store.publish(Output("reports", reports_df, "json", partition_by=("name",)))
    write_files(reports_df, str(tmp_path / "spark"), "json", ["name"])

    (folder,) = store.folders("reports")
    assert read_lines_by_folder(folder) == read_lines_by_folder(tmp_path / "spark")
    assert {path.suffix for path in Path(folder).glob("*/*")} == {".json"}
    expected_df = reports_df.replace("", None, "name")
    assert collect_sorted_rows(store.read("reports")) == collect_sorted_rows(
        expected_df
    )

    store.publish(
        Output("reports", reports_df.limit(0), "json", partition_by=("name",))
    )
    assert store.read("reports").count() == 0
