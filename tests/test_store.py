"""Tests for atomic publishing and lossless round trips in the store."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit, raise_error

from placekit.sources import store as store_module
from placekit.sources.store import Output, Store
from tests.support import collect_sorted_rows


def pairs(spark, *rows):
    values = ", ".join(f"({key!r}, {value})" for key, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(key, value)")


def test_csv_preserves_special_characters_for_spark_and_external_readers(
    spark, tmp_path
):
    # Build random strings from characters that commonly break CSV parsing.
    tokens = [
        *"\",\\\n\r a#é\t'0\0",
        "\r\n",
        "NA",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\U0001f600",
    ]
    rng = random.Random(1)
    rows = [
        (row_id, "".join(rng.choices(tokens, k=rng.randrange(6))))
        for row_id in range(3000)
    ]
    store = Store(spark, tmp_path)
    store.publish(
        Output("texts", spark.createDataFrame(rows, 'no bigint, `a,"b"\nc` string'))
    )

    assert sorted(collect_sorted_rows(store.read("texts"))) == [
        (row_id, text or None) for row_id, text in rows
    ]
    parsed_rows = []
    for part_file in Path(store.folders("texts")[0]).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, quoting=csv.QUOTE_NONNUMERIC)
        assert header == ["no", 'a,"b"\nc']
        parsed_rows += records
    assert sorted(parsed_rows) == sorted([str(row_id), text] for row_id, text in rows)


def test_failed_publish_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(Output("one", pairs(spark, ("a", 1))))
    failing_df = pairs(spark, ("a", 3)).withColumn(
        "value", raise_error("stop").cast("int")
    )
    with pytest.raises(Exception, match="stop"):
        store.publish(
            Output("one", pairs(spark, ("a", 2))),
            Output("two", failing_df),
            notes={"x": 1},
        )

    reopened = Store(spark, tmp_path)
    assert (reopened.names(), reopened.notes) == (["one"], {})
    assert collect_sorted_rows(reopened.read("one")) == [("a", 1)]


def test_overwrite_keeps_earlier_versions_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    for value in (1, 2):
        store.publish(Output("one", pairs(spark, ("a", value)), "json"))
    assert collect_sorted_rows(Store(spark, tmp_path).read("one")) == [("a", 2)]
    assert collect_sorted_rows(Store(spark, tmp_path, version=1).read("one")) == [
        ("a", 1)
    ]
    assert store.read("other") is None


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish(notes={"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.publish(notes={"writer": 2})
    assert Store(spark, tmp_path).notes == {"writer": 1}


def test_keyed_outputs_are_upserted_and_compacted(spark, tmp_path):
    store = Store(spark, tmp_path)
    batches = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("b", 2), ("b", 3)],
        [("c", 4), ("d", 4)],
        [("d", 0)],
        [("d", 5)],
    ]
    for batch in batches:
        store.publish(Output("one", pairs(spark, *batch), key=("key",)))
    assert collect_sorted_rows(store.read("one")) == [
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("c", 4),
        ("d", 5),
    ]
    assert len(store.folders("one")) == 2


def test_small_upserts_do_not_rewrite_large_part(spark, tmp_path):
    store = Store(spark, tmp_path)
    large_df = spark.range(5000).selectExpr("string(id) AS key", "0 AS value")
    store.publish(Output("one", large_df, key=("key",)))
    (initial_folder,) = store.folders("one")
    for value in range(1, 10):
        store.publish(Output("one", pairs(spark, ("7", value)), key=("key",)))
    assert store.folders("one")[0] == initial_folder and len(store.folders("one")) <= 5

    observation = Observation()
    filtered_df = store.read(
        "one", lambda rows: rows.where("key = '7'").observe(observation, count("*"))
    )
    assert list(observation.get.values()) == [len(store.folders("one"))]
    assert collect_sorted_rows(filtered_df) == [("7", 9)]


def test_manifest_size_stays_bounded_across_appends(spark, tmp_path):
    store = Store(spark, tmp_path)
    for value in range(50):
        store.publish(Output("log", pairs(spark, ("a", value)), "json", append=True))
    sizes = [
        path.stat().st_size
        for path in sorted((tmp_path / "versions").glob("[0-9]*.json"))
    ]
    assert max(sizes) < 1.1 * max(sizes[: store_module.MAX_LISTED_PARTS])
    assert sorted(collect_sorted_rows(Store(spark, tmp_path).read("log"))) == [
        ("a", n) for n in range(50)
    ]


def test_appended_outputs_merge_schemas(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = pairs(spark, ("a", 1))
    for batch_df in (df, df, df.withColumn("extra", lit("x"))):
        store.publish(Output("log", batch_df, append=True))
    assert collect_sorted_rows(store.read("log")) == [
        ("a", 1, "x"),
        ("a", 1, None),
        ("a", 1, None),
    ]


def test_column_is_widened_to_string_if_any_part_stores_it_as_string(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch_df in (pairs(spark, ("a", 30)), pairs(spark, ("b", "'about 30'"))):
        store.publish(Output("one", batch_df, key=("key",)))
    assert collect_sorted_rows(store.read("one")) == [("a", "30"), ("b", "about 30")]
