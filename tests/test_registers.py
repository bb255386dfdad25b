"""Tests for bucketed register storage and register version comparison."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from placekit.cli import main
from placekit.operators import differences
from placekit.operators.differences import Comparison
from placekit.operators.places import clean_places
from placekit.plans import exchange, facilities
from placekit.plans.workspace import NODES, SCHOOL_REGISTER, Workspace
from placekit.sources.store import Output, Store
from placekit.sources.tables import Tables
from tests.brute_force import audits, places
from tests.brute_force import text as t
from tests.support import assert_same_rows, collect_sorted_rows, create_df_from_dicts

ENTRY_SCHEMA = "row_id bigint, facility_id string, name string, owner string"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def random_entries(rng, count):
    ids = ["hot"] * 12 + [None, "NA", *(f"id{i}" for i in range(22))]
    return [
        {
            "row_id": row_id,
            "facility_id": rng.choice(ids),
            "name": rng.choice(["Abo", "Abo", "abo", "Abo ", None, "n/a"]),
            "owner": rng.choice(["State", "State", ""]),
        }
        for row_id in rng.sample(range(1000), count)
    ]


@pytest.fixture(scope="module")
def loaded(large_spark, tmp_path_factory):
    """Upsert six batches into a bucketed table and return the store and its expected rows."""
    rng, store, expected = (
        random.Random(0),
        Store(large_spark, tmp_path_factory.mktemp("b")),
        [],
    )
    for batch_index, count in enumerate((300, 20, 20, 20, 20, 90)):
        batch = [
            row for row in random_entries(rng, count) if count > 20 or row["owner"]
        ]
        batch_df = create_df_from_dicts(large_spark, batch, ENTRY_SCHEMA)
        store.publish(
            Output(
                "entries",
                batch_df,
                "parquet",
                ("facility_id",),
                buckets=4 + batch_index,
            )
        )
        upserted_ids = {row["facility_id"] for row in batch} - {None}
        expected = [
            row for row in expected if row["facility_id"] not in upserted_ids
        ] + batch
    return store, expected


def test_read_returns_latest_batch_per_key_without_shuffle(loaded):
    store, expected = loaded
    current_df = store.read("entries")
    assert_same_rows(current_df, expected)
    assert "LeftAnti" in get_executed_plan(current_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(current_df)


def test_register_join_shuffles_only_batch_keys(loaded):
    store, expected = loaded
    batch_df = store.spark.range(5).selectExpr("'id' || id AS facility_id")
    matched_df = store.read(
        "entries", lambda df: df.join(batch_df, "facility_id", "left_semi")
    )
    shuffled_sources = re.findall(
        r"(?s)Exchange hashpartitioning.*?(Range|FileScan)",
        get_executed_plan(matched_df),
    )
    assert set(shuffled_sources) == {"Range"}
    ids = {row[0] for row in batch_df.collect()}
    expected_row_ids = [
        (row["row_id"],) for row in expected if row["facility_id"] in ids
    ]
    assert_same_rows(matched_df.select("row_id"), expected_row_ids)


def test_lookup_prunes_to_one_bucket_and_hot_key_overflow_is_stored_separately(loaded):
    store, expected = loaded
    hot_key_df = store.read("entries", lambda df: df.where("facility_id = 'hot'"))
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+ out of \d+)", get_executed_plan(hot_key_df)
        )
    ) == {"1 out of 4"}
    assert_same_rows(
        hot_key_df, [row for row in expected if row["facility_id"] == "hot"]
    )
    bucketed_df = store.spark.read.parquet(f"{store.folders('entries')[-1]}/buckets")
    assert bucketed_df.where("facility_id = 'hot'").count() == 1


def test_facility_job_loads_incrementally_and_import_overwrites_register(
    spark, small, tmp_path
):
    tables = Tables(spark, small.folder)
    facilities_df = tables.read("health_facilities")
    workspace = Workspace(spark, tmp_path / "work", rules=tables.rules)
    facilities.load_health_facilities(facilities_df.where("row_id % 2 = 0"), workspace)
    published_df = facilities.load_health_facilities(
        facilities_df.where("row_id % 2 = 1"), workspace
    )
    ids = sorted({row.facility_id for row in published_df.collect()})[:3]
    matched_df = facilities.find_facilities(workspace, "health", ids).select("row_id")
    assert_same_rows(
        matched_df,
        [row[:1] for row in published_df.collect() if row.facility_id in ids],
    )

    assert len(workspace.folders(NODES)) == 2
    assert workspace.nodes().count() == len([*places.build_hierarchy(small)])
    assert not workspace.write_new_places(clean_places(facilities_df, workspace.rules))[
        1
    ]

    (tmp_path / "own.csv").write_text(f"facility_id,beds\n{ids[0]},7\n")
    exchange.import_register(workspace, str(tmp_path / "own.csv"), "health")
    assert collect_sorted_rows(
        facilities.find_facilities(workspace, "health", ids).select("beds")
    ) == [("7",)]


def test_comparison_matches_brute_force_diff(either_spark):
    rng = random.Random(1)
    old, new = random_entries(rng, 200), random_entries(rng, 180)
    comparison = Comparison(
        *(create_df_from_dicts(either_spark, rows, ENTRY_SCHEMA) for rows in (old, new))
    )
    old, new = (
        {
            row.pop("row_id"): {column: t.blank(value) for column, value in row.items()}
            for row in rows
        }
        for rows in (old, new)
    )
    expected = list(audits.diff_register_entries(old, new))
    assert_same_rows(comparison.changes(), expected)
    changed_fields = [
        (*row[:3], c, old[row[0]][c], new[row[1]][c])
        for row in expected
        for c in row[4]
    ]
    assert_same_rows(comparison.changed_fields(), changed_fields)
    counts_by_type = Counter(row[3] for row in expected)
    change_counts = [
        counts_by_type[change_type] for change_type in ("added", "removed", "changed")
    ]
    assert_same_rows(
        comparison.counts(), [(*change_counts, len(old) - sum(change_counts[1:]))]
    )


def test_comparison_prunes_unchanged_ranges_before_shuffle(spark, monkeypatch):
    old_df = spark.range(100_000).selectExpr(
        "id row_id", "'id' || id facility_id", "'Abo' AS name"
    )
    new_df = old_df.withColumn("name", expr("if(row_id % 20000 = 0, 'Lek', name)"))
    compared_counts = []
    original_fn = differences._uncancelled
    monkeypatch.setattr(
        differences,
        "_uncancelled",
        lambda df: compared_counts.append(df.count()) or original_fn(df),
    )
    assert collect_sorted_rows(Comparison(old_df, new_df).counts()) == [
        (0, 0, 5, 99_995)
    ]
    assert (
        collect_sorted_rows(
            Comparison(old_df, old_df.withColumn("blank", lit(""))).changes()
        )
        == []
    )
    assert 10 <= compared_counts[0] <= 14 and compared_counts[1] == 0


def test_compare_job_diffs_versions_without_modifying_register(spark, tmp_path):
    store = Store(spark, tmp_path)
    for name in ("Abo", "Lek", "Mir"):
        entry = {"row_id": 1, "facility_id": "a", "name": name, "owner": "State"}
        store.publish(
            Output(SCHOOL_REGISTER, create_df_from_dicts(spark, [entry], ENTRY_SCHEMA))
        )
    main(["compare", "1", "2", "--workspace", str(tmp_path)])
    reopened_store = Store(spark, tmp_path)
    report_df = reopened_store.read("reports/register_changed_fields")
    assert collect_sorted_rows(report_df) == [(1, 1, "a", "name", "Abo", "Lek")]
    assert reopened_store.folders(SCHOOL_REGISTER) == store.folders(SCHOOL_REGISTER)
    with pytest.raises(LookupError, match="has no wells"):
        main(["compare", "1", "--register", "wells", "--workspace", str(tmp_path)])
