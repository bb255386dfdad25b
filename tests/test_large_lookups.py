"""Test that lookups too large to broadcast return the same results with few input scans."""

import re

import pytest
from pyspark.sql.functions import expr, lit, udf

from placekit.models import column_matcher
from placekit.operators import enrolment, hierarchy_growth, registers, schools
from placekit.operators.frames import checkpoint
from placekit.operators.location_codes import (
    LocationCoder,
    assign_codes_by_batch,
    known_places,
)
from placekit.operators.location_master import PlaceValidator
from placekit.operators.lookup import (
    SERIAL,
    filter_by_serials,
    join_by_serial,
    with_serials,
)
from placekit.operators.ordering import with_row_number
from placekit.plans import maintenance, yearly
from placekit.plans.workspace import Workspace
from placekit.session import BROADCAST_THRESHOLD_KEY
from placekit.sources.raw_csv import split_into_chunks, parse_files
from placekit.sources.tables import Tables

PLACE_COUNT = 600


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that can broadcast districts and subcounties, but not lower levels."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def nodes(session):
    return checkpoint(hierarchy_growth.new_nodes(places(session)))


def places(session):
    return session.range(PLACE_COUNT, numPartitions=2).selectExpr(
        "id AS row_id",
        "'Da' || id % 2 AS district",
        "'Sa' || id % 6 AS subcounty",
        "'Pa' || id % 200 AS parish",
        "'Va' || id AS village",
    )


def inject_unmatched_keys(rows):
    return rows.selectExpr(
        "row_id",
        "if(row_id % 11 = 0, 'Other', district) AS district",
        "if(row_id % 7 = 0, NULL, subcounty) AS subcounty",
        "if(row_id % 5 = 0, 'Other', parish) AS parish",
        "if(row_id % 3 = 0, NULL, village) AS village",
    )


def track_row_reads(rows):
    """Return an instrumented DataFrame and an accumulator that counts the rows read."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)
    count_udf = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return rows.where(count_udf()), rows_read


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_upper_levels_are_coded_and_validated_without_shuffle(session, nodes):
    upper_levels_df = places(session).drop("parish", "village")
    validated_df = PlaceValidator(places(session)).check(
        LocationCoder(nodes).assign(upper_levels_df)
    )
    assert "hashpartitioning" not in get_executed_plan(validated_df)
    assert (
        validated_df.where("is_valid AND location_code RLIKE '^D0.S0.$'").count()
        == PLACE_COUNT
    )


def test_broadcast_and_shuffle_joins_return_same_results(spark, session):
    def assign_and_validate(session):
        coder = LocationCoder(hierarchy_growth.new_nodes(places(session)))
        coded_df = coder.assign(inject_unmatched_keys(places(session)), "level")
        return (
            PlaceValidator(places(session)).check(coded_df).orderBy("row_id").collect()
        )

    actual_rows = assign_and_validate(session)
    assert actual_rows == assign_and_validate(spark)
    assert {row.level for row in actual_rows} == {
        "none",
        "district",
        "subcounty",
        "parish",
        "village",
    }


def test_upsert_assigns_codes_only_to_inserted_schools(spark, small, tmp_path):
    class CountingCoder(LocationCoder):
        def assign(self, rows):
            self.coded = rows.count()
            return super().assign(rows)

    tables = Tables(spark, small.folder)
    job = schools.ANY_ENROLMENT
    workspace = Workspace(spark, tmp_path, tables)
    enrolment_df = tables.read("enrolment").withColumn("job", lit(job.name))
    coder = CountingCoder(workspace.nodes())
    entries_df, _ = yearly.SchoolUpsert(enrolment_df, [job], workspace).entries(coder)
    assert coder.coded == entries_df.where("_is_added").count() > 0


def test_code_assignment_scans_distinct_places_once(session, nodes):
    coder = LocationCoder(nodes)
    input_df = inject_unmatched_keys(places(session))
    tracked_df, rows_read = track_row_reads(input_df)
    coded_rows = coder.assign(tracked_df, are_distinct=True).collect()
    assert rows_read.value == PLACE_COUNT
    assert sorted(coded_rows) == sorted(coder.assign(input_df).collect())


def test_feature_extraction_scans_cells_once(session):
    files_df = session.range(1).selectExpr(
        "id file_id",
        "'raw/a.csv' path",
        "now() modified_at",
        r"'x\nVa1\nVa1\nZu\n' content",
    )
    chunks_df, rows_read = track_row_reads(split_into_chunks(parse_files(files_df)))
    lookup_df = places(session).selectExpr(
        "3 || lower(village) AS key", "true AS value"
    )
    features = (
        column_matcher._extract_value_features(chunks_df, lookup_df)
        .select("count", "levels")
        .collect()
    )
    assert sorted(features) == [
        (1, "[null,null,null,null]"),
        (2, "[null,null,null,true]"),
    ]
    assert rows_read.value == 1


def test_places_are_reconciled_once_before_code_assignment(session, nodes, tmp_path):
    workspace = Workspace(session, tmp_path)
    workspace.publish(*workspace.write_hierarchy(nodes))
    tracked_df, rows_read = track_row_reads(places(session))
    result_df = maintenance.reconcile_places({"survey": tracked_df}, workspace)
    assert result_df.where("status = 'consistent'").count() == PLACE_COUNT
    # One scan finds the distinct paths; the second joins the results back to the input.
    assert rows_read.value == 2 * PLACE_COUNT


def test_unmatched_places_broadcast_hierarchy_root_to_avoid_skew(session, nodes):
    input_df = places(session).withColumn("village", expr("village || 'x'"))
    unmatched_df = hierarchy_growth._unmatched_places(input_df, nodes)
    assert re.search(
        r"BroadcastHashJoin \[slice\(ids#\d+, 1, 0\)", get_executed_plan(unmatched_df)
    )
    assert (
        unmatched_df.where("size(anchor.position) = 3").count()
        == unmatched_df.count()
        == PLACE_COUNT
    )


def test_enrolment_rollup_scans_input_once(large_spark):
    coder = LocationCoder(hierarchy_growth.new_nodes(places(large_spark).limit(6)))
    enrolment_df = places(large_spark).selectExpr(
        "*",
        "village AS school_id",
        "2020 AS year",
        "'boys' AS gender",
        "1L AS learners",
    )
    tracked_df, rows_read = track_row_reads(enrolment_df)
    totals = enrolment.roll_up(tracked_df, coder).collect()
    assert sorted(row.boys for row in totals) == [100] * 6 + [300] * 2 + [600]
    assert rows_read.value == PLACE_COUNT


def test_anchor_lookup_returns_position_without_names_for_villages(session, nodes):
    matched_df = hierarchy_growth._build_anchor_lookup(nodes).probe(
        nodes, ["ids"], "found"
    )
    assert matched_df.where("found[0].position = position").count() == nodes.count()
    assert matched_df.where("found[0].names IS NULL").count() == PLACE_COUNT


def test_filter_by_serials_avoids_shuffle(session):
    input_df = checkpoint(with_serials(places(session).union(places(session))))
    selected_df = input_df.where(f"{SERIAL} % 3 = 0")
    filtered_df = filter_by_serials(input_df, selected_df.select(SERIAL))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert sorted(filtered_df.collect()) == sorted(selected_df.drop(SERIAL).collect())


def test_row_numbering_splits_only_skewed_groups(large_spark):
    input_df = large_spark.range(PLACE_COUNT).selectExpr(
        "id", "id div 2 pair", "greatest(id, 299) own"
    )
    uniform_df = with_row_number(input_df, ["pair"], ["id"], "number")
    assert "Join" not in get_executed_plan(uniform_df)
    assert uniform_df.where("number = id % 2 + 1").count() == PLACE_COUNT
    skewed_df = with_row_number(input_df, ["own"], ["id"], "number")
    assert skewed_df.where("number = if(id < 300, id + 1, 1)").count() == PLACE_COUNT


def test_school_extraction_skips_second_aggregation_when_key_includes_parish(
    spark, small
):
    tables = Tables(spark, small.folder)
    job = schools.EXAM
    exams_df = tables.read("exam_results").withColumn("job", lit(job.name))
    single_job_df = schools.extract(exams_df, [job], tables.rules).schools
    all_jobs_df = schools.extract(exams_df, schools.SCHOOL_JOBS, tables.rules).schools
    assert "Aggregate" not in get_executed_plan(single_job_df)
    assert (
        sorted(single_job_df.collect(), key=repr)
        == sorted(all_jobs_df.collect(), key=repr)
        != []
    )


def test_lookups_are_pruned_to_requested_places(session, nodes):
    subset_df = inject_unmatched_keys(places(session).where("row_id < 30"))
    assert known_places(nodes, subset_df).count() < PLACE_COUNT / 4
    assert (
        hierarchy_growth._build_anchor_lookup(
            nodes, hierarchy_growth.extract_places(subset_df)
        ).entries
        < PLACE_COUNT / 4
    )
    coder = LocationCoder(nodes)
    assert sorted(coder.only_for(subset_df).assign(subset_df).collect()) == sorted(
        coder.assign(subset_df).collect()
    )


def test_join_by_serial_matches_values_without_shuffle(session):
    input_df = checkpoint(
        with_serials(places(session).limit(100).union(places(session).limit(100)))
    )
    values_df = input_df.selectExpr(SERIAL, "nullif(row_id, 7) AS value")
    joined_df = join_by_serial(input_df, values_df, "value")
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert (
        joined_df.where("value <=> nullif(row_id, 7)").count()
        == joined_df.count()
        == 200
    )


@pytest.mark.parametrize("accepted", [0, 150, PLACE_COUNT])
def test_count_valid_matches_row_level_validation(spark, session, accepted):
    for spark_session in (spark, session):
        validator = PlaceValidator(places(spark_session).limit(accepted))
        input_df = inject_unmatched_keys(places(spark_session))
        assert (
            validator.count_valid(input_df)
            == validator.check(input_df).where("is_valid").count()
            > 0
        )
        assert validator.count_valid(input_df.limit(0)) == 0


def test_new_villages_avoid_shuffle_self_join(session):
    input_df = places(session).withColumn("parish", lit("Pa"))
    new_nodes_df = hierarchy_growth.new_nodes(input_df)
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", get_executed_plan(new_nodes_df)
    )
    assert (
        new_nodes_df.where("size(position) = 4").select("code").distinct().count()
        == PLACE_COUNT
    )


def test_assign_codes_by_batch_avoids_shuffle_for_small_batch(session, nodes):
    batch_df = places(session).where("row_id < 3").withColumn("_batch", lit(1))
    coded_df = assign_codes_by_batch(batch_df, nodes)
    assert "hashpartitioning" not in get_executed_plan(coded_df)
    assert sorted(coded_df.collect()) == sorted(
        LocationCoder(nodes).assign(batch_df).collect()
    )


def test_id_assignment_shuffles_only_new_entries(session):
    input_df = places(session).withColumn(
        "is_new", expr("if(row_id = 1, NULL, row_id % 100 = 0)")
    )
    entries_df = registers.appended(input_df, "is_new", keep_gaps=False)
    assert re.search(r"(?s)Union.*Filter.*Window", get_executed_plan(entries_df))
    expected_id_expr = f"if(is_new, {PLACE_COUNT} + row_id div 100, row_id)"
    assert (
        entries_df.where(f"_stored_id = {expected_id_expr}").count()
        == entries_df.count()
        == PLACE_COUNT
    )
