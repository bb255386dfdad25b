"""Tests that streaming results match batch results despite reordering, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placekit.operators.hierarchy import describe_nodes
from placekit.plans.workspace import Workspace
from placekit.sources.folder import stream_csv_folder
from placekit.sources.tables import Tables
from placekit.streaming import alerts, exams, facilities, intake, schools, sessions
from tests.brute_force import facilities as expected_facilities
from tests.brute_force import files as expected_files
from tests.brute_force import places as expected_places
from tests.brute_force import schools as expected_schools
from tests.brute_force import text as t
from tests.brute_force import timelines
from tests.support import assert_same_rows, collect_sorted_rows, inject_publish_failure


@pytest.fixture
def feed(spark, tmp_path, awkward):
    """Stream a table to a job in two shuffled batches, yielding the workspace after each.

    The first batch is published and then replayed, simulating a crash before Spark commits
    the checkpoint. The second fails once just before publishing and is retried.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    seed = Tables(session, awkward.folder)
    source = Tables(session, tmp_path)
    root = tmp_path / "workspace"

    def run_batches(table, job, with_seed=True):
        def open_workspace():
            return Workspace(session, root, seed if with_seed else None, seed.rules)

        rows = pq.read_table(seed.path(table))
        indices = random.Random(8).sample(range(len(rows)), len(rows))
        (tmp_path / f"{table}.parquet").mkdir()
        pq.write_table(rows.take(indices[::2]), f"{source.path(table)}/first.parquet")
        job(source.stream(table), open_workspace()).awaitTermination()
        yield open_workspace()

        for commit_file in root.glob("checkpoints/*/commits/*"):
            commit_file.unlink()
        pq.write_table(rows.take(indices[1::2]), f"{source.path(table)}/second.parquet")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(
                source.stream(table), inject_publish_failure(open_workspace())
            ).awaitTermination()
        job(source.stream(table), open_workspace()).awaitTermination()
        yield open_workspace()

    return run_batches


def test_facility_register_matches_batch_result(feed, awkward):
    _, workspace = feed("health_facilities", facilities.keep_register_current)
    columns = (
        "facility_id",
        "row_id",
        "received_at",
        "first_received_at",
        "reports",
        "location_code",
    )
    assert_same_rows(
        workspace.read(facilities.LIVE_REGISTER).select(*columns),
        [
            (*row[:5], row[-1])
            for row in expected_facilities.stream_facility_upsert(awkward)
        ],
    )


def test_enrolment_rows_are_stored_exactly_once_and_aggregated(feed, awkward):
    _, workspace = feed("enrolment", schools.code_enrolment)
    assert_same_rows(
        workspace.read(schools.ENROLMENT_TOTALS),
        expected_schools.stream_enrolment_coding(awkward),
    )
    assert_same_rows(
        workspace.read(schools.LIVE_ENROLMENT).select("row_id"),
        [(row["row_id"],) for row in awkward.enrolment],
    )


def test_survey_progress_deduplicates_submissions(feed, awkward):
    _, workspace = feed("school_surveys", schools.monitor_survey)
    assert_same_rows(
        workspace.read(schools.SURVEY_PROGRESS),
        expected_schools.stream_survey_progress(awkward),
    )


def test_sessions_and_late_submissions_are_independent_of_read_order(feed, awkward):
    _, workspace = feed("school_surveys", sessions.follow_sessions)
    assert_same_rows(
        sessions.read_sessions(workspace), timelines.stream_survey_sessions(awkward)
    )
    late_df = workspace.read(sessions.LATE_SUBMISSIONS).select("submission_id")
    assert_same_rows(late_df, zip(timelines.late_submissions(awkward)))


def test_each_alert_is_emitted_exactly_once(feed, awkward):
    _, workspace = feed("health_facilities", alerts.watch_deliveries)
    assert_same_rows(
        alerts.read_alerts(workspace), timelines.stream_overdue_districts(awkward)
    )


def test_each_exam_match_is_stored_exactly_once(feed, awkward):
    def start_matching_query(enrolment_df, workspace):
        return exams.match_exams(
            workspace.seed.stream("exam_results"), enrolment_df, workspace
        )

    _, workspace = feed("enrolment", start_matching_query)
    assert_same_rows(
        exams.read_matches(workspace), timelines.stream_exam_enrolment_match(awkward)
    )


def test_each_file_is_logged_exactly_once(feed, awkward):
    _, workspace = feed("raw_files", intake.watch_files)
    expected_totals = list(expected_files.stream_file_intake(awkward))
    assert_same_rows(workspace.read(intake.INTAKE_TOTALS), expected_totals)
    assert workspace.read(intake.INTAKE_LOG).count() == sum(
        row[3] for row in expected_totals
    )


def test_hierarchy_codes_are_stable_and_contiguous(feed, awkward):
    initial_nodes, final_nodes = (
        set(collect_sorted_rows(describe_nodes(workspace.nodes(), "ids")))
        for workspace in feed(
            "health_facilities", facilities.grow_hierarchy, with_seed=False
        )
    )
    assert initial_nodes < final_nodes
    assert sorted(node[5] for node in final_nodes) == sorted(
        node[3] for node in expected_places.build_hierarchy(awkward)
    )
    codes = {node[-1]: node[-2] for node in final_nodes}
    for parent, siblings in t.group_by(codes, lambda ids: ids[:-1]).items():
        prefix = codes.get(parent, "") + "DSPV"[len(parent)]
        assert {codes[ids] for ids in siblings} == {
            f"{prefix}{i + 1:02d}" for i in range(len(siblings))
        }


def test_intake_streams_files_from_local_folder(spark, tmp_path):
    (tmp_path / "data" / "raw" / "new files").mkdir(parents=True)
    (tmp_path / "data" / "raw" / "new files" / "wells.csv").write_text("name\nTuk\n")
    workspace = Workspace(spark, tmp_path / "workspace")
    intake.watch_files(
        stream_csv_folder(spark, tmp_path / "data"), workspace
    ).awaitTermination()
    log_df = workspace.read(intake.INTAKE_LOG).select(
        "path", "thematic_area", "records"
    )
    assert collect_sorted_rows(log_df) == [("raw/new files/wells.csv", "water", 1)]
