"""Test the state stored by event-time streaming jobs and corrections for late-arriving data."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placekit.plans.workspace import Workspace
from placekit.sources.tables import Tables
from placekit.streaming import alerts, exams, pace, sessions
from placekit.streaming.corrections import read_active_rows
from tests.brute_force import timelines
from tests.support import (
    Data,
    assert_same_rows,
    collect_sorted_rows,
    inject_publish_failure,
)

START = datetime(2021, 1, 1, tzinfo=UTC)


def after(**offset):
    return START + timedelta(**offset)


class IncrementalStreamHarness:
    """Append Parquet files to source tables and restart a streaming job for each increment."""

    def __init__(self, spark, folder, template_dir):
        self.tables = Tables(spark, folder)
        self._template = template_dir
        self._numbers = count()
        self.add("mapping_rules", [])

    def add(self, table_name, rows):
        folder = Path(self.tables.path(table_name))
        folder.mkdir(exist_ok=True)
        schema = pq.read_schema(f"{self._template}/{table_name}.parquet")
        file_path = folder / f"{next(self._numbers)}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), file_path)

    def run(self, job, *tables, stopping=False):
        def run_query(workspace):
            job(*map(self.tables.stream, tables), workspace).awaitTermination()

        if stopping:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_query(inject_publish_failure(self._workspace()))
        run_query(self._workspace())
        return self._workspace(), Data(self.tables.folder)

    def _workspace(self):
        return Workspace(
            self.tables.spark, f"{self.tables.folder}/workspace", self.tables
        )


@pytest.fixture
def arrivals(spark, tmp_path, small):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return IncrementalStreamHarness(session, tmp_path, small.folder)


def test_finished_sessions_are_evicted_from_state_and_merged_by_late_submission(
    arrivals,
):
    def run_batch(submissions, **options):
        team = {"submitted_by": " Red", "district": "Abo"}
        rows = [
            {"submission_id": id_, "submitted_at": ts, **team}
            for id_, ts in submissions
        ]
        arrivals.add("school_surveys", rows * 2)
        workspace, data = arrivals.run(
            sessions.follow_sessions, "school_surveys", **options
        )
        assert_same_rows(
            sessions.read_sessions(workspace), timelines.stream_survey_sessions(data)
        )
        finished_sessions = read_active_rows(
            workspace, sessions.FINISHED_SESSIONS
        ).collect()
        stored_sessions = (
            finished_sessions,
            workspace.read(sessions.OPEN_SESSIONS).collect(),
        )
        late_ids = collect_sorted_rows(
            workspace.read(sessions.LATE_SUBMISSIONS).select("submission_id")
        )
        return (
            *(sorted(row.submissions for row in rows) for rows in stored_sessions),
            late_ids,
        )

    first_batch = [
        (10, after()),
        (20, after(hours=8)),
        (30, after(hours=16, microseconds=1)),
    ]
    assert run_batch(first_batch) == ([], [1, 2], [])
    assert run_batch([(40, after(days=30)), (50, after(days=23)), first_batch[0]]) == (
        [1, 2],
        [1, 1],
        [],
    )
    late_batch = [(60, after(hours=12)), (25, after(days=8))]
    assert run_batch(late_batch, stopping=True) == ([1, 4], [1, 1], [(30,), (60,)])


def test_expired_panes_are_evicted_and_late_submission_updates_only_affected_windows(
    arrivals,
):
    def run_batch(*submissions, **options):
        columns = (
            "submission_id",
            "submitted_at",
            "district",
            "submitted_by",
            "total_learners",
        )
        arrivals.add(
            "school_surveys", [dict(zip(columns, row)) for row in submissions] * 2
        )
        workspace, data = arrivals.run(pace.follow_pace, "school_surveys", **options)
        assert_same_rows(pace.read_pace(workspace), timelines.stream_survey_pace(data))
        latest_output_df = workspace.spark.read.parquet(
            workspace.folders(pace.FINISHED_WINDOWS)[-1]
        )
        return workspace.read(pace.OPEN_PANES).count(), latest_output_df.count()

    burst_rows = [(i, after(minutes=i), " abo", "Red", 5) for i in range(200)]
    boundary_row = (210, after(days=7, microseconds=-1), "Abo", "Blue", None)
    assert run_batch(
        *burst_rows, boundary_row, (220, after(days=7), None, "NA", 3)
    ) == (3, 0)
    assert run_batch((230, after(days=14), "Kel", "Red", 1), burst_rows[0]) == (3, 7)
    assert run_batch((240, after(days=60), "Kel", None, 1)) == (1, 6 + 7 + 7)
    assert run_batch((250, after(days=3), "Abo", "Red ", 9), stopping=True) == (1, 7)
    # A lower ID with a later event time retroactively marks two stored submissions as late.
    assert run_batch((205, after(days=20), "Kel", "Red", 1)) == (1, 7 + 7 + 7)


def test_overdue_district_raises_one_alert_that_late_rows_update_and_retract(arrivals):
    arrivals.add("location_master", [{"record_id": 1, "district": "Abo"}])
    row_ids = count()

    def run_batch(*deliveries, **options):
        rows = [
            {"row_id": next(row_ids), "district": d, "received_at": ts}
            for d, ts in deliveries
        ]
        arrivals.add("health_facilities", rows)
        workspace, data = arrivals.run(
            alerts.watch_deliveries, "health_facilities", **options
        )
        assert_same_rows(
            alerts.read_alerts(workspace), timelines.stream_overdue_districts(data)
        )
        return [
            (row[1], row[3])
            for row in collect_sorted_rows(alerts.read_alerts(workspace))
        ]

    assert run_batch(*[(" abo", START)] * 50, ("Elsewhere", after(days=365))) == []
    assert run_batch((None, after(days=365, microseconds=1)), stopping=True) == [
        (START, None)
    ]
    late_ts = after(days=10)
    resumed_ts = after(days=500)
    assert run_batch(("Abo", resumed_ts), ("Abo", late_ts)) == [(late_ts, resumed_ts)]
    assert run_batch(("Abo", after(days=135))) == []


def test_unmatched_rows_are_emitted_on_expiry_and_retracted_by_late_match(arrivals):
    def run_batch(exam_times, enrolment_times, **options):
        school = {
            "district": "Abo",
            "subcounty": "Lek",
            "school_name": "Abo P/S",
            "year": 2020,
        }
        for table_name, times in (
            ("exam_results", exam_times),
            ("enrolment", enrolment_times),
        ):
            rows = [
                {**school, "row_id": id_, "received_at": ts, "p7": 5}
                for id_, ts in times.items()
            ]
            arrivals.add(table_name, rows)
        workspace, data = arrivals.run(
            exams.match_exams, "exam_results", "enrolment", **options
        )
        assert_same_rows(
            exams.read_matches(workspace), timelines.stream_exam_enrolment_match(data)
        )
        stored_dfs = read_active_rows(workspace, exams.UNMATCHED), workspace.read(
            exams.PENDING
        )
        return [sorted(row.row_id for row in df.collect()) for df in stored_dfs]

    outside_window_ts = after(days=180, microseconds=1)
    assert run_batch({1: START}, {11: after(days=180), 12: outside_window_ts}) == [
        [],
        [11, 12],
    ]
    assert run_batch({2: after(days=900)}, {}) == [[12], [2]]
    assert run_batch({3: after(days=300)}, {13: after(days=800)}, stopping=True) == [
        [],
        [2, 13],
    ]
