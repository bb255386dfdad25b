"""Brute-force references for queries that depend on when rows were received."""

from datetime import timedelta
from itertools import pairwise

from tests.brute_force import schools
from tests.brute_force import text as t


def enrolment_population_as_of(data):
    valid_stats = (
        row
        for row in data.area_statistics
        if row["year"] is not None and (row["population_total"] or 0) > 0
    )
    stats_by_area = t.group_by(
        valid_stats, lambda row: tuple(t.to_base_names(t.places(data, row))[:3])
    )
    for row in data.enrolment:
        names = t.to_base_names(t.places(data, row))
        matches = [
            (
                depth,
                stat["year"],
                stat["received_at"],
                stat["row_id"],
                stat["population_total"],
            )
            for depth in (1, 2, 3)
            if all(names[:depth]) and row["year"] is not None
            for stat in stats_by_area.get((*names[:depth], None, None)[:3], [])
            if stat["year"] <= row["year"]
        ]
        if best := max(
            (match for match in matches if match[2] <= row["received_at"]), default=None
        ):
            valid_until = min(
                (match[2] for match in matches if match > best), default=None
            )
            yield row["row_id"], best[3], t.LEVELS[best[0] - 1], best[1], best[4], best[
                2
            ], valid_until
        else:
            yield row["row_id"], None, "none", None, None, None, None


def late_submissions(data):
    max_event_time = None
    for row in data.submissions:
        max_event_time = max(max_event_time or row["submitted_at"], row["submitted_at"])
        if max_event_time - row["submitted_at"] > timedelta(hours=168):
            yield row["submission_id"]


def stream_survey_sessions(data):
    late_ids = set(late_submissions(data))
    rows_with_team = (
        row for row in data.submissions if not t.missing(row["submitted_by"])
    )
    for team, rows in t.group_by(
        rows_with_team, lambda row: t.trim(row["submitted_by"])
    ).items():
        rows = sorted(rows, key=lambda row: row["submitted_at"])
        times = [row["submitted_at"] for row in rows]
        boundaries = (
            i
            for i, (a, b) in enumerate(pairwise(times), 1)
            if b - a > timedelta(hours=8)
        )
        for start, end in pairwise([0, *boundaries, len(rows)]):
            districts = {t.places(data, row)[0] for row in rows[start:end]} - {None}
            late_count = sum(
                row["submission_id"] in late_ids for row in rows[start:end]
            )
            yield team, times[start], times[end - 1], end - start, len(
                districts
            ), late_count


def stream_survey_pace(data):
    late_ids = set(late_submissions(data))
    week = timedelta(days=7)
    max_event_time = max(
        (row["submitted_at"] for row in data.submissions), default=None
    )
    by_district = t.group_by(data.submissions, lambda row: t.places(data, row)[0] or "")
    for district, rows in by_district.items():
        times = (row["submitted_at"] for row in rows)
        day_starts = {
            time.replace(hour=0, minute=0, second=0, microsecond=0) for time in times
        }
        for start in {
            day - timedelta(days=offset) for day in day_starts for offset in range(7)
        }:
            end = start + week
            window_rows = [row for row in rows if start <= row["submitted_at"] < end]
            teams = {
                t.trim(r["submitted_by"])
                for r in window_rows
                if not t.missing(r["submitted_by"])
            }
            late_count = sum(row["submission_id"] in late_ids for row in window_rows)
            learners = sum(row["total_learners"] or 0 for row in window_rows)
            is_closed = end + week <= max_event_time
            yield district, start, end, len(teams), len(
                window_rows
            ), late_count, learners, is_closed


def stream_overdue_districts(data):
    known_districts = {row["district"] for row in data.location_master} - {None}
    max_event_time = max(
        (row["received_at"] for row in data.health_facilities), default=None
    )
    by_district = t.group_by(data.health_facilities, lambda row: t.places(data, row)[0])
    for district in known_districts & by_district.keys():
        times = sorted({row["received_at"] for row in by_district[district]})
        for last_time, next_time in pairwise([*times, None]):
            if (due_at := last_time + timedelta(days=365)) < (
                next_time or max_event_time
            ):
                yield district, last_time, due_at, next_time


def stream_exam_enrolment_match(data):
    enrolment = (row for row in data.enrolment if row["p7"] is not None)
    exams, enrolment = (
        t.group_by(rows, lambda row: schools._get_school_year_key(data, row))
        for rows in (data.exam_results, enrolment)
    )

    def match_within_tolerance(row, candidates):
        tolerance = timedelta(days=180)
        return [
            r
            for r in candidates
            if abs(r["received_at"] - row["received_at"]) <= tolerance
        ]

    for key in {*exams, *enrolment} - {None}:
        for exam in exams.get(key, []):
            matches = match_within_tolerance(exam, enrolment.get(key, []))
            for row in matches:
                yield exam["row_id"], row["row_id"], "matched", *key, exam[
                    "total"
                ], row["p7"]
            if not matches:
                yield exam["row_id"], None, "exam_only", *key, exam["total"], None
        for row in enrolment.get(key, []):
            if not match_within_tolerance(row, exams.get(key, [])):
                yield None, row["row_id"], "enrolment_only", *key, None, row["p7"]
