"""Batch SQL equivalents of the streaming queries' final results."""

from placekit.queries.sql import fragments as f
from placekit.queries.sql.quality import SUBTOTAL_MISMATCH
from placekit.queries.sql.statistics import select_school_years

STREAM_FACILITY_UPSERT = f"""
    SELECT facility_id, row_id, received_at, min(received_at) OVER facility AS first_received_at,
        count(*) OVER facility AS reports,
        {f.fill_null_columns("facility_name district subcounty parish village location_code")}
    FROM (
        SELECT *, {f.title_case("health_facility_name")} AS facility_name,
            {f.facility_id("facility_name", "subcounty")} AS facility_id
        FROM {f.coded(f.cleaned("health_facilities", 4), 4)})
    WINDOW facility AS (PARTITION BY facility_id)
    QUALIFY row_number() OVER (facility {f.NEWEST_FIRST}) = 1"""

STREAM_ENROLMENT_CODING = f"""
    SELECT location_code, year, count(*) AS records,
        coalesce(sum(subtotal), 0)::BIGINT AS reported_learners,
        count(*) FILTER ({SUBTOTAL_MISMATCH}) AS failed_totals, max(received_at) AS last_received_at
    FROM {f.coded(f.cleaned("enrolment", 3), 3)} WHERE year IS NOT NULL GROUP BY ALL"""

STREAM_SURVEY_PROGRESS = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS survey_day,
        coalesce(district, '') AS district, count(*) AS submissions,
        count(*) FILTER (status = 'missing') AS missing_coordinates,
        count(*) FILTER (status IN ('bad_format', 'outside')) AS invalid_coordinates,
        coalesce(sum(total_learners), 0)::BIGINT AS learners
    FROM (SELECT *, {f.coordinate_status("latitude", "longitude")} AS status
        FROM {f.cleaned(f.SUBMISSIONS, 1)})
    GROUP BY 1, 2"""

STREAM_SURVEY_SESSIONS = f"""
    WITH judged AS (
        SELECT {f.trim_whitespace(f.present("submitted_by"))} AS team, submitted_at, district,
            max(submitted_at) OVER (ORDER BY submission_id) > submitted_at + INTERVAL 168 HOURS
                AS is_late
        FROM {f.cleaned(f.SUBMISSIONS, 1)}),
    marked AS (
        SELECT *, lag(submitted_at) OVER own + INTERVAL 8 HOURS < submitted_at AS after_a_gap
        FROM judged WHERE team IS NOT NULL WINDOW own AS (PARTITION BY team ORDER BY submitted_at))
    SELECT team, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
        count(*) AS submissions, count(DISTINCT district) AS districts,
        count(*) FILTER (is_late) AS late_submissions
    FROM (
        SELECT *, count(*) FILTER (after_a_gap) OVER (PARTITION BY team ORDER BY submitted_at) gaps
        FROM marked)
    GROUP BY team, gaps"""

STREAM_SURVEY_PACE = f"""
    WITH judged AS (
        SELECT coalesce(district, '') AS district, {f.trim_whitespace(f.present("submitted_by"))} AS team,
            make_timestamp(epoch_us(submitted_at))::DATE AS survey_day, total_learners,
            max(submitted_at) OVER (ORDER BY submission_id) > submitted_at + INTERVAL 168 HOURS
                AS is_late
        FROM {f.cleaned(f.SUBMISSIONS, 1)})
    SELECT district, to_timestamp(epoch(first_day)) AS window_start,
        to_timestamp(epoch(first_day + 7)) AS window_end, count(DISTINCT team) AS teams,
        count(*) AS submissions, count(*) FILTER (is_late) AS late_submissions,
        coalesce(sum(total_learners), 0)::BIGINT AS learners,
        first_day + 14 <= (SELECT max(survey_day) FROM judged) AS is_finished
    FROM (SELECT *, survey_day - unnest(range(7))::INT AS first_day FROM judged)
    GROUP BY district, first_day"""

STREAM_OVERDUE_DISTRICTS = f"""
    SELECT district, received_at AS last_received_at, received_at + INTERVAL 8760 HOURS AS due_at,
        lead(received_at) OVER (PARTITION BY district ORDER BY received_at) AS resolved_at
    FROM (SELECT DISTINCT district, received_at FROM {f.cleaned("health_facilities", 1)})
    SEMI JOIN location_master USING (district)
    QUALIFY due_at < coalesce(resolved_at, (SELECT max(received_at) FROM health_facilities))"""

STREAM_EXAM_ENROLMENT_MATCH = f"""
    SELECT x.row_id AS exam_row_id, e.row_id AS enrolment_row_id,
        CASE WHEN e.row_id IS NULL THEN 'exam_only' WHEN x.row_id IS NULL THEN 'enrolment_only'
            ELSE 'matched' END AS status,
        coalesce(x.district, e.district) AS district,
        coalesce(x.school_id, e.school_id) AS school_id, coalesce(x.year, e.year) AS year,
        x.total AS exam_total, e.p7
    FROM {select_school_years("exam_results")} x
    FULL JOIN {select_school_years("(FROM enrolment WHERE p7 IS NOT NULL)")} e
        ON x.district = e.district AND x.school_id = e.school_id AND x.year = e.year
        AND abs(epoch_us(x.received_at) - epoch_us(e.received_at)) <= 180 * 86400000000"""
