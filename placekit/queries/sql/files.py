"""Reference SQL for the file queries that require no parsing."""

from placekit.queries.sql import fragments as f
from placekit.sources.schemas import REGISTER_COLUMNS

_IS_TREND_FILE = "starts_with(path, 'raw/trends/') AND ends_with(path, '.csv')"
_IS_ENROLMENT_FILE = f"{_IS_TREND_FILE} AND {f.filename_matches('enroll?ment', 'path')}"

DISCOVER_INPUT_FILES = f"""
    SELECT file_id, unnest(CASE WHEN len(jobs) = 0 THEN ['none'] ELSE jobs END) AS job, path
    FROM (
        SELECT file_id, path, list_distinct([
            if(starts_with(path, 'raw/facilities/') AND ends_with(path, '.csv'), 'facility', NULL),
            if(starts_with(path, 'raw/facilities/education/')
                AND ends_with(path, 'primary_school_dataset.csv'), 'school_survey', NULL),
            if(starts_with(path, 'processed/ple_analysis/')
                AND ends_with(path, '_ple_analysis_cleaned.csv'), 'combine_exams', NULL),
            if({_IS_ENROLMENT_FILE} AND {f.filename_matches("primary", "path")}, 'primary_enrolment', NULL),
            if({_IS_ENROLMENT_FILE} AND {f.filename_matches("secondary", "path")}, 'secondary_enrolment', NULL),
            if({_IS_ENROLMENT_FILE} AND {f.filename_matches("primary|secondary", "path")}, 'any_enrolment', NULL),
            if({_IS_TREND_FILE} AND {f.filename_matches("ple", "path")} AND {f.filename_matches("analysis", "path")},
                'exam', NULL),
            if({_IS_TREND_FILE} AND {f.filename_matches("number_of_institutions|institutions_count", "path")},
                'institutions', NULL)]) AS jobs
        FROM raw_files)"""

REGISTER_CSV_ROUNDTRIP = f"""
    SELECT row_id, {", ".join(f"nullif({column}, '') AS {column}" for column in REGISTER_COLUMNS)}
    FROM education_facilities"""
