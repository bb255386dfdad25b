"""Classify files and route them to jobs based on their path, headers and first record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    contains,
    element_at,
    endswith,
    exists,
    lit,
    lower,
    size,
    startswith,
    transform,
    when,
)

from placekit.functions.text import Text, contains_any, file_name, matches, text_array
from placekit.sources.conventions import Conventions

# Layout of the data folder.
RAW_FOLDER = "raw/"
FACILITY_FOLDER = "raw/facilities/"
QUESTIONNAIRE_FOLDER = "raw/facilities/education/"
TRENDS_FOLDER = "raw/trends/"
CLEANED_EXAMS_FOLDER = "processed/ple_analysis/"
CSV_SUFFIX = ".csv"
QUESTIONNAIRE_SUFFIX = "primary_school_dataset.csv"
CLEANED_EXAMS_SUFFIX = "_ple_analysis_cleaned.csv"

DEFAULT_THEME = "general"

# Header keywords that indicate facility records or aggregated statistics.
FACILITY_HEADER_KEYWORDS = ("facility", "clinic", "hospital", "centre")
COORDINATE_HEADER_KEYWORDS = ("lat", "geo")
AGGREGATED_HEADER_KEYWORDS = ("total", "sum", "count")


def matches_path(path: Text, folder: str = "", suffix: str = CSV_SUFFIX) -> Column:
    """Check whether a path ends with ``suffix`` and is under ``folder``, at any depth."""
    return startswith(path, lit(folder)) & endswith(path, lit(suffix))


def trend_jobs(path: Text) -> dict[str, Column]:
    """Map each yearly statistics job to a predicate that matches its input files by name."""
    name = lowercase_file_name(path)
    is_enrolment = contains_any(name, ("enrolment", "enrollment"))
    return {
        "primary_enrolment": is_enrolment & contains_any(name, ("primary",)),
        "secondary_enrolment": is_enrolment & contains_any(name, ("secondary",)),
        "any_enrolment": is_enrolment & contains_any(name, ("primary", "secondary")),
        "exam": contains_any(name, ("ple",)) & contains_any(name, ("analysis",)),
        "institutions": contains_any(
            name, ("number_of_institutions", "institutions_count")
        ),
    }


def batch_jobs(path: Text) -> dict[str, Column]:
    """Map each batch job to its routing predicate, given a path relative to the data folder."""
    is_trend = matches_path(path, TRENDS_FOLDER)
    return {
        "school_survey": matches_path(path, QUESTIONNAIRE_FOLDER, QUESTIONNAIRE_SUFFIX),
        "facility": matches_path(path, FACILITY_FOLDER),
        "combine_exams": matches_path(path, CLEANED_EXAMS_FOLDER, CLEANED_EXAMS_SUFFIX),
        **{
            job: is_trend & name_matches
            for job, name_matches in trend_jobs(path).items()
        },
    }


def lowercase_file_name(path: Text) -> Column:
    """Return the lowercase file name for keyword matching."""
    return lower(file_name(path))


def lowercase_headers(headers: Text) -> Column:
    """Concatenate the headers into one lowercase string for keyword matching."""
    return lower(array_join(headers, " "))


def _count_keyword_matches(text: Text, keywords: Column) -> Column:
    return size(F.filter(keywords, lambda keyword: contains(text, keyword)))


def _score_if(condition: Column, weight: int) -> Column:
    return when(condition, weight).otherwise(0)


def facility_score(name: Text, headers: Text, conventions: Conventions) -> Column:
    """Score how strongly the lowercase file name and headers indicate facility-level records."""
    return (
        _count_keyword_matches(name, text_array(conventions.facility_keywords))
        + _score_if(contains_any(headers, FACILITY_HEADER_KEYWORDS), 3)
        + _score_if(contains_any(headers, COORDINATE_HEADER_KEYWORDS), 2)
    )


def aggregated_score(
    name: Text, headers: Text, first_record: Text, conventions: Conventions
) -> Column:
    """Score how likely a file is to contain statistics aggregated by place."""
    return (
        _count_keyword_matches(name, text_array(conventions.aggregated_keywords))
        + _score_if(contains_any(headers, AGGREGATED_HEADER_KEYWORDS), 2)
        + _score_if(contains(first_record, lit("%")), 2)
    )


def theme_scores(text: Text, conventions: Conventions) -> Column:
    """Count keyword matches per theme in a lowercase string, with 'general' first in the array."""
    keywords_by_theme = array(*map(text_array, [(), *conventions.themes.values()]))
    return transform(
        keywords_by_theme, lambda keywords: _count_keyword_matches(text, keywords)
    )


def best_theme(scores: Text, conventions: Conventions) -> Column:
    """Return the first top-scoring theme from :func:`theme_scores`, or 'general' if all are 0."""
    best_position = array_position(scores, array_max(scores)).cast("int")
    return element_at(text_array([DEFAULT_THEME, *conventions.themes]), best_position)


def school_level_by_name(path: Text) -> Column:
    """Infer 'Primary' or 'Secondary' from the file name; null if neither matches."""
    name = lowercase_file_name(path)
    return when(contains(name, lit("primary")), "Primary").when(
        contains(name, lit("secondary")), "Secondary"
    )


def school_level_by_header(headers: Text) -> Column:
    """Infer 'Primary' or 'Secondary' from grade columns such as p1 or S4; null if none exist."""

    def has_grade_columns(prefix: str) -> Column:
        return exists(headers, lambda name: matches(name, rf"\A(?i:{prefix})[0-9]++\z"))

    return when(has_grade_columns("p"), "Primary").when(
        has_grade_columns("s"), "Secondary"
    )
