"""Tests that every exact query matches its brute-force reference implementation."""

import tomllib
from pathlib import Path

import pytest

from tests.brute_force import audits, facilities, files, places, schools, timelines
from tests.support import QUERIES, assert_same_rows

REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (audits, facilities, files, places, schools, timelines)
    for name, function in vars(module).items()
    if name in QUERIES
}

# Together, these queries cover every operator that switches strategy on large inputs.
SIZE_DEPENDENT = """
    audit_hierarchy_codes batch_school_survey_files clean_health_facilities
    clean_hierarchy_duplicates district_coordinate_outliers enrolment_processing_reports
    facility_change_history facility_duplicate_clusters fallback_location_codes
    merge_school_surveys nearest_health_facility place_spelling_clusters
    export_master_json recode_school_register reconcile_place_paths
    process_enrolment_any_level rekey_education_facilities school_year_profile
    similar_facility_names unmatched_location_report update_location_master validate_locations
    check_district_bounds compare_school_registers enrolment_population_as_of repair_area_totals
    stream_exam_enrolment_match stream_survey_sessions update_health_register validate_files_by_type
    stream_survey_pace update_school_register
""".split()
# These queries measure their input or must return rows even when it is empty.
EMPTY_INPUT_SENSITIVE = """
    batch_clean_facility_files batch_trend_files cross_reference_districts extend_hierarchy
    merge_school_surveys nearest_health_facility process_exam_results stream_enrolment_coding
    export_master_json stream_survey_progress validate_hierarchy check_district_bounds
    compare_school_registers enrolment_population_as_of repair_area_totals validate_files_by_type
    stream_exam_enrolment_match stream_overdue_districts stream_survey_sessions stream_survey_pace
""".split()

CASES = [
    *((query, "awkward", "spark") for query in REFERENCE_IMPLEMENTATIONS),
    *((query, "awkward", "large_spark") for query in SIZE_DEPENDENT),
    *((query, "empty", "spark") for query in EMPTY_INPUT_SENSITIVE),
]
OTHER_CASES = [
    (query, "awkward", "spark")
    for query in sorted(QUERIES.keys() - REFERENCE_IMPLEMENTATIONS.keys())
]
SCHEMAS = tomllib.loads(
    (Path(__file__).parent / "query_schemas.toml").read_text("utf-8")
)


def assert_schema(result, query):
    actual_schema = ", ".join(map(" ".join, zip(result.columns, result.types)))
    assert actual_schema == " ".join(SCHEMAS[query].split())


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_brute_force(case, started_queries, request):
    query, dataset_name, _ = case
    result = started_queries[case].result()
    assert_same_rows(
        result, REFERENCE_IMPLEMENTATIONS[query](request.getfixturevalue(dataset_name))
    )
    assert_schema(result, query)


@pytest.mark.parametrize("case", OTHER_CASES, ids="-".join)
def test_query_without_reference_has_expected_schema(case, started_queries):
    assert_schema(started_queries[case].result(), case[0])


def test_only_approximate_queries_and_router_lack_reference_implementation():
    assert sorted(QUERIES.keys() - REFERENCE_IMPLEMENTATIONS.keys()) == [
        "approx_distinct_counts",
        "approx_enrolment_quantiles",
        "approx_school_name_matches",
        "approx_school_overlap",
        "impute_enrolment",
        "learn_duplicate_matcher",
        "match_columns_by_content",
        "predict_facility_level",
        "route_and_clean_any_file",
    ]


def test_reference_results_are_non_empty_on_edge_case_tables(awkward):
    assert [
        query
        for query, reference in REFERENCE_IMPLEMENTATIONS.items()
        if not list(reference(awkward))
    ] == []
