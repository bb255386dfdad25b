"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.brute_force import text as t
from tests.support import QUERIES


@pytest.fixture(params=["medium", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    periods = t.group_by(data.enrolment, lambda row: str(row["year"])) | {
        "all": data.enrolment
    }
    periods.pop("None", None)
    estimates = QUERIES["approx_distinct_counts"](spark, data.folder).collect()
    assert sorted(row.period for row in estimates) == sorted(periods)
    for estimate in estimates:
        rows = periods[estimate.period]
        paths = [t.places(data, row) for row in rows]
        exact = {
            "schools": {
                t.facility_id(row["school_name"], path[1])
                for row, path in zip(rows, paths)
            },
            "subcounties": {path[:2] for path in paths if all(path[:2])},
            "parishes": {path[:3] for path in paths if all(path[:3])},
        }
        assert estimate.records == len(rows)
        for name, distinct_values in exact.items():
            assert estimate[name] == pytest.approx(
                len(distinct_values), rel=0.05, abs=2
            )


def test_quantile_rank_error_is_within_one_percent(spark, data):
    rows = [
        row for row in data.enrolment if None not in t.pick(row, "year", "subtotal")
    ]
    groups = t.group_by(
        rows, lambda row: (row["year"], t.trim(t.blank(row["ownership"])).lower())
    )
    estimates = QUERIES["approx_enrolment_quantiles"](spark, data.folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for estimate in estimates:
        totals = sorted(row["subtotal"] for row in groups[estimate[:2]])
        assert estimate[2:5] == (len(totals), totals[0], totals[-1])
        assert list(estimate[5:]) == sorted(estimate[5:])
        for quantile, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimate[5:]):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.01 * len(totals) + 1
                for rank in ranks
            )


def test_name_matches_have_perfect_precision_and_high_recall(spark, data):
    def extract_bigrams(row):
        stop_words = ("primary", "secondary", "nursery", "school")
        words = (
            []
            if t.missing(row["school_name"])
            else t.name_slug(row["school_name"]).split("-")
        )
        core_name = "-".join(
            word for word in words if len(word) >= 4 and word not in stop_words
        )
        return set(zip(f"-{core_name}", f"{core_name}-")) if core_name else set()

    register = t.group_by(data.education_facilities, lambda row: t.places(data, row)[0])
    register = {
        key: [(row["row_id"], extract_bigrams(row)) for row in rows]
        for key, rows in register.items()
    }
    expected = {}
    for row in data.submissions:
        bigrams = extract_bigrams(row)
        district = t.places(data, row)[0]
        for row_id, candidate_bigrams in (
            register.get(district, []) if bigrams and district else []
        ):
            if (
                similarity := len(bigrams & candidate_bigrams)
                / len(bigrams | candidate_bigrams)
            ) >= 0.7:
                expected[row["submission_id"], row_id] = similarity

    actual = QUERIES["approx_school_name_matches"](spark, data.folder).collect()
    assert len({row[:2] for row in actual}) == len(actual)
    assert all(expected[row[:2]] == pytest.approx(row.similarity) for row in actual)
    missed_scores = [
        expected[pair] for pair in expected.keys() - {row[:2] for row in actual}
    ]
    fuzzy_scores = [similarity for similarity in expected.values() if similarity < 1]
    assert (
        fuzzy_scores
        and 1 not in missed_scores
        and len(missed_scores) <= 0.02 * len(fuzzy_scores)
    )
