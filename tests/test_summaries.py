"""Tests for stored sketch accuracy against exact counts and for the stored scorecard."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from placekit.cli import main
from placekit.operators import sketches
from placekit.plans import summaries
from placekit.plans.workspace import Workspace
from placekit.sources.tables import Tables
from tests.brute_force import audits, schools
from tests.brute_force import text as t
from tests.support import QUERIES, assert_same_rows


def compute_exact_overlaps(dataset):
    keys = {schools._get_school_year_key(dataset, row) for row in dataset.enrolment} - {
        None
    }
    keys_by_year = t.group_by(keys, lambda key: key[2])
    for year_pair in combinations(sorted(keys_by_year), 2):
        a, b = ({key[:2] for key in keys_by_year[year]} for year in year_pair)
        yield *year_pair, len(a), len(b), len(a | b), len(a & b)


def test_overlap_estimates_are_exact_at_low_cardinality(spark, small, empty):
    for dataset in (small, empty):
        assert_same_rows(
            QUERIES["approx_school_overlap"](spark, dataset.folder),
            compute_exact_overlaps(dataset),
        )


def test_overlapping_batches_merge_and_estimates_read_only_sketches(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward.folder)
    for predicate in ("hash(row_id) % 3 != 0", "hash(row_id) % 3 != 1"):
        batch_df = tables.read("enrolment").where(predicate)
        summaries.update_school_sketches(batch_df, Workspace(spark, tmp_path, tables))
    assert_same_rows(
        summaries.estimate_school_overlaps(Workspace(spark, tmp_path)),
        compute_exact_overlaps(awkward),
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    year_id_ranges = [
        (1, 0, 2_000_000),
        (1, 1_000_000, 3_000_000),
        (2, 2_500_000, 4_000_000),
    ]
    sketch_dfs = [
        sketches.sketch(
            spark.range(*bounds).withColumn("year", lit(year)), "year", col("id")
        )
        for year, *bounds in year_id_ranges
    ]
    merged_df = sketches.merge_sketches(
        sketch_dfs[0].union(sketch_dfs[1]).union(sketch_dfs[2]), "year"
    )
    assert merged_df.agg(F.max(length("sketch"))).first()[0] < 1.01 * 2**20
    (estimate,) = sketches.estimate_overlaps(merged_df, "year").collect()
    assert estimate[2:5] == pytest.approx((3_000_000, 1_500_000, 4_000_000), rel=0.01)
    assert estimate.in_both == pytest.approx(500_000, abs=40_000)


def test_read_scorecard_filters_by_district(spark, small, tmp_path):
    with pytest.raises(LookupError, match="there is no"):
        summaries.read_scorecard(Workspace(spark, tmp_path))
    main(
        [
            "scorecard",
            small.folder,
            "--seed",
            small.folder,
            "--workspace",
            str(tmp_path),
        ]
    )
    rows_by_district = t.group_by(
        audits.district_service_scorecard(small), lambda row: row[1]
    )
    district, expected = rows_by_district.popitem()
    assert_same_rows(
        summaries.read_scorecard(Workspace(spark, tmp_path), district), expected
    )
