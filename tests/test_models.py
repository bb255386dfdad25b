"""Tests that the models are accurate on held-out rows and free of target leakage."""

from collections import Counter
from statistics import mean, median

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from placekit.models.duplicate_matcher import precision_and_recall, score_pairs
from placekit.models.facility_level import predict_levels
from placekit.models.imputation import impute
from placekit.sources.tables import Tables
from tests.brute_force import schools
from tests.support import QUERIES, collect_sorted_rows

CURRENT_ENROLMENT_SCHEMA = (
    "district string, school_id string, year int, gender string, learners bigint"
)


def test_duplicate_matcher_has_high_balanced_accuracy(spark, medium):
    scored_df = QUERIES["learn_duplicate_matcher"](spark, medium.folder)
    rows = scored_df.collect()
    assert len(rows) == len(medium.duplicate_labels)
    class_recalls = [
        mean(row.predicted_same == label for row in rows if row.same_facility is label)
        for label in (True, False)
    ]
    assert mean(class_recalls) >= 0.9
    assert precision_and_recall(scored_df).first().recall == pytest.approx(
        class_recalls[0]
    )


def test_pair_score_is_independent_of_own_labels_and_pair_order(spark, awkward):
    tables = Tables(spark, awkward.folder)
    pairs_df = tables.read("duplicate_labels")
    facilities_df = tables.read("health_facilities")
    known_ids = {row["row_id"] for row in awkward.health_facilities}
    ids_by_pair = {
        row["pair_id"]: {row["left_row_id"], row["right_row_id"]}
        for row in awkward.duplicate_labels
    }
    pair_counts = Counter(
        frozenset(ids) for ids in ids_by_pair.values() if ids <= known_ids
    )
    most_common_pair = max(pair_counts, key=pair_counts.get)
    target_ids = [
        pair_id for pair_id, ids in ids_by_pair.items() if ids == most_common_pair
    ]
    flipped_label = when(
        col("pair_id").isin(target_ids), ~coalesce("same_facility", lit(False))
    )
    modified_df = pairs_df.toDF(
        "pair_id", "right_row_id", "left_row_id", "same_facility"
    ).withColumn("same_facility", coalesce(flipped_label, "same_facility"))

    before, after = (
        {row.pair_id: row.score for row in score_pairs(df, facilities_df).collect()}
        for df in (pairs_df, modified_df)
    )
    assert len(target_ids) > 1
    assert [after[pair_id] for pair_id in target_ids] == [
        before[pair_id] for pair_id in target_ids
    ]
    assert all(
        0 < before[i] < 1 if ids <= known_ids else before[i] == 0
        for i, ids in ids_by_pair.items()
    )


def test_level_predictions_beat_majority_class_baseline(spark, medium):
    rows = QUERIES["predict_facility_level"](spark, medium.folder).collect()
    labelled = [row for row in rows if row.stated_level]
    baseline_accuracy = max(
        Counter(row.stated_level for row in labelled).values()
    ) / len(labelled)
    assert len(rows) == len(medium.health_facilities)
    assert all(row.predicted_level and 0 < row.confidence <= 1 for row in rows)
    accuracy = mean(row.predicted_level == row.stated_level for row in labelled)
    assert accuracy >= baseline_accuracy + 0.25
    assert mean(row.confidence for row in labelled) == pytest.approx(accuracy, abs=0.05)


def test_single_labelled_level_is_predicted_only_for_other_rows(spark, awkward):
    labelled_id = awkward.health_facilities[0]["row_id"]
    df = Tables(spark, awkward.folder).read("health_facilities")
    df = df.withColumn(
        "health_center_level", when(col("row_id") == labelled_id, "hc IV")
    )
    prediction_counts = Counter(row[1:] for row in predict_levels(df).collect())
    assert prediction_counts == {
        ("HCIV", None, None): 1,
        (None, "HCIV", 1.0): df.count() - 1,
    }


def test_level_prediction_and_confidence_are_independent_of_own_label(spark, small):
    ids = [row["row_id"] for row in small.health_facilities[:25]]
    df = (
        Tables(spark, small.folder)
        .read("health_facilities")
        .where(col("row_id").isin(ids))
    )
    is_target_row = col("row_id") == ids[2]
    predictions = set()
    for level in ("Clinic", "HCIII", "Hospital"):
        stated_level = when(is_target_row, level).otherwise(col("health_center_level"))
        predicted_df = predict_levels(
            df.withColumn("health_center_level", stated_level)
        )
        predictions.add(predicted_df.where(is_target_row).first()[2:])
    assert len(predictions) == 1


def test_imputation_halves_mae_of_median_baseline(spark, medium):
    rows = QUERIES["impute_enrolment"](spark, medium.folder).collect()
    assert {row[:5] for row in rows} == {
        (*row[:4], row[7]) for row in schools.current_enrolment(medium)
    }
    assert all(
        row.estimate >= 0 and row.imputed == (row.learners is None) for row in rows
    )
    observed_rows = [row for row in rows if not row.imputed]
    median_learners = median(row.learners for row in observed_rows)
    mae = mean(abs(row.estimate - row.learners) for row in observed_rows)
    assert mae <= 0.5 * mean(
        abs(median_learners - row.learners) for row in observed_rows
    )


def test_estimate_is_independent_of_own_observed_value(spark):
    other_rows = [
        ("Abo", f"school-{school}", year, gender, 20 * school + year % 7)
        for school in range(12)
        for year in range(2018, 2023)
        for gender in ("boys", "girls")
    ] + [("Abo", "odd", 21, "boys", -5), ("Abo", "odd", 2**31 - 1, "girls", None)]

    def get_estimate(learners):
        target_row = ("Abo", "school-3", 2023, "boys", learners)
        enrolment_df = spark.createDataFrame(
            [target_row, *other_rows], CURRENT_ENROLMENT_SCHEMA
        )
        return impute(enrolment_df).where("year = 2023").first().estimate

    assert (
        get_estimate(60)
        == get_estimate(6000)
        == get_estimate(None)
        == pytest.approx(64, rel=0.2)
    )


def test_single_observation_gets_null_estimate(spark):
    rows = [("Abo", "a", 2020, "boys", 100), ("Kel", "b", 2020, "boys", None)]
    estimates = [
        row[-1]
        for row in collect_sorted_rows(
            impute(spark.createDataFrame(rows, CURRENT_ENROLMENT_SCHEMA))
        )
    ]
    assert estimates == [None, pytest.approx(100, rel=0.01)]
