"""Queries that apply the models. Each writes an evaluation report on held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekit.models import duplicate_matcher, facility_level, imputation
from placekit.operators.enrolment import current_figures
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.tables import Tables


def learn_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pair of health survey rows is the same facility."""
    tables = Tables(spark, data_dir)
    pairs_df = tables.read("duplicate_labels")
    scored_df = duplicate_matcher.score_pairs(
        pairs_df, tables.spread("health_facilities")
    )
    Workspace.scratch(tables, "learn_duplicate_matcher").publish(
        build_findings_output(
            "duplicate_matcher", duplicate_matcher.precision_and_recall(scored_df)
        )
    )
    return scored_df


def predict_facility_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each health survey row's facility level from its services and staff."""
    tables = Tables(spark, data_dir)
    predictions_df = facility_level.predict_levels(tables.spread("health_facilities"))
    Workspace.scratch(tables, "predict_facility_level").publish(
        build_findings_output(
            "facility_level_accuracy", facility_level.accuracy_per_level(predictions_df)
        )
    )
    return predictions_df


def impute_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every current enrolment figure, including missing values."""
    tables = Tables(spark, data_dir)
    estimates_df = imputation.impute(
        current_figures(tables.spread("enrolment"), tables.rules)
    )
    Workspace.scratch(tables, "impute_enrolment").publish(
        build_findings_output(
            "imputation_error", imputation.held_out_error(estimates_df)
        )
    )
    return estimates_df
