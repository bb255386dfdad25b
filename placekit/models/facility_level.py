"""Predict a health facility's level from its services and staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    concat,
    equal_null,
    expr,
    get,
    least,
    lit,
    log1p,
    lower,
    transform,
    when,
)

from placekit.functions.facilities import facility_level
from placekit.functions.text import lookup_value, number, trim
from placekit.models.naive_bayes import BINS, with_class_probabilities
from placekit.operators.frames import checkpoint
from placekit.sources.schemas import SERVICE_COLUMNS, STAFF_COLUMNS

FACILITY_LEVELS = ("CLINIC", "HCII", "HCIII", "HCIV", "HOSPITAL")


def _answer_bin(text: Column) -> Column:
    answers = {"no": 0, "yes": 1}
    exact_matches = (
        when(text == answer.capitalize(), value) for answer, value in answers.items()
    )
    normalized_matches = (
        when(lower(trim(text)) == answer, value) for answer, value in answers.items()
    )
    return coalesce(*exact_matches, *normalized_matches)


def _staff_bin(count: Column) -> Column:
    """Bin a staff count on a log scale, so that small counts each get their own bin."""
    return when(count >= 0, least(log1p(count) * 3, lit(BINS - 1)).cast("int"))


def predict_levels(rows: DataFrame) -> DataFrame:
    """Return each row's ``stated_level`` and leave-one-out ``predicted_level``."""
    stated_level = lookup_value(
        facility_level("health_center_level"), {name: name for name in FACILITY_LEVELS}
    )
    bins = concat(
        transform(array(*SERVICE_COLUMNS), _answer_bin),
        transform(
            transform(array(*STAFF_COLUMNS), lambda text: number(text)), _staff_bin
        ),
    )
    levels = lit(list(FACILITY_LEVELS))
    one_hot_label = transform(
        levels, lambda level: equal_null(level, "stated_level").cast("int")
    )
    features_df = checkpoint(
        rows.select("row_id", stated_level.alias("stated_level"), bins.alias("bins"))
    )
    scored = with_class_probabilities(
        features_df.withColumn("votes", one_hot_label),
        features=len(SERVICE_COLUMNS) + len(STAFF_COLUMNS),
        classes=len(FACILITY_LEVELS),
        calibrate_by="row_id",
    )
    best_position = array_position("chances", array_max("chances")).cast("int")
    return scored.select(
        "row_id",
        "stated_level",
        get(levels, best_position - 1).alias("predicted_level"),
        array_max("chances").alias("confidence"),
    )


def accuracy_per_level(predictions: DataFrame) -> DataFrame:
    """Compute the record count and prediction accuracy for each stated level."""
    return (
        predictions.where("stated_level IS NOT NULL")
        .groupBy("stated_level")
        .agg(
            expr("count(*) AS records"),
            expr("avg(int(stated_level <=> predicted_level)) accuracy"),
        )
    )
