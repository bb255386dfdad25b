"""Naive Bayes over binned features, in which no row's own label counts for its prediction.

The model is nothing but counts, so one aggregation trains it, reruns agree exactly, and
leaving a row out is a subtraction instead of training again.
"""

from __future__ import annotations

import json
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    col,
    element_at,
    expr,
    from_json,
    lit,
    log,
    pmod,
    posexplode,
    transform,
)

# Every feature takes the values 0 to BINS - 1, or null if it is unknown.
BINS = 16
_SMOOTHING = 0.5
# The factors from which calibration chooses the one that damps the evidence best.
_DAMPING_FACTORS = (1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12)


def with_class_probabilities(
    rows: DataFrame, features: int, classes: int, calibrate_by: str | None = None
) -> DataFrame:
    """Add ``chances``, one per class; null if there is nothing else to learn from.

    ``bins`` holds a row's feature values. ``votes`` says how often the row was labelled
    with each class, so it is all zeros for an unlabelled row. Unknown features are ignored.

    Related features repeat each other's evidence, which makes the chances too extreme. Given
    the id column ``calibrate_by``, the rows are halved by its hash, and the evidence in each
    half is damped by the factor that does best in a model of the other half alone. That never
    changes which class is the likeliest.
    """
    half = pmod(F.hash(calibrate_by), lit(2)) if calibrate_by else lit(0)
    rows = rows.withColumn("_half", half)
    counts = _count(rows, features, classes)
    damping = "1D"
    if calibrate_by:
        within_half = rows.withColumn("_logs", _log_weights(counts, col("_half")))
        losses = (
            within_half.groupBy("_half")
            .agg(*map(_log_loss, _DAMPING_FACTORS))
            .fillna(0)
            .collect()
        )
        best = {
            half: min(zip(totals, _DAMPING_FACTORS), key=itemgetter(0))[1]
            for half, *totals in losses
        }
        damping = f"if(_half = 0, {best.get(1, 1)}D, {best.get(0, 1)}D)"
    scored = rows.withColumn(
        "_logs", _log_weights(counts.sum(axis=0, keepdims=True), lit(0))
    )
    return scored.withColumn("chances", expr(_probabilities_sql(damping))).drop(
        "_logs", "_half"
    )


def _log_weights(counts: np.ndarray, model: Column) -> Column:
    """Each class's log weight under one of the models in ``counts``, less the row's own votes."""
    alike = _array_literal(counts)[model]
    known = _array_literal(counts.sum(axis=3))[model]

    def log_weight(votes: Column, label: Column) -> Column:
        def evidence(value: Column, feature: Column) -> Column:
            others = alike[label][feature][value] - votes + _SMOOTHING
            return log(others / (known[label][feature] - votes + _SMOOTHING * BINS))

        # The logarithm of 0 is null, which rules out a class without other examples.
        prior = log(element_at(known[label], -1) - votes)
        return aggregate(
            array_compact(transform("bins", evidence)), prior, lambda a, b: a + b
        )

    return transform("votes", log_weight)


def _probabilities_sql(damping: str) -> str:
    odds = f"transform(_logs, weight -> nvl(exp({damping} * (weight - array_max(_logs))), 0))"
    return f"""transform(array({odds}), odds -> aggregate(odds, 0D, (sum, one) -> sum + one,
        sum -> if(sum > 0, transform(odds, one -> one / sum), NULL)))[0]"""


def _log_loss(damping: float) -> Column:
    """The total loss on the labels, in whole thousandths so that every run sums it alike."""
    chance = f"{_probabilities_sql(f'{damping}D')}[int(array_position(votes, array_max(votes))) - 1]"
    return expr(f"sum(bigint(-1000 * array_max(votes) * ln(greatest({chance}, 1e-9))))")


def _count(rows: DataFrame, features: int, classes: int) -> np.ndarray:
    """Votes per half, class, feature and bin. An extra, constant feature counts the class."""
    labelled = rows.select("_half", "bins", posexplode("votes").alias("label", "votes"))
    cells = labelled.where("votes > 0").select(
        "_half",
        "label",
        "votes",
        posexplode(array_append("bins", 0)).alias("feature", "bin"),
    )
    table = (
        cells.where("bin IS NOT NULL")
        .groupBy("_half", "label", "feature", "bin")
        .sum("votes")
    )
    counts = np.zeros((2, classes, features + 1, BINS), np.int64)
    for *cell, votes in table.collect():
        counts[tuple(cell)] = votes
    return counts


def _array_literal(table: np.ndarray) -> Column:
    nested = "array<" * table.ndim + "bigint" + ">" * table.ndim
    return from_json(lit(json.dumps(table.tolist())), nested)
