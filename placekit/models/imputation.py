"""Estimate school enrolment by year and gender, holding out the value being estimated.

The baseline is the school's median in nearby years, falling back to the school mean and then
the global mean. A linear model adjusts it using the other gender, the previous and next years,
and the overall trend. The model works on a log scale so that large and small schools are
comparable, and each school is adjusted by a model fitted on other schools.

Logs are stored as integers in units of 1/256, which keeps sums exact and runs deterministic.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from placekit.operators.enrolment import SCHOOL_KEY, SCHOOL_YEAR_KEY
from placekit.operators.frames import compute_once, materialize_with_metrics

_LOG_SCALE = 256
_NEARBY_YEARS = 6
_FOLDS = 5
# Larger deviations are treated as data entry errors and clipped to this value.
_MAX_DEVIATION = _LOG_SCALE // 2


def _clipped_deviation(log_sql: str) -> str:
    return f"greatest(-{_MAX_DEVIATION}, least({_MAX_DEVIATION}, coalesce({log_sql} - typical, 0)))"


def _neighbour_deviation(condition: str) -> str:
    return _clipped_deviation(f"get(filter(others, other -> {condition}), 0).log")


_FEATURES = (
    _neighbour_deviation("other.year = year"),
    _neighbour_deviation("other.year = year - 1L AND other.gender = gender"),
    _neighbour_deviation("other.year = year + 1L AND other.gender = gender"),
    "16 * aggregate(others, 0L, (gap, other) -> gap + year - other.year) div (size(others) + 1)",
    "if(gender = 'boys', 16, -16)",
)


def impute(enrolment: DataFrame) -> DataFrame:
    """Add an ``estimate`` to each current record and flag null ``learners`` as ``imputed``."""
    features_df, metrics = materialize_with_metrics(
        _build_features(enrolment), logs=F.sum("log"), known=count("log")
    )
    weights = lit(_fit(features_df))[col("fold")]
    correction = sum(weights[i] * col(f"x{i}") for i in range(len(_FEATURES)))
    leave_one_out_mean = try_divide(
        metrics["logs"] - expr("coalesce(log, 0)"),
        metrics["known"] - expr("nvl2(log, 1, 0)"),
    )
    log_estimate = coalesce("typical", leave_one_out_mean) + correction
    return features_df.select(
        *SCHOOL_YEAR_KEY,
        "gender",
        "learners",
        isnull("learners").alias("imputed"),
        when(log_estimate > 0, expm1(log_estimate / _LOG_SCALE))
        .when(log_estimate <= 0, 0.0)
        .alias("estimate"),
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the held-out estimates against the reported values."""
    return estimates.selectExpr(
        "count(learners) AS figures",
        "avg(abs(estimate - learners)) AS mean_absolute_error",
        "avg(learners) AS mean_learners",
    )


def _build_features(enrolment: DataFrame) -> DataFrame:
    """Compute each record's ``log``, ``fold``, leave-one-out baseline (``typical``) and features."""
    # A school has at most two current records per year, so the window partitions stay small.
    school_window = Window.partitionBy(*SCHOOL_KEY)
    nearby_window = school_window.orderBy(col("year").cast("bigint")).rangeBetween(
        -_NEARBY_YEARS, _NEARBY_YEARS
    )
    log_enrolment = enrolment.selectExpr(
        *SCHOOL_YEAR_KEY,
        "gender",
        "learners",
        f"nvl2(learners, bigint(rint({_LOG_SCALE} * log1p(greatest(learners, 0)))), NULL) AS log",
    )
    observations = collect_list(expr("nvl2(log, struct(log, year, gender), NULL)"))
    windowed = log_enrolment.withColumns(
        {
            "around": observations.over(nearby_window),
            "school_sum": F.sum("log").over(school_window),
            "school_count": count("log").over(school_window),
        }
    )
    neighbours_sql = "sort_array(filter(around, other -> other.year != year OR other.gender != gender))"
    baseline_sql = """coalesce(
        (get(others, int((size(others) - 1) / 2)).log
            + get(others, int(size(others) / 2)).log) div 2,
        (school_sum - coalesce(log, 0)) div nullif(school_count - nvl2(log, 1, 0), 0))"""
    with_baseline = compute_once(windowed, {"others": expr(neighbours_sql)}).withColumn(
        "typical", expr(baseline_sql)
    )
    return with_baseline.selectExpr(
        *log_enrolment.columns,
        "typical",
        f"int(pmod(xxhash64({', '.join(SCHOOL_KEY)}), {_FOLDS})) AS fold",
        *(f"{feature} AS x{i}" for i, feature in enumerate(_FEATURES)),
    )


def _fit(features_df: DataFrame) -> list[list[float]]:
    """Fit ridge regression weights for each fold, training on all other folds.

    A single aggregation computes each fold's normal equations as a fixed-size matrix.
    """
    feature_cols = [f"x{i}" for i in range(len(_FEATURES))]
    products = (
        f"sum({left} * {right})"
        for left, right in product(feature_cols, [*feature_cols, "target"])
    )
    per_fold = (
        features_df.dropna(subset=["log", "typical"])
        .withColumn("target", expr(_clipped_deviation("log")))
        .groupBy("fold")
        .agg(expr(f"array({', '.join(products)}) AS sums"))
    )
    sums = np.zeros((_FOLDS, len(feature_cols), len(feature_cols) + 1), dtype=np.int64)
    for fold, values in per_fold.collect():
        sums[fold] = np.reshape(values, sums.shape[1:])
    ridge_penalty = _MAX_DEVIATION**2 * np.eye(len(feature_cols))
    return [
        np.linalg.solve(train_sums[:, :-1] + ridge_penalty, train_sums[:, -1]).tolist()
        for train_sums in sums.sum(axis=0) - sums
    ]
