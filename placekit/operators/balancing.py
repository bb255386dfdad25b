"""Reconcile population figures so that they add up by sex and by place.

Working top-down through the place hierarchy, each sibling group is fitted to two margins: each
row's share of the parent's total, and the parent's male and female counts. The result is the table
that iterative proportional fitting converges to. With two sexes, it differs from the reported table
by a single factor on every row's male-to-female odds, so only that factor needs to be solved for.

Sibling groups can be arbitrarily large, so their rows are aggregated into narrow log-odds bins
with four moments each. A Taylor series over these moments gives the male count for any factor
to twelve digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    rint,
    size,
    struct,
    when,
)

from placekit.functions.checks import sum_matches_total
from placekit.operators.frames import aggregate, checkpoint, union_all
from placekit.operators.lookup import GROUP_ROWS, GroupSummary
from placekit.operators.population import AREA_KEY

FIGURES = ("male", "female", "total")

_SIBLING_KEY = ["parent", "year"]
# Log odds of 32-bit integers lie within [-23, 23], so a sibling group has under 12,000 bins.
_BINS_PER_UNIT = 256
# Base-2 exponents of the first and last step sizes of the binary search.
_SEARCHED_BITS = (4, -48)
# Relative tolerance above which a figure is reported as changed.
_ROUNDING_TOLERANCE = 1e-9


def repair_totals(areas: DataFrame) -> DataFrame:
    """Add ``status`` and the repaired ``male``, ``female`` and ``total`` to current area rows.

    If one sex is missing, it is derived from the reported total. A row that still lacks a positive
    count for either is 'unusable' and is excluded as both parent and child. A row's weight is its
    reported total, or the sum of both sexes if they differ by more than 1%. A row without a parent
    is an 'anchor' and keeps its weight as its total; the rest are 'fitted'.
    """
    filled = areas.selectExpr(
        "*",
        "coalesce(population_male, bigint(population_total) - population_female) AS _male",
        "coalesce(population_female, bigint(population_total) - population_male) AS _female",
        f"array_compact(array({', '.join(AREA_KEY)})) AS place",
    )
    reported = col("population_total").cast("bigint")
    computed = col("_male") + col("_female")
    is_usable = expr("_male > 0 AND _female > 0")
    prepared = checkpoint(
        filled.withColumns(
            {
                "parent": expr("slice(place, 1, size(place) - 1)"),
                "weight": when(sum_matches_total(reported, computed), reported)
                .otherwise(computed)
                .cast("double"),
                "log_odds": when(is_usable, expr("ln(_male / _female)")),
            }
        )
    )
    usable = prepared.where("log_odds IS NOT NULL")
    levels = [_mark_as_anchors(usable.where("size(place) = 1"))]
    for depth in range(2, len(AREA_KEY) + 1):
        levels.append(_fitted(usable.where(size("place") == depth), levels[-1]))
    unusable = prepared.where("log_odds IS NULL").withColumn("status", lit("unusable"))
    return union_all([*levels, unusable]).select(*areas.columns, "status", *FIGURES)


def changed_figures(repaired: DataFrame) -> DataFrame:
    """Return one row per filled or adjusted ``figure``, with its old and new values."""
    stack_args = ", ".join(f"'{name}', population_{name}, {name}" for name in FIGURES)
    stack_sql = f"stack({len(FIGURES)}, {stack_args}) AS (figure, old_value, new_value)"
    unpivoted = repaired.where("total IS NOT NULL").selectExpr(
        "row_id", *AREA_KEY, "year", stack_sql
    )
    return unpivoted.where(
        f"old_value IS NULL OR abs(old_value / new_value - 1) > {_ROUNDING_TOLERANCE}"
    )


def largest_gap(repaired: DataFrame) -> DataFrame:
    """Return one row with the sibling group count and the largest parent-children discrepancy."""
    areas = repaired.withColumn("place", array_compact(array(*AREA_KEY)))
    child_totals = (
        areas.where("status = 'fitted'")
        .groupBy(expr("slice(place, 1, size(place) - 1) AS place"), "year")
        .agg(*(F.sum(name).alias(f"children_{name}") for name in FIGURES))
    )
    gap = greatest(*(expr(f"abs({name} - children_{name})") for name in FIGURES))
    return child_totals.join(areas, ["place", "year"]).agg(
        count("*").alias("families"),
        coalesce(F.max(gap), lit(0.0)).alias("largest_gap"),
        max_by("row_id", struct(gap, "row_id")).alias("parent_row_id"),
    )


def _mark_as_anchors(areas: DataFrame) -> DataFrame:
    scaled_counts = {
        sex: expr(f"weight * _{sex} / (_male + _female)") for sex in FIGURES[:2]
    }
    return areas.withColumns(
        {"status": lit("anchor"), **scaled_counts, "total": col("weight")}
    )


def _fitted(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Fit children to their repaired parent's margins, and mark those without one as anchors."""
    centre = rint(col("log_odds") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    moments = (
        expr(f"sum(weight * pow(log_odds - centre, {n})) AS m{n}") for n in range(4)
    )
    bins = children.withColumn("centre", centre).groupBy(*_SIBLING_KEY, "centre")
    sibling_groups = aggregate(
        bins.agg(count("*").alias("lines"), *moments),
        _SIBLING_KEY,
        expr(f"sum(lines) AS {GROUP_ROWS}"),
        expr("sum(m0) AS weights"),
        expr("sort_array(collect_list((centre, m0, m1, m2, m3))) AS bins"),
    )
    margins = parents.selectExpr("place AS parent", "year", *FIGURES)
    factors = sibling_groups.join(margins, _SIBLING_KEY).selectExpr(
        *_SIBLING_KEY,
        GROUP_ROWS,
        "total / weights AS _scale",
        f"{_balancing_shift()} AS _shift",
    )
    fitted_exprs = {
        "status": "nvl2(_scale, 'fitted', NULL)",
        "male": "weight * _scale / (1 + exp(-log_odds - _shift))",
        "female": "weight * _scale / (1 + exp(log_odds + _shift))",
        "total": "weight * _scale",
    }
    joined = GroupSummary(factors, _SIBLING_KEY).onto(_mark_as_anchors(children))
    output_cols = {
        name: coalesce(expr(value), name) for name, value in fitted_exprs.items()
    }
    return joined.withColumns(output_cols).drop("_scale", "_shift")


def _balancing_shift() -> str:
    """Return SQL for the log-odds shift that fits a group's ``bins`` to its parent's sex ratio."""
    shares = """named_struct(
        'p', 1 / (1 + exp(-bin.centre - shift)), 'q', 1 / (1 + exp(bin.centre + shift)))"""
    taylor_terms = "bin.m1 + bin.m2 * (s.q - s.p) / 2 + bin.m3 * (1 / 6 - s.p * s.q)"
    bin_residual = (
        f"bin.m0 * (s.p * female - s.q * male) + total * s.p * s.q * ({taylor_terms})"
    )
    total_residual = f"""aggregate(bins, 0D,
        (sum, bin) -> sum + transform(array({shares}), s -> {bin_residual})[0])"""
    return f"""aggregate(sequence{_SEARCHED_BITS}, ln(male / female),
        (shift, bit) -> shift - signum({total_residual}) * pow(2, bit))"""
