"""Merge partial results for groups of any size using a tree reduction with bounded fan-in."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from placekit.operators.frames import aggregate, materialize_with_metrics


def tree_reduce(
    partials: DataFrame,
    keys: Sequence[str],
    merge: Callable[[Column], Column],
    fan_in: int = 32,
) -> DataFrame:
    """Reduce each group's partial results, indexed from 0 by ``part``, to a single ``value``.

    ``merge`` combines an ordered array of adjacent values into one value of the same type. It
    receives at most ``fan_in`` values at a time, so large groups are merged across many tasks.
    """
    partials, metrics = materialize_with_metrics(
        partials.select(*keys, "part", "value"), last=F.max("part")
    )
    max_part = metrics["last"]
    while max_part:
        siblings = partials.selectExpr(
            *keys, f"part div {fan_in} AS part", "(part, value) AS child"
        )
        values = sort_array(collect_list("child"))["value"].alias("value")
        partials = aggregate(siblings, [*keys, "part"], values)
        partials = partials.withColumn("value", merge(col("value")))
        max_part = max_part // fan_in
    return partials.drop("part")
