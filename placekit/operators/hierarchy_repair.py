"""Detect and repair data quality issues in a hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    equal_null,
    explode,
    inline,
    length,
    lit,
    min_by,
    size,
    startswith,
    substr,
    try_element_at,
)

from placekit.functions.checks import collect_findings
from placekit.functions.places import LEVELS, level_name
from placekit.functions.text import blank_if_null, matches
from placekit.operators.frames import aggregate
from placekit.operators.hierarchy import (
    DEPTH,
    LEVEL_LETTERS,
    above,
    level_letter,
    own,
    standard_id,
    standard_ids,
    with_fanouts,
)
from placekit.operators.lookup import Lookup, with_group_aggregates
from placekit.operators.ordering import with_row_number


def _sibling_names(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy(
        level_name(size("position")).alias("level"),
        above("position").alias("parent_position"),
        try_element_at("names", lit(-2)).alias("parent_name"),
        blank_if_null(own("names")).alias("name"),
    ).agg(count("*").alias("nodes"))


_IS_DUPLICATE = "nodes > 1 AND level != 'district'"


def duplicate_names(nodes: DataFrame) -> DataFrame:
    """Return names duplicated among siblings, along with the parent's name."""
    return _sibling_names(nodes).where(_IS_DUPLICATE)


def level_summary(nodes: DataFrame) -> DataFrame:
    """Return node and duplicate counts per level, with the overall validation result."""
    level_exprs = (f"""struct(
            '{level}' AS level,
            coalesce(sum(nodes) FILTER (WHERE level = '{level}'), 0) AS nodes,
            count_if(level = '{level}' AND {_IS_DUPLICATE}) AS duplicate_names,
            coalesce(sum(nodes - 1) FILTER (WHERE level = '{level}' AND {_IS_DUPLICATE}), 0)
                AS surplus_nodes)""" for level in LEVELS)
    totals = _sibling_names(nodes).selectExpr(
        f"array({', '.join(level_exprs)}) AS levels",
        f"count_if({_IS_DUPLICATE}) = 0 AS validation_passed",
    )
    return totals.select(inline("levels"), "validation_passed")


def audit_codes(nodes: DataFrame) -> DataFrame:
    """Return one row per flattened node and ``issue``.

    Flags missing or duplicate codes, codes that do not extend the parent's, and non-standard ids.
    """
    counted = with_group_aggregates(
        nodes, ["code"], count("*").alias("_holders"), min_rows=2
    )
    parent_code = try_element_at("codes", lit(-2))
    has_code = length(blank_if_null("code")) > 0
    prefix = concat(parent_code, level_letter(size("position")))
    extends_parent = startswith("code", prefix) & matches(
        substr("code", length(prefix) + 1), r"\A[0-9]{2,}+\z"
    )
    issues = collect_findings(
        {
            "no_code": ~has_code,
            "code_reused": has_code & (col("_holders") > 1),
            "code_outside_parent": has_code & (parent_code != "") & ~extends_parent,
            "id_not_standard": ~equal_null(own("ids"), standard_id("names")),
        }
    )
    return counted.withColumn("issue", explode(issues)).drop("_holders")


def merge_duplicates(nodes: DataFrame) -> DataFrame:
    """Merge same-named siblings below district level and assign standard ids to all nodes.

    The merged node keeps the code of the duplicate with the most children. Ties prefer
    a legacy id, then the earliest position. Their children are concatenated in that order.

    A node's rank and its position in the merged child list depend only on its own path, so
    all levels merge in a single aggregation keyed by name path.
    """
    sort_keys = f"""transform(ids, (id, at) -> array(
        -fanouts[at],
        if(startswith(id, substr('{LEVEL_LETTERS.lower()}', at + 1, 1) || '-'), 1L, 0L)))"""
    ranked = with_fanouts(nodes).selectExpr(
        "concat(array(string(position[0])), transform(names, name -> coalesce(name, ''))) AS path",
        f"concat(flatten(reverse({sort_keys})), position) AS rank",
        "code",
    )
    merged = aggregate(
        ranked,
        ["path"],
        min_by("code", "rank").alias("code"),
        F.min(F.slice("rank", 3, 3 * DEPTH)).alias("pooled_order"),
    )
    merged = with_row_number(
        merged.withColumn("parent", above("path")), ["parent"], ["pooled_order"], "at"
    )
    position_lookup = Lookup(merged.selectExpr("path AS key", "at AS value"))
    path_prefixes = [f"slice(path, 1, {depth + 1})" for depth in range(2, DEPTH + 1)]
    positioned = position_lookup.probe(merged, path_prefixes, "places").selectExpr(
        "concat(array(bigint(path[0])), slice(places, 1, size(path) - 2)) AS position",
        f"slice(path, 2, {DEPTH}) AS names",
        "code",
    )
    return positioned.select(
        "position", standard_ids("names").alias("ids"), "names", "code"
    )
