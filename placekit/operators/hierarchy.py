"""The place hierarchy in its nested exchange format and flat storage and processing format.

A *tree* has one row per district, with descendants in nested arrays. *Nodes* have one
row per place, with its ``code`` and three path arrays from the district down to
the place itself: ``position`` (district number, then 1-based child positions), ``ids``
and ``names``. Positions uniquely identify nodes, and sorting by them gives document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_substr,
    size,
    substr,
    transform,
    try_element_at,
)

from placekit.functions.places import LEVELS, level_name
from placekit.functions.text import Text, blank_if_null, built_once, slug
from placekit.operators.frames import aggregate
from placekit.operators.lookup import Lookup

DEPTH = len(LEVELS)
CHILD_LISTS = ("subcounties", "parishes", "villages")
POSITION_COLUMNS = ("district_no", "subcounty_pos", "parish_pos", "village_pos")
NODE_COLUMNS = ("position", "ids", "names", "code")
# The prefix for each level in codes (D01S02P03V04); ids start with the lowercase letter.
LEVEL_LETTERS = "DSPV"


@built_once
def own(path: Text) -> Column:
    """Return the last element of a path, which belongs to the node itself."""
    return try_element_at(path, lit(-1))


@built_once
def above(path: Text) -> Column:
    """Return the parent path, which is empty for a district."""
    return F.slice(path, 1, size(path) - 1)


def level_letter(depth: Column) -> Column:
    """Return the code prefix for the level at the given 1-based depth."""
    return substr(lit(LEVEL_LETTERS), depth, lit(1))


@built_once
def standard_id(names: Text) -> Column:
    """Build an id such as 'p-abo-lek-mir' from a name path, treating null names as ''."""
    slugs = transform(names, lambda name: blank_if_null(slug(name)))
    return concat_ws("-", lower(level_letter(size(names))), slugs)


@built_once
def standard_ids(names: Text) -> Column:
    """Return the :func:`standard_id` of a node and each of its ancestors."""
    return transform(names, lambda _, i: standard_id(F.slice(names, 1, i + 1)))


def flatten(tree: DataFrame) -> DataFrame:
    """Flatten a tree into nodes, with ``codes`` and ``fanouts`` (child counts) along each path.

    Each child array is exploded with a leading placeholder for the parent
    itself, so one scan yields all four levels.
    """
    df = tree.selectExpr("district_no AS position0", "struct(*) AS node")
    for depth, child_field in enumerate((*CHILD_LISTS, None)):
        fanout = f"coalesce(array_size(node.{child_field}), 0)" if child_field else "0"
        df = df.selectExpr(
            "*",
            *(f"node.{field} AS {field}s{depth}" for field in ("id", "name", "code")),
            f"{fanout} AS fanouts{depth}",
        )
        if child_field:
            explode_expr = f"posexplode_outer(array_prepend(node.{child_field}, NULL))"
            df = df.selectExpr(
                "* EXCEPT (node)", f"{explode_expr} AS (position{depth + 1}, node)"
            )
    length = " + ".join(
        ["1", *(f"if(position{depth} > 0, 1, 0)" for depth in range(1, DEPTH))]
    )
    path_exprs = (
        f"slice(array({', '.join(f'{path}{depth}' for depth in range(DEPTH))}), 1, {length}) {path}"
        for path in ("position", "ids", "names", "codes", "fanouts")
    )
    return df.selectExpr(*path_exprs).withColumn("code", own("codes"))


def with_fanouts(nodes: DataFrame) -> DataFrame:
    """Add the ``fanouts`` column (see :func:`flatten`) if it is missing."""
    if "fanouts" in nodes.columns:
        return nodes
    child_counts = Lookup(nodes.groupBy(above("position")).count().toDF("key", "value"))
    counted = child_counts.along_path(nodes, "position", DEPTH, "fanouts")
    return counted.withColumn(
        "fanouts", expr("transform(fanouts, n -> int(coalesce(n, 0)))")
    )


def leaves(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have no children."""
    parents = nodes.select(above("position").alias("position")).distinct()
    return nodes.join(parents, "position", "left_anti")


def nest_nodes(nodes: DataFrame) -> DataFrame:
    """Build a nested tree from flat nodes, ordering siblings by position.

    Each district becomes one row, so a single shuffle by district covers all three levels.
    """
    df = nodes.selectExpr(
        "position[0] AS district_no",
        "position",
        "struct(element_at(ids, -1) AS id, element_at(names, -1) AS name, code) AS node",
    ).repartition("district_no")
    for depth, child_field in reversed(list(enumerate(CHILD_LISTS, start=1))):
        # Higher-level nodes pass through as single-row groups and get their children later.
        keyed = df.selectExpr(
            "district_no",
            f"slice(position, 1, {depth}) position",
            f"get(position, {depth}) at",
            "node",
        )
        grouped = aggregate(
            keyed,
            ["district_no", "position"],
            expr("first(node) FILTER (WHERE at IS NULL) AS parent"),
            expr(
                "sort_array(collect_list(struct(at, node)) FILTER (WHERE at > 0)) AS children"
            ),
        )
        node = f"struct(parent.id, parent.name, parent.code, children.node AS {child_field}) AS node"
        df = grouped.selectExpr("district_no", "position", node)
    return df.select("district_no", "node.*")


def describe_nodes(nodes: DataFrame, *extra_cols: Text) -> DataFrame:
    """Format nodes for display: four position columns, level, id, name, code and ``extra_cols``."""
    return nodes.select(
        get("position", 0).alias(POSITION_COLUMNS[0]),
        *(
            expr(f"int(coalesce(get(position, {depth}), 0)) AS {name}")
            for depth, name in enumerate(POSITION_COLUMNS[1:], start=1)
        ),
        level_name(size("position")).alias("level"),
        own("ids").alias("id"),
        own("names").alias("name"),
        "code",
        *extra_cols,
    )


def with_parent_code(nodes: DataFrame) -> DataFrame:
    """Add ``parent_code``, assuming each code is prefixed by its parent's; null for districts."""
    return nodes.withColumn(
        "parent_code", regexp_substr("code", lit(r"\A.+(?=[A-Z][0-9]+\z)"))
    )
