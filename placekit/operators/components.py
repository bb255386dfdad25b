"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_union,
    arrays_overlap,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
)

from placekit.operators.frames import checkpoint, materialize_with_metrics
from placekit.operators.lookup import Lookup, with_group_aggregates

# Scopes with at most this many edges are collected into a single row and resolved locally.
_MAX_LOCAL_EDGES = 256


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has the scope columns and the endpoints ``one`` and ``other``, of any orderable
    type. A node must belong to only one scope. Small scopes are resolved in a single pass;
    only large ones use iterative star contraction.
    """
    edges = checkpoint(edges.where("one != other"))
    edges, metrics = materialize_with_metrics(
        with_group_aggregates(
            edges, scope, (count("*") > _MAX_LOCAL_EDGES).alias("is_large")
        ),
        large=count_if("is_large"),
    )
    local_df = _local_components(edges.where("NOT is_large"), scope)
    return (
        local_df.unionByName(_contract_to_stars(edges.where("is_large")))
        if metrics["large"]
        else local_df
    )


def _local_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    def merge_edge(groups: Column, edge: Column) -> Column:
        overlapping = F.filter(groups, lambda group: arrays_overlap(group, edge))
        disjoint = F.filter(groups, lambda group: ~arrays_overlap(group, edge))
        return concat(disjoint, array(array_union(flatten(overlapping), edge)))

    edge_lists = edges.groupBy(*scope).agg(
        collect_list(array("one", "other")).alias("links")
    )
    empty_groups = array().cast(edge_lists.schema["links"].dataType.simpleString())
    groups = edge_lists.select(
        explode(aggregate("links", empty_groups, merge_edge)).alias("nodes")
    )
    groups = groups.withColumn("component", array_min("nodes"))
    return groups.select(explode("nodes").alias("node"), "component")


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    number of edges never grows, and a path of n nodes takes about log n iterations.
    """
    edges = checkpoint(
        input_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_forest_of_stars(edges):
        large_star_edges = checkpoint(
            _with_lowest_parent(edges, of="parent")
            .selectExpr("node", "coalesce(lowest[0], parent) AS parent")
            .distinct()
        )
        edges = checkpoint(
            _with_lowest_parent(large_star_edges, of="node")
            .selectExpr(
                "if(parent = lowest[0], node, parent) AS node", "lowest[0] AS parent"
            )
            .distinct()
        )
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def _with_lowest_parent(edges: DataFrame, of: str) -> DataFrame:
    min_parent_lookup = Lookup(
        edges.groupBy("node").agg(F.min("parent")).toDF("key", "value")
    )
    return min_parent_lookup.probe(edges, [of], "lowest")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("child")
    )
    return degrees.where("child AND edges > 1").isEmpty()
