"""Compute connected components from an edge list of integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from placekit.llm.frames import salted_join, stage
from placekit.llm.workers import map_batches
from placekit.session import get_max_task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id reachable from it.

    Edges are (``node``, ``parent``) pairs with ``parent < node``. A component's minimum node may be
    omitted from the result. If the edge count fits in one task, the graph is resolved there. Larger
    graphs are contracted with large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    edges = stage(edges.select("node", "parent").distinct())
    if edges.count() <= get_max_task_rows(edges.sparkSession):
        return stage(
            map_batches(
                edges.coalesce(1),
                _resolve_local_components,
                "node long, component long",
            )
        )
    while True:
        nodes = _min_parents(edges)
        if nodes.where("lowest < end AND size > 1").isEmpty():
            return edges.withColumnRenamed("parent", "component")
        large_star = salted_join(
            edges.withColumn("end", col("parent")), nodes, "end", "size", "node"
        )
        edges = stage(large_star.selectExpr("node", "lowest AS parent").distinct())
        nodes = _min_parents(edges)
        small_star = salted_join(
            edges.withColumn("end", col("node")), nodes, "end", "size", "parent"
        )
        small_star = small_star.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = stage(small_star.distinct())


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum reachable node id for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return each ``end`` node's degree (``size``) and the ``lowest`` of itself and its parents."""
    endpoints = edges.select(explode(array("node", "parent")).alias("end"), "parent")
    aggregations = F.min("parent").alias("lowest"), count("*").alias("size")
    return stage(endpoints.groupBy("end").agg(*aggregations))


def _resolve_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(
            np.concatenate(edges, axis=1).ravel(), return_inverse=True
        )
        roots = find_component_roots(*endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
