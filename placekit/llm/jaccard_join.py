"""Self-join documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. An LSH forest generates candidate pairs from the distinct
texts, and each pair is verified once against the full shingle sets. Links are counted and merged
into components inside the verification tasks, so a cluster of near-duplicates is never materialized
as a table of pairs. When only the clusters are needed, already connected texts need not be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from placekit.llm.arrays import sizes_to_offsets, row_numbers, run_offsets
from placekit.llm.buckets import (
    Tiles,
    compare_in_tiles,
    explode_oversized_cells,
    assign_all_pairs_blocks,
    assign_first_pass_blocks,
    assign_open_item_blocks,
    assign_cells,
)
from placekit.llm.components import connected_components, find_component_roots
from placekit.llm.frames import salted_join, stage, text_or_empty, row_struct
from placekit.llm.lsh_forest import LABELS_TYPE, TREE_MASK, Forest
from placekit.llm.workers import make_text_udf

_SHINGLE_BATCH_SIZE = 2048


def jaccard_classes(
    documents: DataFrame, forest: Forest = Forest(), block_texts: int = 768
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``links`` and ``is_first`` for each input row.

    ``links`` counts the other rows whose text meets the similarity threshold. A class is a connected
    component of the link graph. Its first (canonical) document has the lowest id (nulls last, ties
    broken by text digest), and that id becomes the ``class_id``. Null text is treated as empty, and
    texts without words are duplicates of each other. Texts are compared in full. Duplicate rows are
    linked and get identical results. Other columns are ignored, and empty input gives empty output.
    Ids must be integers. ``block_texts`` only affects task size.
    """
    rows = documents.select(_doc_id(), _digest())
    clusters = _cluster_texts(
        documents,
        forest,
        block_texts,
        lambda texts: _find_links(assign_all_pairs_blocks(texts), forest),
    )
    return salted_join(rows, clusters, "digest", "copies", "doc_id").select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "links",
        (col("first") == _document_key(col("doc_id"), col("digest"))).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, forest: Forest = Forest(), block_texts: int = 768
) -> DataFrame:
    """Keep the canonical row of each :func:`jaccard_classes` cluster, with all its columns."""
    find_links = partial(_find_spanning_links, forest=forest, block_texts=block_texts)
    clusters = _cluster_texts(documents, forest, block_texts, find_links)
    # A single-column join key lets the join reuse the deduplication shuffle.
    join_key = expr("concat(digest, binary(concat_ws('', string(doc_id)))) AS key")
    canonical_keys = (
        clusters.where("digest = first.digest").select("first.*").select(join_key)
    )
    rows = documents.select(row_struct(), _doc_id(), _digest()).select("row", join_key)
    return rows.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _digest() -> Column:
    """Return a non-nullable text digest, so joins do not rehash the text for a null check."""
    return coalesce(unhex(md5(text_or_empty())), lit(b"")).alias("digest")


def _document_key(doc_id: Column, digest: Column) -> Column:
    """Build a key that identifies a document and sorts a cluster's canonical document first."""
    is_null_id = doc_id.isNull().alias("unnamed")
    return struct(is_null_id, doc_id.alias("doc_id"), digest.alias("digest"))


def _cluster_texts(
    documents: DataFrame,
    forest: Forest,
    block_texts: int,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``digest``, ``copies``, ``links`` found and canonical key ``first`` per distinct text."""
    rows = documents.select(_doc_id(), _digest(), text_or_empty().alias("text"))
    texts = _distinct_texts(rows, forest)
    bucket_members = forest.buckets(texts).withColumn("indexed", lit(True))
    doc_key = _document_key(col("doc_id"), col("digest")).alias("own")
    texts = texts.select("node", "digest", "copies", doc_key)
    candidates = assign_cells(bucket_members, block_texts).join(texts, "node")
    candidates = candidates.join(
        rows.drop("doc_id").dropDuplicates(["digest"]), "digest"
    )
    links = find_links(candidates.select("node", "seats", "copies", "text"))
    linked_nodes = stage(
        _merge_components(links).join(texts.select("node", "own"), "node")
    )
    components = linked_nodes.groupBy("component").agg(
        F.min("own").alias("first"), count("*").alias("size")
    )
    linked_nodes = salted_join(
        linked_nodes.drop("own"), stage(components), "component", "size", "node"
    )
    return stage(
        texts.join(linked_nodes, "node", "left").selectExpr(
            "digest",
            "copies",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(first, own) AS first",
        )
    )


def _distinct_texts(rows: DataFrame, forest: Forest) -> DataFrame:
    labels_udf = make_text_udf(rows.sparkSession, forest.labels, LABELS_TYPE)
    labelled_rows = rows.withColumns(
        {"length": length("text"), "labels": labels_udf("text")}
    )
    texts = labelled_rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("length").alias("length"),
        first("labels").alias("labels"),
    )
    return stage(texts.withColumn("node", monotonically_increasing_id()))


def _find_links(blocked_rows: DataFrame, forest: Forest) -> DataFrame:
    verify = partial(_verify_candidates, forest=forest)
    schema = "node long, links long, root long"
    return compare_in_tiles(blocked_rows, verify, schema, "seats", "copies", "text")


def _find_spanning_links(
    candidates: DataFrame, forest: Forest, block_texts: int
) -> DataFrame:
    """Find links that span the full graph's components, avoiding all-pairs checks in large clusters.

    Texts that the first pass places in an oversized cell's largest component need no further
    comparison with each other in that cell.
    """
    candidates = stage(candidates)
    links = _find_links(assign_first_pass_blocks(candidates), forest)
    oversized = explode_oversized_cells(candidates)
    if oversized.isEmpty():
        return links
    links = stage(links)
    oversized = stage(
        oversized.join(_merge_components(links).drop("links"), "node", "left")
    )
    component_sizes = oversized.groupBy(
        "cell", coalesce("component", "node").alias("component")
    ).count()
    largest_components = component_sizes.groupBy("cell").agg(
        expr("max(struct(count, component)).component AS largest"),
        F.sum("count").alias("size"),
    )
    oversized = salted_join(
        oversized, stage(largest_components), "cell", "size", "node"
    )
    oversized = oversized.withColumn(
        "is_open", coalesce("component", "node") != col("largest")
    )
    return links.union(
        _find_links(
            assign_open_item_blocks(oversized, length("text"), block_texts), forest
        )
    )


def _merge_components(links: DataFrame) -> DataFrame:
    """Sum each node's ``links`` and merge its local components across tiles."""
    nodes = stage(
        links.groupBy("node").agg(
            F.sum("links").alias("links"),
            F.min("root").alias("parent"),
            collect_set("root").alias("roots"),
        )
    )
    root_edges = nodes.select(explode("roots").alias("node"), "parent").where(
        "node != parent"
    )
    components = connected_components(root_edges).withColumnRenamed("node", "parent")
    components = stage(components.join(nodes.groupBy("parent").count(), "parent"))
    nodes = salted_join(
        nodes.drop("roots"), components, "parent", "count", "node", "left"
    )
    return nodes.selectExpr("node", "links", "coalesce(component, parent) AS component")


def _verify_candidates(tiles: Tiles, forest: Forest) -> dict:
    """Return each linked node's link count and local component root (lowest node), per tile."""
    rows = tiles.rows
    nodes, copies, block, low, high, cell = (
        rows[name].to_numpy()
        for name in ("node", "copies", "block", "low", "high", "cell")
    )
    buckets, is_in_cell = _buckets_by_tree(rows["seats"], cell, forest.trees)
    link_counts = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    for start, end in pairwise(tiles.offsets):
        tile = start + np.argsort(nodes[start:end])
        left = tile[block[tile] == low[start]]
        right = tile[block[tile] == high[start]]
        is_candidate = _is_first_shared_cell(
            buckets[left], buckets[right], is_in_cell[left]
        )
        if low[start] == high[start]:
            is_candidate = np.triu(is_candidate, 1)
        src, dst = np.nonzero(is_candidate)
        if not len(src):
            continue
        tile = tile[
            np.isin(tile, left[is_candidate.any(1)])
            | np.isin(tile, right[is_candidate.any(0)])
        ]
        src = np.searchsorted(nodes[tile], nodes[left])[src]
        dst = np.searchsorted(nodes[tile], nodes[right])[dst]
        shared_counts = _count_shared_shingles(
            *forest.shingles(rows["text"].take(tile))
        )
        intersection = shared_counts[src, dst]
        sizes = shared_counts.diagonal()
        is_link = (
            intersection / (sizes[src] + sizes[dst] - intersection) >= forest.threshold
        )
        src, dst = src[is_link], dst[is_link]
        np.add.at(link_counts, tile[src], copies[tile[dst]])
        np.add.at(link_counts, tile[dst], copies[tile[src]])
        roots[tile] = nodes[tile[find_component_roots(src, dst, len(tile))]]
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "links": link_counts[is_linked],
        "root": roots[is_linked],
    }


def _buckets_by_tree(
    memberships: pa.Array, cell: np.ndarray, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bucket per tree (-1 if none) and a mask of the buckets in this cell."""
    row = row_numbers(sizes_to_offsets(memberships.value_lengths().to_numpy()))
    memberships = memberships.flatten()
    bucket = memberships.field("bucket").to_numpy()
    buckets = np.full((len(cell), num_trees), -1)
    is_in_cell = np.zeros((len(cell), num_trees), bool)
    buckets[row, bucket & TREE_MASK] = bucket
    is_in_cell[row, bucket & TREE_MASK] = (
        memberships.field("cell").to_numpy() == cell[row]
    )
    return buckets, is_in_cell


def _is_first_shared_cell(
    left: np.ndarray, right: np.ndarray, is_in_cell: np.ndarray
) -> np.ndarray:
    """Flag pairs whose first shared bucket is in this cell, so each is verified exactly once."""
    collides = (left[:, None] == right[None]) & (left != -1)[:, None]
    return collides.any(axis=2) & np.take_along_axis(
        is_in_cell, collides.argmax(axis=2), axis=1
    )


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts using incidence matrix products."""
    num_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = row_numbers(offsets)[order]
    distinct_idx = run_offsets(shingles, text_ids)[:-1]
    shingles = shingles[distinct_idx]
    text_ids = text_ids[distinct_idx]
    sizes = np.bincount(text_ids, minlength=num_texts)
    doc_freq = np.diff(run_offsets(shingles))
    text_ids = text_ids[np.repeat(doc_freq > 1, doc_freq)]
    starts = sizes_to_offsets(doc_freq[doc_freq > 1])
    shared_counts = np.zeros((num_texts, num_texts))
    for batch_start in range(0, len(starts) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = starts[batch_start : batch_start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((num_texts, len(batch_offsets) - 1), np.float32)
        incidence[
            text_ids[batch_offsets[0] : batch_offsets[-1]], row_numbers(batch_offsets)
        ] = 1
        shared_counts += incidence @ incidence.T
    np.fill_diagonal(shared_counts, sizes)
    return shared_counts
