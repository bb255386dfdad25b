"""Partition a vector corpus into regions, so that a query does not have to scan every shard.

Regions are the leaves of a single random-projection tree built on a bounded sample. Each row is
assigned to one region, and queries probe regions nearest first. The probe count is calibrated on
trial queries, whose ground-truth neighbours are computed in one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, xxhash64

from placekit.llm.arrays import sizes_to_offsets, to_lists
from placekit.llm.exact_search import top_k_columns
from placekit.llm.frames import stage
from placekit.llm.projection_trees import Forest, normalized
from placekit.llm.vector_shards import VectorTable, as_matrices
from placekit.llm.workers import map_batches

_VECTORS = "vec_id long, embedding array<double>"


@dataclass(frozen=True)
class Routing:
    """Size limits for the routing tree and the recall target for the probed regions.

    There is about one region per shard, up to ``max_regions``. A region that exceeds the shard
    size, e.g. because of a heavily duplicated vector, spans several shards. The tree is built on a
    sample of ``sampled_per_region`` rows per region.
    """

    max_regions: int = 1024
    sampled_per_region: int = 32
    target_recall: float = 0.98
    trial_queries: int = 128
    seed: int = 0


def route(
    queries: VectorTable, corpus: VectorTable, k: int, routing: Routing = Routing()
) -> tuple[VectorTable, VectorTable]:
    """Replicate each query to the regions it probes, and assign each corpus row to one region.

    Vectors must be nonzero. Each query probes more than ``k`` rows if the corpus has that many.
    """
    num_regions = min(int(corpus.parts.sum()), routing.max_regions)
    if num_regions < 2 or not queries.sizes.any():
        return queries, corpus
    tree = _Tree(
        _sample(corpus, num_regions * routing.sampled_per_region, routing.seed), routing
    )
    assigned = stage(
        map_batches(corpus.rows, tree.file_rows, f"{_VECTORS}, region int")
    )
    corpus = VectorTable(assigned, _sizes(assigned, tree.regions), corpus.part_rows)

    trials = _sample(queries, routing.trial_queries, routing.seed)
    num_probes = _calibrate_probe_count(tree, trials, corpus, k, routing.target_recall)
    plan_probes = partial(
        tree.plan_visits, sizes=corpus.sizes, visits=num_probes, rows=k + 1
    )
    probe_lists = stage(
        map_batches(queries.rows, plan_probes, f"{_VECTORS}, region array<int>")
    )
    probes = probe_lists.withColumn("region", explode("region"))
    return VectorTable(probes, _sizes(probes, tree.regions), queries.part_rows), corpus


class _Tree:
    """The hyperplanes that separate the regions. Dimensions absent from the sample are ignored."""

    def __init__(self, sample: pa.Table, routing: Routing):
        (unit_vectors,) = _to_unit_vectors(sample)
        self._width = unit_vectors.shape[1]
        self._tree = Forest(unit_vectors, 1, routing.sampled_per_region, routing.seed)
        leaves = (leaf for leaf, _ in self._tree.file_away(unit_vectors))
        self._numbers = {leaf[0]: region for region, leaf in enumerate(leaves)}
        self.regions = len(self._numbers)

    def file_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each row to a ``region``."""
        for batch in batches:
            regions = np.empty(len(batch), np.int32)
            for leaf, rows in self._tree.file_away(self._fitted(batch)):
                regions[rows] = self._numbers[leaf[0]]
            yield _with_regions(batch, pa.array(regions))

    def plan_visits(
        self,
        batches: Iterable[pa.RecordBatch],
        sizes: np.ndarray,
        visits: int,
        rows: int,
    ) -> Iterator[pa.RecordBatch]:
        """Build each query's probe list, covering at least ``visits`` regions and ``rows`` rows."""
        for batch in batches:
            probe_lists = []
            for probe_order in self.walks(batch, sizes):
                probe_lists.append(probes := [])
                for region in probe_order:
                    probes.append(region)
                    if len(probes) >= visits and sizes[probes].sum() >= rows:
                        break
            regions = np.concatenate(probe_lists).astype(np.int32)
            yield _with_regions(
                batch, to_lists(regions, sizes_to_offsets(list(map(len, probe_lists))))
            )

    def walks(
        self, rows: pa.Table | pa.RecordBatch, sizes: np.ndarray
    ) -> Iterator[Iterator[int]]:
        """For each row in id order, yield an iterator over the non-empty regions, nearest first."""
        for unit_vector in self._fitted(rows):
            regions = (
                self._numbers[leaf[0]] for leaf in self._tree.leaves(unit_vector)
            )
            yield (region for region in regions if sizes[region])

    def _fitted(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        unit_vectors = _to_unit_vectors(rows)[0][:, : self._width]
        return np.pad(unit_vectors, [(0, 0), (0, self._width - unit_vectors.shape[1])])


def _to_unit_vectors(*tables: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [normalized(vectors.matrix)[2] for vectors in as_matrices(*tables)]


def _with_regions(batch: pa.RecordBatch, regions: pa.Array) -> pa.RecordBatch:
    return (
        batch.sort_by("vec_id").drop_columns("region").append_column("region", regions)
    )


def _sample(vectors: VectorTable, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash. A prefilter passes about twice that to the sort."""
    bucket = pmod(xxhash64(lit(seed), "vec_id"), lit(int(vectors.sizes.sum())))
    candidates = vectors.rows.where(bucket < 2 * size + 64)
    return candidates.orderBy(bucket, "vec_id").limit(size).toArrow().sort_by("vec_id")


def _sizes(rows: DataFrame, num_regions: int) -> np.ndarray:
    sizes = np.zeros(num_regions, np.int64)
    for region, count in rows.groupBy("region").count().collect():
        sizes[region] = count
    return sizes


def _calibrate_probe_count(
    tree: _Tree, trials: pa.Table, corpus: VectorTable, k: int, recall: float
) -> int:
    """Return how many regions the trial queries must probe to reach the given recall."""
    search_fn = partial(_nearest_in_batches, trials=trials, k=k)
    hits = map_batches(
        corpus.rows, search_fn, "trial long, vec_id long, region int, cosine float"
    )
    rank = row_number().over(
        Window.partitionBy("trial").orderBy(desc("cosine"), "vec_id")
    )
    ground_truth = hits.withColumn("rank", rank).where(col("rank") <= k).collect()
    probe_orders = list(map(list, tree.walks(trials, corpus.sizes)))
    probe_counts = [
        probe_orders[hit.trial].index(hit.region) + 1 for hit in ground_truth
    ]
    return int(np.quantile(probe_counts, recall, method="higher"))


def _nearest_in_batches(
    batches: Iterable[pa.RecordBatch], trials: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each trial query's ``k + 1`` nearest rows per batch, minus any self-match."""
    for batch in batches:
        unit_queries, unit_vectors = _to_unit_vectors(trials, batch)
        scores = unit_queries @ unit_vectors.T
        top_k = top_k_columns(scores, k + 1)
        trial_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
        row_idx = top_k.ravel()
        hits = batch.select(["vec_id", "region"]).sort_by("vec_id").take(row_idx)
        columns = {
            "trial": trial_idx,
            "vec_id": hits["vec_id"],
            "region": hits["region"],
        }
        is_not_self = (
            hits["vec_id"].to_numpy() != trials["vec_id"].to_numpy()[trial_idx]
        )
        yield pa.record_batch({**columns, "cosine": scores[trial_idx, row_idx]}).filter(
            is_not_self
        )
