"""Token alignment between two tokenizers, for distilling a model into another vocabulary.

Each document is split into byte *chunks*, and each chunk produces a fragment (see
:mod:`placekit.llm.fragments`). Chunks of long documents are repartitioned across all tasks, and
their fragments are merged by tree reduction. Closed groups are stored at the level that produces
them, so only the few open tokens at chunk boundaries are shuffled to the next level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from placekit.llm.arrays import from_binaries, sizes_to_offsets, to_lists
from placekit.llm.byte_tokenizers import ByteTokenizer, Tokens
from placekit.llm.fragments import A_ENDS, B_ENDS, CUT, Fragment, Run
from placekit.llm.frames import stage, text_or_empty
from placekit.llm.texts import text_slices
from placekit.llm.workers import map_batches, map_to_rows
from placekit.operators.frames import union_all

_RUN = "end long, a_ids binary, b_ids binary, steps binary"
# A node in a document's reduction tree, and the index of the last node on the same level.
_NODE = "document long, node long, last_node long"
_CHUNK = "start long, end long, a_start long, a_ids binary, b_start long, b_ids binary"


class Side(NamedTuple):
    """One tokenizer's ids for a batch of runs, with run offsets and each token's last step."""

    ids: np.ndarray
    offsets: np.ndarray
    last_steps: np.ndarray


class Runs(NamedTuple):
    """A batch of runs decoded into arrays: steps, run offsets, and both tokenizers' tokens."""

    rows: pa.RecordBatch
    steps: np.ndarray
    offsets: np.ndarray
    a: Side
    b: Side


class TokenizerPair(NamedTuple):
    """The two tokenizers being aligned."""

    a: ByteTokenizer
    b: ByteTokenizer

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Runs]:
        """Decode a partition's serialized runs, yielding a bounded number of steps at a time."""
        for batch in batches:
            for row_slice in text_slices(batch["a_ids"]):
                rows = batch[row_slice]
                steps, offsets = from_binaries(rows["steps"], np.uint8)
                sides = (
                    Side(
                        *from_binaries(rows[column], tokenizer.id_type()),
                        np.flatnonzero(steps & flag > 0),
                    )
                    for tokenizer, column, flag in zip(
                        self, ("a_ids", "b_ids"), (A_ENDS, B_ENDS)
                    )
                )
                yield Runs(rows, steps, offsets, *sides)


class Alignment(NamedTuple):
    """Runs of complete token groups: one per ``short`` document and several per ``long`` one.

    Each row has a ``doc_id``, a surrogate key ``document``, and the fields of a :class:`Run`.
    """

    pairing: TokenizerPair
    short: DataFrame
    long: DataFrame

    def runs(self) -> DataFrame:
        """Return the runs of both short and long documents."""
        return self.short.unionByName(self.long)

    def groups(self) -> DataFrame:
        """Return one row per group: ``doc_id``, ``start``, ``end``, ``a_ids`` and ``b_ids``.

        ``start`` and ``end`` are byte offsets into the text, including the prepended space.
        """
        schema = f"{id_field(self.short)}, start long, end long, a_ids array<int>, b_ids array<int>"
        return map_batches(
            self.runs(), partial(_list_groups, pairing=self.pairing), schema
        )


def align_tokens(
    documents: DataFrame,
    pairing: TokenizerPair,
    chunk_bytes: int = 1 << 15,
    fan_in: int = 16,
) -> Alignment:
    """Encode each ``text`` with both tokenizers and split it at shared token boundaries.

    A space is prepended before encoding. A text yields no tokens if it is null or empty, or if
    either tokenizer alters any of its bytes. Texts are never truncated. Each row is a separate
    document, even if it is a duplicate or has a null ``doc_id``. Other columns are ignored, and
    empty input produces no runs. ``chunk_bytes`` and ``fan_in`` only affect performance.
    """
    doc_id_field = id_field(documents)
    texts = documents.select("doc_id", concat(lit(" "), text_or_empty()).alias("text"))
    is_short = octet_length("text") <= chunk_bytes
    row_id = monotonically_increasing_id()
    short_df = texts.where(is_short).withColumn("document", row_id)
    align_short = partial(_align_short, pairing=pairing)
    short_df = stage(
        map_to_rows(short_df, align_short, f"{doc_id_field}, document long, {_RUN}")
    )

    long_df = texts.where(~is_short).withColumn("document", -1 - row_id)
    split_into_chunks = partial(
        _split_into_chunks, pairing=pairing, chunk_bytes=chunk_bytes
    )
    chunks = stage(
        map_to_rows(long_df, split_into_chunks, f"{doc_id_field}, {_NODE}, {_CHUNK}")
    )
    last_node = chunks.agg(F.max("last_node")).first()[0]
    if last_node is None:
        return Alignment(pairing, short_df, short_df.limit(0))

    schema = f"{doc_id_field}, {_NODE}, part string, {_RUN}"
    repartitioned = chunks.repartition("document", "node")
    levels = [
        stage(
            map_to_rows(repartitioned, partial(_align_chunks, pairing=pairing), schema)
        )
    ]
    while last_node:
        open_runs = levels[-1].where("part != 'closed'")
        open_runs = open_runs.withColumn("parent", expr(f"node div {fan_in}"))
        open_runs = open_runs.repartition("document", "parent").sortWithinPartitions(
            "document", "node"
        )
        levels.append(
            stage(
                map_to_rows(open_runs, partial(_merge_fragments, fan_in=fan_in), schema)
            )
        )
        last_node //= fan_in
    closed_runs = union_all(levels).where("part = 'closed'")
    return Alignment(pairing, short_df, closed_runs.select(short_df.columns))


def id_field(rows: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``, which may have any type."""
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"


def _encode_documents(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair
) -> Iterator[tuple[dict, int, Tokens, Tokens]]:
    """Yield each document's key columns, tokenized length in bytes, and both token sequences."""
    empty_tokens = Tokens(*np.empty((2, 0), np.int64))
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            encodings = (
                tokenizer.tokens(batch["text"][row_slice]) for tokenizer in pairing
            )
            for keys, a, b in zip(
                batch[row_slice].drop_columns("text").to_pylist(), *encodings
            ):
                num_bytes = int(a.ends[-1]) if a and b else 0
                yield (
                    (keys, num_bytes, a, b)
                    if num_bytes > 1
                    else (keys, 0, empty_tokens, empty_tokens)
                )


def _align_short(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair
) -> Iterator[dict]:
    """Yield one closed run per document, since a full text starts and ends on a group boundary."""
    for keys, num_bytes, a, b in _encode_documents(batches, pairing):
        fragment = Fragment.of_range(0, num_bytes, a, b)
        yield keys | vars(sum(fragment.closed, fragment.prefix or Run()))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair, chunk_bytes: int
) -> Iterator[dict]:
    for keys, num_bytes, *encodings in _encode_documents(batches, pairing):
        starts = range(0, max(1, num_bytes), chunk_bytes)
        for node, start in enumerate(starts):
            end = min(num_bytes, start + chunk_bytes)
            chunk = {
                "node": node,
                "last_node": len(starts) - 1,
                "start": start,
                "end": end,
            }
            for side, (ids, ends) in zip("ab", encodings):
                first, last = ends.searchsorted([start, end], "right")
                chunk[f"{side}_start"] = ends[first - 1] if first else 0
                chunk[f"{side}_ids"] = ids[first:last].tobytes()
            yield keys | chunk


def _align_chunks(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair
) -> Iterator[dict]:
    def read_tokens(chunk: dict, side: str, tokenizer: ByteTokenizer) -> Tokens:
        ids = np.frombuffer(chunk[f"{side}_ids"], tokenizer.id_type())
        return Tokens(ids, chunk[f"{side}_start"] + tokenizer.sizes()[ids].cumsum())

    for chunk in _rows(batches):
        encodings = (read_tokens(chunk, *side) for side in zip("ab", pairing))
        fragment = Fragment.of_range(chunk["start"], chunk["end"], *encodings)
        yield from _parts(chunk, chunk["node"], chunk["last_node"], fragment)


def _merge_fragments(batches: Iterable[pa.RecordBatch], fan_in: int) -> Iterator[dict]:
    """Merge the fragments of sibling nodes. Input must be sorted and exclude closed runs."""
    for (_, parent), sibling_rows in groupby(
        _rows(batches), itemgetter("document", "parent")
    ):
        sibling_rows = list(sibling_rows)
        merged = Fragment()
        for _, node_rows in groupby(sibling_rows, itemgetter("node")):
            runs = {
                row["part"]: Run(*itemgetter(*vars(Run()))(row)) for row in node_rows
            }
            merged += Fragment(**runs)
        yield from _parts(
            sibling_rows[0], parent, sibling_rows[0]["last_node"] // fan_in, merged
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in text_slices(batch["a_ids"]):
            yield from batch[row_slice].to_pylist()


def _parts(row: dict, node: int, last_node: int, fragment: Fragment) -> Iterator[dict]:
    """Yield a row per run in a fragment. At the root, the prefix is closed and the suffix empty."""
    parts = [("closed", run) for run in fragment.closed]
    if last_node:
        parts += [("prefix", fragment.prefix), ("suffix", fragment.suffix)]
    else:
        parts += [("closed", fragment.prefix or Run())]
    keys = {column: row[column] for column in ("doc_id", "document")}
    for part, run in parts:
        if run:
            yield keys | {"node": node, "last_node": last_node, "part": part} | vars(
                run
            )


def _list_groups(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    for rows, steps, offsets, a, b in pairing.read(batches):
        group_ends = np.flatnonzero(steps == CUT)
        run_indices = np.searchsorted(offsets, group_ends, "right") - 1
        a_offsets, b_offsets = (
            np.append(0, side.last_steps.searchsorted(group_ends, "right"))
            for side in (a, b)
        )
        byte_offsets = sizes_to_offsets(pairing.a.sizes()[a.ids])
        shift = (rows["end"].to_numpy() - byte_offsets[a.offsets[1:]])[run_indices]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(run_indices),
                "start": byte_offsets[a_offsets[:-1]] + shift,
                "end": byte_offsets[a_offsets[1:]] + shift,
                "a_ids": to_lists(a.ids.astype(np.int32), a_offsets),
                "b_ids": to_lists(b.ids.astype(np.int32), b_offsets),
            }
        )
