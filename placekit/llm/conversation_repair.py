"""Detect faults in logged conversations and repair their structure with minimum-cost edits.

Spark orders the turns, detects faults and applies the edits; only one character per turn is passed
to :mod:`placekit.llm.role_alignment`. Long conversations are split into *blocks*. Each block is
aligned independently for every pair of start and end states, and a tree reduction of min-plus
products selects the optimal combination. This is equivalent to aligning the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, product
from operator import itemgetter
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lag,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    replace,
    row_number,
    rtrim,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    try_sum,
    upper,
    when,
    xxhash64,
)

from placekit.llm.frames import stage, text_or_empty
from placekit.llm.role_alignment import DOOMED, FINAL_STATES, STATES, cheapest_edits
from placekit.llm.workers import map_batches, make_text_udf
from placekit.operators.frames import union_all
from placekit.operators.lookup import GROUP_ROWS, GroupSummary
from placekit.operators.ordering import (
    with_window_measures,
    previous_value,
    rows_before,
    sum_before,
)
from placekit.operators.reduction import tree_reduce

FAULTS = ("blank", "duplicate", "truncated")

_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_ORDER = ["turn", "role", "text"]
_BLANKS = " \t\n\x0b\x0c\r"
# Sentinel appended to the pattern of a conversation's last block.
_END = "$"
_EDITS = pa.struct({"cost": pa.int64(), "audit": pa.string(), "roles": pa.string()})
_EDITS_TYPE = "struct<cost: long, audit: string, roles: string>"
_ROUTE = pa.struct({"cost": pa.int64(), "picks": pa.string()})
_OPTIONS = pa.struct({"edits": pa.list_(_EDITS), "routes": pa.list_(_ROUTE)})
_ROUTES_TYPE = "array<struct<cost: long, picks: string>>"


class ConversationRepair:
    """Compute minimum-cost edits that make turns (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
    Roles are identified by their first letter. Each turn gets the first fault that applies: *blank*,
    *duplicate* (same role and text as an earlier turn) or *truncated* (no terminal punctuation).
    Blank and duplicate turns are always deleted. Keeping a turn costs 0, changing its role or
    inserting an empty turn costs 2, and deleting a turn costs 3. Retaining a truncated turn costs
    1 more. Ties between repairs are broken lexicographically.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Null roles and texts are
    treated as empty, texts are compared in full, and repeated rows count as duplicates. Turns with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input gives empty output.
    ``block_turns`` sets the block size and does not affect the repair.
    """

    def __init__(self, turns: DataFrame, block_turns: int = 32):
        turns = turns.where("conv_id IS NOT NULL").select(
            "conv_id",
            col("turn").cast("long"),
            *(text_or_empty(name).alias(name) for name in ("role", "text")),
        )
        sizes = turns.groupBy("conv_id").agg(count("*").alias(GROUP_ROWS))
        sizes = sizes.withColumn(
            "last_block", expr(f"({GROUP_ROWS} - 1) div {block_turns}")
        )
        multi_block = GroupSummary(sizes.where("last_block > 0"), ["conv_id"])
        turns = multi_block.onto(turns)
        self._whole = _apply_edits(
            _align_single_block_conversations(turns.where("last_block IS NULL"))
        )
        self._divided = None
        if not multi_block.table.isEmpty():
            blocks = _collect_blocks(
                _assign_turn_blocks(turns.where("last_block > 0"), block_turns)
            )
            self._divided = stage(
                _apply_edits(_align_multi_block_conversations(blocks))
            )

    def edits(self) -> DataFrame:
        """Return one row per ``edit``; ``block`` and ``step`` define the order.

        ``turn``, ``fault`` and ``old_role`` describe the input turn and are null for insertions.
        ``role`` and ``text`` describe the output turn and are null for deletions.
        """
        steps = self._all().select(
            "conv_id", "block", posexplode("edits").alias("step", "edit")
        )
        return steps.select("conv_id", "block", "step", "edit.*")

    def repaired(self) -> DataFrame:
        """Return the repaired conversations, with turns renumbered from 0."""
        blocks = self._all().select("conv_id", "block", "repaired")
        blocks = with_window_measures(
            blocks, ["conv_id"], ["block"], before=sum_before(F.size("repaired"))
        )
        turns = blocks.select("conv_id", "before", posexplode("repaired"))
        return turns.selectExpr(
            "conv_id", "before + pos AS turn", "col.role", "col.text"
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, or per ``conv_id`` in ``expected`` even if it has no turns.

        Each row counts the ``gaps`` in turn numbering, the turns with each fault, and the ``illegal``
        role transitions. ``cost`` and ``audit`` describe the repair. ``repaired_sha256`` is the
        digest of the repaired turns, formatted as 'role:text' and joined by line feeds.
        """
        lines = expr(
            "array_join(transform(repaired, t -> t.role || ':' || t.text), chr(10))"
        )
        digest = sha2(lines, 256).alias("repaired_sha256")
        report = self._whole.select("conv_id", *_COUNTS, "audit", digest)
        if self._divided is not None:
            totals = self._divided.groupBy("conv_id").agg(
                *(try_sum(name).alias(name) for name in _COUNTS),
                expr(
                    "array_join(sort_array(collect_list((block, audit))).audit, '') AS audit"
                ),
            )
            non_empty = self._divided.where("size(repaired) > 0")
            digests = _compute_digests(
                non_empty.select("conv_id", "block", lines.alias("lines"))
            )
            report = report.unionByName(totals.join(digests, "conv_id", "left"))
        if expected is not None:
            report = (
                expected.select("conv_id").distinct().join(report, "conv_id", "left")
            )
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        return report.fillna(dict.fromkeys(_COUNTS, 0) | defaults)

    def _all(self) -> DataFrame:
        return union_all([df for df in (self._whole, self._divided) if df is not None])


def _align_single_block_conversations(turns: DataFrame) -> DataFrame:
    """Align single-block conversations. They are known to be short, so all steps share one shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_ORDER)
    duplicate_window = Window.partitionBy(
        "conv_id", xxhash64("text"), "role", "text"
    ).orderBy("position")
    numbered_turns = turns.withColumns(
        {
            "position": row_number().over(turn_window),
            "before": lag(struct("turn", "role")).over(turn_window),
            "block": lit(0).cast("long"),
        }
    ).withColumn("seen", row_number().over(duplicate_window) - 1)
    align_udf = make_text_udf(turns.sparkSession, _align_whole, _EDITS_TYPE)
    return _collect_blocks(numbered_turns).withColumn("chosen", align_udf("pattern"))


def _assign_turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    # A unique tiebreaker allows identical rows to be split across slices.
    turns = turns.withColumn("serial", monotonically_increasing_id())
    measures = {
        "position": rows_before(),
        "before": previous_value(struct("turn", "role")),
    }
    numbered_turns = with_window_measures(
        turns, ["conv_id"], [*_ORDER, "serial"], **measures
    )
    numbered_turns = numbered_turns.withColumn(
        "digest", md5(concat(md5("role"), "text"))
    )
    numbered_turns = with_window_measures(
        numbered_turns, ["conv_id", "digest"], ["position"], seen=rows_before()
    )
    return numbered_turns.withColumn("block", expr(f"position div {block_turns}"))


def _collect_blocks(numbered_turns: DataFrame) -> DataFrame:
    """Aggregate turns into blocks with fault counts and a role pattern.

    Requires the columns ``before`` (previous turn) and ``seen`` (number of earlier occurrences).
    """
    last_char = F.right(rtrim("text", lit(_BLANKS)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen") > 0, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    role_transition = expr("left(before.role, 1) || left(role, 1)")
    blocks = (
        numbered_turns.withColumn("fault", fault)
        .groupBy("conv_id", "block", "last_block")
        .agg(
            expr("try_sum(greatest(try_subtract(turn, before.turn) - 1, 0)) AS gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~role_transition.isin("su", "ua", "au")).alias("illegal"),
            expr(
                "sort_array(collect_list((position, turn, role, text, fault))) AS turns"
            ),
        )
    )

    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn["role"], lit(1))
        role = when(initial.isin("s", "u", "a"), initial).otherwise("x")
        code = when(turn["fault"].isNull(), role)
        return code.when(turn["fault"] == "truncated", upper(role)).otherwise(DOOMED)

    return blocks.withColumn("pattern", array_join(transform("turns", encode_turn), ""))


def _align_whole(patterns: pa.Array) -> pa.Array:
    return pa.array(map(cheapest_edits, patterns.to_pylist()), _EDITS)


def _align_between_states(patterns: pa.Array) -> pa.Array:
    """Return each block's candidate ``edits``, sorted by audit, and its square matrix of ``routes``.

    A route is a transition between two states. Its ``picks`` holds one letter per block, which
    indexes into that block's candidate edits.
    """
    options = []
    for marked_pattern in patterns.to_pylist():
        pattern, is_last = marked_pattern.removesuffix(_END), marked_pattern.endswith(
            _END
        )
        state_pairs = product(STATES, repeat=2)
        alignments = [
            cheapest_edits(pattern, start, (end,), is_last)
            for start, end in state_pairs
        ]
        edits = sorted(set(alignments) - {None}, key=lambda alignment: alignment[1:])
        routes = [
            option and (option.cost, ascii_uppercase[edits.index(option)])
            for option in alignments
        ]
        options.append((edits, routes))
    return pa.array(options, _OPTIONS)


def _align_multi_block_conversations(blocks: DataFrame) -> DataFrame:
    options_type = f"struct<edits: array<{_EDITS_TYPE}>, routes: {_ROUTES_TYPE}>"
    align_udf = make_text_udf(blocks.sparkSession, _align_between_states, options_type)
    marked_pattern = expr(f"pattern || if(block = last_block, '{_END}', '')")
    blocks = stage(blocks.withColumn("options", align_udf(marked_pattern)))
    matrices = blocks.selectExpr("conv_id", "block AS part", "options.routes AS value")
    complete_routes = (col("value")[STATES.index(state)] for state in FINAL_STATES)
    best_route = array_min(array(*complete_routes))
    picks = tree_reduce(matrices, ["conv_id"], _min_plus_product).select(
        "conv_id", posexplode(split(best_route["picks"], "")).alias("block", "pick")
    )
    chosen_edits = expr("options.edits[ascii(pick) - ascii('A')]")
    return blocks.join(stage(picks), ["conv_id", "block"]).withColumn(
        "chosen", chosen_edits
    )


def _min_plus_product(matrices: Column) -> Column:
    """Compute the minimum-cost routes through consecutive blocks."""
    size = len(STATES)

    def multiply(left: Column, right: Column) -> Column:
        def combine_routes(cell: Column, state: Column) -> Column:
            first = left[cell - cell % size + state]
            second = right[state * size + cell % size]
            cost = first["cost"] + second["cost"]
            picks = concat(first["picks"], second["picks"])
            return when(
                cost.isNotNull(), struct(cost.alias("cost"), picks.alias("picks"))
            )

        states = sequence(lit(0), lit(size - 1))
        return transform(
            left,
            lambda _, cell: array_min(
                transform(states, lambda via: combine_routes(cell, via))
            ),
        )

    return aggregate(F.slice(matrices, 2, F.size(matrices)), matrices[0], multiply)


def _apply_edits(blocks: DataFrame) -> DataFrame:
    """Apply each block's ``chosen`` edits to its turns."""
    audit = col("chosen.audit")
    roles = col("chosen.roles")

    def apply_edit(edit: Column, step: Column) -> Column:
        turn_index = length(replace(F.left(audit, step), lit("I")))
        old_turn = when(edit != "I", get("turns", turn_index))
        new_role = when(substr(roles, step + 1, lit(1)) == "u", "user").otherwise(
            "assistant"
        )
        return struct(
            edit.alias("edit"),
            old_turn["turn"].alias("turn"),
            old_turn["fault"].alias("fault"),
            old_turn["role"].alias("old_role"),
            when(edit == "K", old_turn["role"])
            .when(edit != "D", new_role)
            .alias("role"),
            when(edit == "I", "").when(edit != "D", old_turn["text"]).alias("text"),
        )

    edited_blocks = blocks.withColumn("edits", transform(split(audit, ""), apply_edit))
    return edited_blocks.selectExpr(
        "conv_id",
        "block",
        *_COUNTS[:-1],
        "chosen.cost",
        "chosen.audit",
        "edits",
        "filter(edits, step -> step.edit != 'D') AS repaired",
    )


def _compute_digests(blocks: DataFrame) -> DataFrame:
    """Hash each conversation's blocks in order, since partial SHA-256 digests cannot be merged."""

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["lines"])
        )
        for conv_id, group in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(group)[1].as_buffer())
            for _, lines in group:
                hasher.update(b"\n" + lines.as_buffer())
            result = {
                "conv_id": pa.array([conv_id]),
                "repaired_sha256": [hasher.hexdigest()],
            }
            yield pa.record_batch(result)

    schema = blocks.selectExpr(
        "conv_id", "lines AS repaired_sha256"
    ).schema.toNullable()
    sorted_blocks = blocks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return map_batches(sorted_blocks, hash_conversations, schema)
