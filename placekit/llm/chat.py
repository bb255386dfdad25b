"""Convert conversation logs to training text using only DataFrame functions.

A chat service logs the full history with every request, so most logged conversations are prefixes
of a longer one. A rolling hash identifies each prefix, and an anti-join keeps only conversations
that are not a prefix of another. This deduplication shuffles hashes only.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from placekit.llm.frames import stage, text_or_empty
from placekit.operators.ordering import WindowMeasure, with_window_measures, rows_before

_ORDER = ["turn", "digest"]
# Two independent 64-bit hashes make prefix collisions negligible across a corpus.
_LANES = ("high", "low")


@dataclass(frozen=True)
class Template:
    """Chat template: the delimiters around each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: Template = Template(), part_turns: int = sys.maxsize
) -> DataFrame:
    """Deduplicate and render conversations from turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``turns``, ``text`` and ``trained_spans``: zero-based ``start``
    and ``end`` character offsets of the trained role's texts, including closing delimiters. Each
    conversation yields one row unless ``part_turns`` splits it into parts, numbered from 0.

    Conversations are compared by role and full text, ordered by ``turn`` (nulls last, ties broken
    by digest). Prefixes of longer conversations are dropped, and the lowest id is kept among
    duplicates. Duplicate rows count once, a null role or text is treated as empty, and turns with
    a null ``conv_id`` are dropped. Other columns are ignored. Empty input yields an empty result.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        unhex(md5(concat(md5(role), text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_keys = turns.select("conv_id", *_ORDER).distinct()
    numbered = stage(
        with_window_measures(turn_keys, ["conv_id"], _ORDER, position=rows_before())
    )

    later_parts = numbered.where(col("position") >= part_turns).select(
        "conv_id", *_ORDER, expr(f"int(position div {part_turns})").alias("part")
    )
    turns = turns.join(stage(later_parts), ["conv_id", *_ORDER], "left").fillna(
        {"part": 0}
    )
    parts = turns.groupBy("conv_id", "part").agg(
        collect_set(struct("turn", F.hex("digest"), "role", "text")).alias("turns")
    )
    maximal_parts = stage(_maximal_conversations(numbered)).selectExpr(
        "conv_id", f"explode(sequence(0, int((turns - 1) div {part_turns}))) AS part"
    )
    return _render(parts.join(maximal_parts, ["conv_id", "part"]), template)


def _maximal_conversations(numbered: DataFrame) -> DataFrame:
    """Return ``conv_id`` and the ``turns`` count of conversations that are not a prefix of another.

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's position.
    """
    hashed = numbered.select(
        "conv_id",
        "position",
        *(xxhash64(lit(lane), "position", "digest").alias(lane) for lane in _LANES),
    )
    measures = {f"{lane}_before": _prefix_xor(lane) for lane in _LANES}
    prefixes = with_window_measures(
        hashed, ["conv_id"], ["position"], **measures
    ).where("position > 0")
    prefixes = prefixes.select(*measures).toDF(*_LANES).distinct()
    full_hashes = hashed.groupBy("conv_id").agg(
        count("*").alias("turns"), *(bit_xor(lane).alias(lane) for lane in _LANES)
    )
    # Stage here so the optimiser cannot push the anti-join below conversation deduplication.
    deduped = stage(
        full_hashes.groupBy(*_LANES, "turns").agg(F.min("conv_id").alias("conv_id"))
    )
    return deduped.join(prefixes, list(_LANES), "left_anti").select("conv_id", "turns")


def _prefix_xor(name: str) -> WindowMeasure:
    preceding = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        col(name),
        lambda values, window: zeroifnull(
            bit_xor(values).over(window.rowsBetween(*preceding))
        ),
        lambda values, order: bit_xor(values),
        lambda local_xor, carry_xor: local_xor.bitwiseXOR(zeroifnull(carry_xor)),
    )


def _render(parts: DataFrame, template: Template) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans"))
    rendered = transform(
        "turns", lambda turn: concat(render_header(turn), render_body(turn))
    )
    return parts.withColumn("turns", sort_array("turns")).select(
        "conv_id",
        "part",
        size("turns").alias("turns"),
        array_join(rendered, "").alias("text"),
        aggregate("turns", initial, accumulate_spans)["spans"].alias("trained_spans"),
    )
