"""Distributed parsing of CSV files that are too large for one task.

Spark can split a file at any line, but a quoted cell may contain line breaks. Lines are therefore
grouped into *blocks*, and a window over one summary row per block finds those that start on a
record boundary. Each such block begins a *piece* that can be parsed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from placekit.functions.text import matches
from placekit.operators.frames import stage
from placekit.operators.lookup import with_group_aggregates
from placekit.operators.ordering import with_window_measures, previous_value, sum_before
from placekit.sources import raw_csv

_BALANCED_QUOTES_PATTERN = rf"\A{raw_csv.CELL}(?:(?:,|\r?\n){raw_csv.CELL})*+\z"


def group_lines_into_blocks(lines_df: DataFrame, block_lines: int) -> DataFrame:
    """Group consecutive lines into blocks with a file ``uri``, sort key ``at`` and ``text``."""
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value || '\\n' AS line",
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return numbered_df.groupBy(
        "uri", expr(f"array(split, line_no div {block_lines}) AS at")
    ).agg(array_join(sorted_lines["line"], "").alias("text"))


def parse_blocks(blocks_df: DataFrame, encoding: str) -> DataFrame:
    """Parse blocks into chunks. Requires ``file_id``, ``path``, ``modified_at`` and ``length``."""
    quote_flags = {
        "opens": ~matches("text", _BALANCED_QUOTES_PATTERN),
        "stays_open": ~matches(concat(lit('"'), "text"), _BALANCED_QUOTES_PATTERN),
    }
    blocks_df = blocks_df.withColumns(
        {"bytes": octet_length("text"), "text": raw_csv.decode_text("text", encoding)}
    )
    blocks_df = stage(blocks_df.withColumns(quote_flags))
    text_sql = "if(is_unterminated, left(text, length(text) - 1), text) AS text"
    sorted_blocks = sort_array(
        collect_list(expr(f"if(unclosed, NULL, struct(at, {text_sql}))"))
    )
    # Spark's line reader has already stripped the BOM.
    lines = raw_csv.split_records(
        array_join(sorted_blocks["text"], ""), may_have_mark=False
    )
    pieces_df = (
        blocks_df.join(_assign_pieces(blocks_df.drop("text")), ["file_id", "at"])
        .groupBy("file_id", "path", "modified_at", "unclosed", "piece")
        .agg(lines.alias("lines"), bool_and(is_valid_utf8("text")).alias("is_text"))
    )
    return raw_csv.split_into_chunks(_with_file_metadata(pieces_df))


def _assign_pieces(blocks_df: DataFrame) -> DataFrame:
    """Assign each block a ``piece``. A file ending inside a quote is one ``unclosed`` piece.

    ``opens`` and ``stays_open`` indicate whether a block ends inside a quote when it starts
    outside or inside one, respectively. If they are equal, the block resets the quote state
    to that value; otherwise it preserves or toggles it. A block's starting state is therefore
    determined by the last reset and the number of toggles since.
    """

    def with_file_window(df: DataFrame, **measures) -> DataFrame:
        return with_window_measures(df, ["file_id"], ["at"], **measures)

    toggles_state = expr("int(opens AND NOT stays_open)")
    reset_state = expr("if(opens = stays_open, int(opens) + inversions, NULL)")
    starts_unquoted = expr("1 - (coalesce(settled, 0) + inversions) % 2")
    states_df = with_file_window(blocks_df, inversions=sum_before(toggles_state))
    states_df = with_file_window(
        states_df, settled=previous_value(reset_state)
    ).withColumn("starts", starts_unquoted)
    states_df = with_file_window(states_df, started=sum_before("starts"))
    return with_group_aggregates(
        states_df,
        ["file_id"],
        expr("max_by(if(starts = 1, opens, stays_open), at) AS unclosed"),
        expr("max(at) AS last"),
        expr("sum(bytes) - max(length) AS surplus_bytes"),
    ).selectExpr(
        "file_id",
        "at",
        "unclosed",
        "if(unclosed, 0, started + starts) AS piece",
        # A line feed was appended to every line. A surplus of 1 byte (or -2 if a three-byte
        # BOM was stripped) means the file had no trailing newline.
        "at = last AND surplus_bytes IN (1, -2) AS is_unterminated",
    )


def _with_file_metadata(pieces_df: DataFrame) -> DataFrame:
    """Add the file's header, record count and error to each piece, as for a parsed file."""
    summary_cols = {
        "size": size("lines"),
        "top": F.slice("lines", 1, 2),
        "cells": raw_csv.most_cells("lines"),
    }
    pieces_df = stage(pieces_df.withColumns(summary_cols))
    metadata_df = with_window_measures(
        pieces_df.select("file_id", "piece", "is_text", *summary_cols),
        ["file_id"],
        ["piece"],
        before=sum_before("size"),
    )
    hash_input_df = metadata_df.join(
        pieces_df.select("file_id", "piece", "lines"), ["file_id", "piece"]
    )
    metadata_df = with_group_aggregates(
        stage(
            hash_input_df.withColumn(
                "hash", raw_csv.fingerprint("lines", "before")
            ).drop("lines")
        ),
        ["file_id"],
        expr("bit_xor(hash) AS fingerprint"),
        expr("bool_and(is_text) AS is_all_text"),
        expr("max(if(before = 0, get(top, 0), NULL)) AS header"),
        expr("max(if(before <= 1, get(top, int(1 - before)), NULL)) AS first_record"),
        expr("sum(size) - 1 AS records"),
        expr("max(cells) AS most_cells"),
        expr("min(piece) AS first_piece"),
    ).withColumn("header", raw_csv.split_cells("header"))
    error = (
        when(~col("is_all_text"), raw_csv.ERROR_NOT_UTF8)
        .when(col("unclosed"), raw_csv.ERROR_UNCLOSED_QUOTE)
        .when(isnull("header"), raw_csv.ERROR_NO_HEADER)
        .when(col("most_cells") > size("header"), raw_csv.ERROR_TOO_MANY_CELLS)
    )
    validated_df = (
        pieces_df.drop(*summary_cols)
        .join(metadata_df, ["file_id", "piece"])
        .withColumn("error", error)
    )
    parsed_df = validated_df.selectExpr(
        "file_id",
        "path",
        "modified_at",
        "if(error IS NULL, fingerprint, 0L) AS fingerprint",
        "if(error IS NULL, header, array()) AS header",
        "if(error IS NULL, first_record, NULL) AS first_record",
        "if(error IS NULL, records, 0L) AS records",
        "error",
        "greatest(before - 1, 0L) AS records_before",
        "if(error IS NULL, slice(lines, if(before = 0, 2, 1), size), array()) AS lines",
        "piece = first_piece AS is_first",
    )
    return parsed_df.where("size(lines) > 0 OR (records = 0 AND is_first)").drop(
        "is_first"
    )
