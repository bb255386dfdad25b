"""Parse many CSV files at once, each with its own header.

Spark's CSV reader applies one schema to all files and cannot quarantine a single malformed
file, so records and cells are extracted with regular expressions inside the JVM.

*Parsed files* are rows with ``file_id``, ``path``, ``modified_at``, ``fingerprint``,
``header``, ``first_record``, ``records`` and ``error`` (null if the file is readable),
plus the raw data records in ``lines``. *Chunks* have the same columns but hold only a
bounded slice of a file's lines, starting at offset ``records_before``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    concat,
    contains,
    decode,
    element_at,
    expr,
    get,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    startswith,
    transform,
    translate,
    when,
)

from placekit.functions.files import matches_path
from placekit.functions.text import (
    Text,
    built_once,
    column,
    matches,
    present,
    replace_each,
)
from placekit.operators.frames import compute_once, materialize_with_metrics, stage
from placekit.session import get_shuffle_partitions

ERROR_NOT_UTF8 = "text that is not UTF-8"
ERROR_NO_HEADER = "no header"
ERROR_UNCLOSED_QUOTE = "unclosed quote"
ERROR_TOO_MANY_CELLS = "record with more cells than the header"
ERROR_NO_RECORDS = "no data record"

# These encodings are all ASCII-compatible, so files can be split at any line boundary.
ENCODINGS = ("utf-8", "iso-8859-1", "windows-1252")

CHUNK_RECORDS = 2000
_CHUNKS_PER_TASK = 10

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
CELL = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")){UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"{CELL}(?:,{CELL})*+"
# Skips empty lines. After an unclosed quote, it consumes the rest of the input.
_NEXT_RECORD_PATTERN = (
    rf'(?:\r?\n)*+(?!\z)((?:[^"\r\n]++|{_RECORD_PATTERN})(?=\r?\n|\z)|(?s:.++))'
)
_BOM_PATTERN = r"(?:\A\x{FEFF})?+"
_NEXT_CELL_PATTERN = rf'\G((?:"{QUOTED_TEXT_PATTERN}")?+[^,]*+),'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*+)'


def decode_text(text: Text, encoding: str) -> Column:
    """Decode a string column of raw file bytes using one of the :data:`ENCODINGS`."""
    if encoding not in ENCODINGS:
        raise ValueError(f"the encoding must be one of {', '.join(ENCODINGS)}")
    if encoding == "utf-8":
        return column(text)
    high_bytes = bytes(range(0x80, 0x100))
    latin1_text = decode(column(text).cast("binary"), "iso-8859-1")
    return translate(
        latin1_text, high_bytes.decode("latin1"), high_bytes.decode(encoding, "replace")
    )


def fingerprint(records: str, offset: str = "0") -> Column:
    """Hash records with their positions. The hashes of a file's parts combine with XOR."""
    hashes = (
        f"transform({records}, (record, at) -> xxhash64(bigint({offset} + at), record))"
    )
    return expr(f"aggregate({hashes}, 0L, (so_far, one) -> so_far ^ one)")


def split_records(text: Text, may_have_mark: bool = True) -> Column:
    """Split text into non-empty raw records, optionally skipping a byte order mark (BOM)."""
    bom_pattern = _BOM_PATTERN if may_have_mark else ""
    return regexp_extract_all(text, lit(rf"\G{bom_pattern}{_NEXT_RECORD_PATTERN}"))


@built_once
def split_cells(record: Text) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unescaped = replace_each(
            regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), {'""': '"'}
        )
        unquoted = concat(unescaped, regexp_extract(cell, _QUOTED_CELL_PATTERN, 2))
        return when(startswith(cell, lit('"')), unquoted).otherwise(cell)

    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_CELL_PATTERN))
    return when(contains(record, lit('"')), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


@built_once
def most_cells(records: Text) -> Column:
    """Return the maximum cell count across the records."""

    def count_cells(record: Column) -> Column:
        comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
        match_count = regexp_count(concat(record, lit(",")), lit(_NEXT_CELL_PATTERN))
        return when(contains(record, lit('"')), match_count).otherwise(comma_count + 1)

    return array_max(transform(records, count_cells))


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse the ``content`` of every file whose ``path`` ends in '.csv'. Supports streaming."""
    split_df = compute_once(
        files_df.where(matches_path("path")), {"lines": split_records("content")}
    )
    split_df = compute_once(split_df, {"header": split_cells(get("lines", 0))})
    error = (
        when(~is_valid_utf8("content"), ERROR_NOT_UTF8)
        .when(isnull("header"), ERROR_NO_HEADER)
        .when(
            ~matches(element_at("lines", -1), rf"\A{_RECORD_PATTERN}\z"),
            ERROR_UNCLOSED_QUOTE,
        )
        .when(most_cells("lines") > size("header"), ERROR_TOO_MANY_CELLS)
    )
    validated_df = compute_once(split_df, {"error": error}).withColumn(
        "fingerprint", fingerprint("lines")
    )
    return validated_df.selectExpr(
        "file_id",
        "path",
        "modified_at",
        "if(error IS NULL, fingerprint, 0L) AS fingerprint",
        "if(error IS NULL, header, array()) AS header",
        "if(error IS NULL, get(lines, 1), NULL) AS first_record",
        "if(error IS NULL, size(lines) - 1L, 0L) AS records",
        "error",
        "if(error IS NULL, slice(lines, 2, size(lines)), array()) AS lines",
    )


def split_into_chunks(parsed_df: DataFrame) -> DataFrame:
    """Split parsed files into chunks. A file with no records yields one empty chunk."""
    offset = "records_before" if "records_before" in parsed_df.columns else "0L"
    chunks_expr = f"""transform(sequence(0, greatest(size(lines) - 1, 0), {CHUNK_RECORDS}), at ->
        struct({offset} + at AS records_before, slice(lines, at + 1, {CHUNK_RECORDS}) AS lines))"""
    passthrough_cols = (
        name for name in parsed_df.columns if name not in ("records_before", "lines")
    )
    return parsed_df.selectExpr(*passthrough_cols, f"inline({chunks_expr})")


def stage_chunks(chunks_df: DataFrame) -> DataFrame:
    """Materialize chunks for reuse, repartitioning those of large files to avoid skew."""
    chunks_df, metrics = materialize_with_metrics(
        chunks_df, stage, largest=F.max("records")
    )
    if metrics["largest"] <= _CHUNKS_PER_TASK * CHUNK_RECORDS:
        return chunks_df
    num_partitions = get_shuffle_partitions(chunks_df.sparkSession)
    is_large_file = col("records") > _CHUNKS_PER_TASK * CHUNK_RECORDS
    repartitioned_df = stage(
        chunks_df.where(is_large_file).repartition(
            num_partitions, "file_id", "records_before"
        )
    )
    return chunks_df.where(~is_large_file).unionByName(repartitioned_df)


def get_file_metadata(chunks_df: DataFrame) -> DataFrame:
    """Return one metadata row per file, without its lines."""
    return chunks_df.where("records_before = 0").drop("records_before", "lines")


def explode_records(chunks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode chunks into one row per data record, with a 1-based ``record_no`` and ``cells``.

    There is one cell per header. Missing values are null, and short records are null-padded.
    """
    lines_df = chunks_df.select(
        *passthrough_cols,
        "records_before",
        size("header").alias("_width"),
        posexplode("lines").alias("_at", "_line"),
    )
    padding = array_repeat(lit(None).cast("string"), col("_width"))
    cells = concat(transform(split_cells("_line"), lambda cell: present(cell)), padding)
    records_df = compute_once(lines_df, {"cells": F.slice(cells, 1, col("_width"))})
    return records_df.selectExpr(
        *passthrough_cols, "records_before + _at + 1 AS record_no", "cells"
    )
