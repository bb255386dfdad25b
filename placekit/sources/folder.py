"""Readers for CSV files of any size from a folder, a glob pattern or a single path."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    regexp_replace,
    substr,
    url_decode,
)

from placekit.functions.files import CSV_SUFFIX
from placekit.functions.text import replace_each
from placekit.operators.frames import materialize_with_metrics
from placekit.operators.lookup import GROUP_ROWS, GroupSummary
from placekit.operators.ordering import with_row_number
from placekit.sources import large_csv, raw_csv
from placekit.sources.filesystem import FileSystem, list_input_files

MAX_WHOLE_FILE_BYTES = 16 << 20
BLOCK_LINES = 2000

_FILE_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": f"*{CSV_SUFFIX}"}


def read_csv_folder(
    spark: SparkSession,
    location: str,
    relative_to: str | None = None,
    encoding: str = "utf-8",
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Read all '.csv' files at ``location`` as chunks (see :mod:`placekit.sources.raw_csv`).

    Folders are searched recursively, and ``file_id`` numbers the files in path order.
    Jobs identify a file by its path relative to the ancestor folder ``relative_to``, which
    defaults to the location's folder or the fixed prefix of a glob pattern. Files larger
    than ``whole_file_bytes`` are split across tasks, with the same result.
    """
    location = str(location)
    binary_df = (
        spark.read.options(**_FILE_LOOKUP_OPTIONS).format("binaryFile").load(location)
    )
    # Spark lists empty files but does not scan them, so take the paths from the listing.
    listed_df = list_input_files(binary_df)
    scanned_df = binary_df.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS modified_at", "*"
    )
    base_folder = _resolve_base_folder(spark, str(relative_to or location))
    if not f"{_resolve_base_folder(spark, location)}/".startswith(f"{base_folder}/"):
        raise ValueError(f"{location} does not lie in {relative_to}")
    path = _relative_path(base_folder)
    sizes_df = scanned_df.select(path, "modified_at", "length")
    files_df = with_row_number(
        listed_df.select(path).join(sizes_df, "path", "left"), [], ["path"], "file_id"
    )
    is_large = col("length") > whole_file_bytes
    files_df, metrics = materialize_with_metrics(files_df, large=count_if(is_large))

    def join_file_metadata(df: DataFrame, expected_rows: Column) -> DataFrame:
        return GroupSummary(
            files_df.withColumn(GROUP_ROWS, expected_rows), ["path"]
        ).onto(df)

    small_files_df = join_file_metadata(
        scanned_df.where(~is_large).select(path, _decode_content(encoding)), lit(1)
    )
    empty_files_df = files_df.where("length IS NULL").withColumn("content", lit(""))
    chunks_df = raw_csv.split_into_chunks(
        raw_csv.parse_files(small_files_df.unionByName(empty_files_df))
    )
    if not metrics["large"]:
        return chunks_df
    lines_df = spark.read.options(**_FILE_LOOKUP_OPTIONS).text(location, lineSep="\n")
    lines_df = lines_df.where(col("_metadata.file_size") > whole_file_bytes)
    blocks_df = large_csv.group_lines_into_blocks(lines_df, block_lines).select(
        path, "at", "text"
    )
    blocks_df = join_file_metadata(blocks_df, expr(f"length div {block_lines}"))
    return chunks_df.unionByName(large_csv.parse_blocks(blocks_df, encoding))


def stream_csv_folder(
    spark: SparkSession, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Stream the '.csv' files arriving under a folder, using the ``raw_files`` schema.

    Each file becomes a single row, so this is not suitable for very large files.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    binary_df = spark.readStream.load(
        str(folder), "binaryFile", schema, **_FILE_LOOKUP_OPTIONS
    )
    files_df = binary_df.withColumn("uri", col("_metadata.file_path")).select(
        _relative_path(_resolve_base_folder(spark, str(folder))),
        "modificationTime",
        _decode_content(encoding),
    )
    return files_df.selectExpr(
        "xxhash64(path) file_id", "path", "modificationTime modified_at", "content"
    )


def _decode_content(encoding: str) -> Column:
    # Match Spark's line reader, which strips a UTF-8 BOM regardless of the encoding.
    strip_bom_sql = "if(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content)"
    content = expr("content" if encoding == "utf-8" else strip_bom_sql).cast("string")
    return raw_csv.decode_text(content, encoding).alias("content")


def _resolve_base_folder(spark: SparkSession, location: str) -> str:
    prefix = re.split(r"[*?\[{]", location)[0]
    fs = FileSystem(spark, location)
    if prefix != location or not fs.is_folder(prefix):
        prefix = prefix.rpartition("/")[0] + "/" if "/" in prefix else "."
    return fs.absolute(prefix).rstrip("/")


def _relative_path(base_folder: str) -> Column:
    encoded_path = regexp_replace("uri", r"\A[^:/]++:(?://[^/]*+)?+", "")
    decoded_path = url_decode(replace_each(encoded_path, {"+": "%2B"}))
    return substr(decoded_path, lit(len(base_folder) + 2)).alias("path")
