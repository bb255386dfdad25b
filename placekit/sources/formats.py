"""CSV, JSON and Parquet format options, readers and writers for all library output."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.types import StructType

from placekit.functions.text import quoted
from placekit.session import PARQUET_CODEC

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Strings round-trip exactly: nothing is trimmed, line breaks are not
# normalised, and the only escape is the doubled quote.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Multiline CSV is not splittable, so cap the number of records per file.
    "csv": {
        **_CSV_OPTIONS,
        "quoteAll": True,
        "emptyValue": "",
        "maxRecordsPerFile": 500_000,
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "parquet": {"compression": PARQUET_CODEC},
    "spreadsheet": {**_CSV_OPTIONS, "emptyValue": "", "maxRecordsPerFile": 500_000},
    "text": {"lineSep": "\n"},
}
# Gzip files are not splittable either.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"},
    "json": {**_TIMESTAMP_OPTIONS},
    "parquet": {},
    "text": {"lineSep": "\n"},
}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark's naming rules for Hive-style partition folders.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(32), *b"\"#%'*/:=?\\\x7f{[]^")
}


def write_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compress: bool = False,
) -> None:
    """Write rows to a new folder as fully quoted CSV, JSON Lines, Parquet or plain text.

    The 'spreadsheet' format is CSV with minimal quoting and a byte order mark.
    With ``compress``, fully quoted CSV and JSON Lines are written as gzip files.
    """
    if file_format == "spreadsheet":
        rows = rows.toDF(_BYTE_ORDER_MARK + rows.columns[0], *rows.columns[1:])
    writer = rows.write.format(_to_spark_format(file_format)).options(
        **_WRITE_OPTIONS[file_format]
    )
    if compress and file_format in ("csv", "json"):
        writer = writer.options(**_GZIP_OPTIONS)
    writer.partitionBy(*partition_by).save(folder)


def write_partitioned_json(rows: DataFrame, folder: str, column: str) -> int:
    """Write JSON Lines partitioned by ``column`` to a mounted disk and return the bytes written.

    The layout matches :func:`write_files`, but tasks write the files directly, because Hadoop
    spawns a process for each local file and folder it creates and then commits the folders
    sequentially. A retried task overwrites its own files.
    """

    def write_partition(
        partition_id: int, lines: Iterable[tuple[str | None, str]]
    ) -> Iterator[int]:
        bytes_written, attempt_id = 0, uuid.uuid4().hex
        for value, group in groupby(lines, itemgetter(0)):
            partition_path = f"{folder}/{column}={(value or _HIVE_DEFAULT_PARTITION).translate(_PARTITION_PATH_ESCAPES)}"
            os.makedirs(partition_path, exist_ok=True)
            with open(temp_path := f"{partition_path}/.{attempt_id}", "wb") as file:
                bytes_written += sum(
                    file.write(f"{line}\n".encode()) for _, line in group
                )
            os.replace(temp_path, f"{partition_path}/part-{partition_id:05d}.json")
        yield bytes_written

    os.makedirs(folder)
    fields = struct(*(quoted(name) for name in rows.columns if name != column))
    lines_df = rows.select(
        expr(f"nullif(string({quoted(column)}), '') AS value"),
        to_json(fields, _WRITE_OPTIONS["json"]),
    )
    return (
        lines_df.sortWithinPartitions("value")
        .rdd.mapPartitionsWithIndex(write_partition)
        .sum()
    )


def read_files(
    spark: SparkSession, folders: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_files`. Empty strings in CSV are read as null."""
    spark_format = _to_spark_format(file_format)
    reader = spark.read.format(spark_format).options(**_READ_OPTIONS[spark_format])
    df = reader.schema(schema).load(list(folders))
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def is_corrupt_parquet(spark: SparkSession, folders: Sequence[str]) -> bool:
    """Return whether any file is truncated or not Parquet. Transient errors are re-raised."""
    try:
        spark.read.parquet(*folders, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        return True
    return False


def _to_spark_format(file_format: str) -> str:
    return "csv" if file_format == "spreadsheet" else file_format
