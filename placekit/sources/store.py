"""Publish a job's outputs atomically, so an interrupted job never exposes partial results.

Spark writes outputs to new folders. A small versioned JSON manifest then lists
the folders that make up each dataset, and readers follow only the latest manifest.
Nothing is overwritten or deleted, so every earlier version stays readable.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from placekit.operators.frames import run_concurrently, union_preserving_strings
from placekit.operators.lookup import with_group_aggregates
from placekit.sources import buckets
from placekit.sources.filesystem import FileSystem
from placekit.sources.formats import read_files, write_files, write_partitioned_json

# The latest parts of a keyed dataset are compacted once there are at least this many
# and the oldest of them is no larger than the rest combined.
COMPACTION_PARTS = 4
# Maximum parts of an appended dataset per manifest. Older parts are linked via an earlier version.
MAX_LISTED_PARTS = 16


@dataclass(frozen=True)
class Output:
    """Rows to publish to a named dataset.

    By default they overwrite the dataset. With a ``key`` they are upserted, replacing only stored
    rows with a matching key, and with ``append`` they are appended. A dataset with a single
    key column can be bucketed; its first output fixes the number of ``buckets``.
    """

    name: str
    rows: DataFrame
    format: str = "csv"
    key: tuple[str, ...] = ()
    append: bool = False
    partition_by: tuple[str, ...] = ()
    buckets: int = 0


@dataclass(frozen=True)
class StagedOutput:
    """An output whose files are fully written but not yet published."""

    name: str
    entry: dict


class Store:
    """Named datasets under one root folder, as of the latest or a given version.

    Only one job may write at a time. A job that hits a version conflict fails
    without publishing. With ``compress``, CSV and JSON Lines outputs are gzipped unless
    they are partitioned. Compressed and uncompressed parts are read the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        compress: bool = False,
    ):
        self.spark = spark
        self.compress = compress
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        path = (
            self._files.last_match(f"{self.root}/versions/*.json")
            if version is None
            else self._version_file(version)
        )
        manifest = json.loads(self._files.read_text(path)) if path else {}
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._datasets: dict = manifest.get("datasets", {})
        self._publishing = threading.Lock()

    def names(self) -> list[str]:
        """Return the sorted names of all datasets."""
        return sorted(self._datasets)

    def folders(self, name: str) -> list[str]:
        """Return the folders that hold a dataset's files, oldest first."""
        return [f"{self.root}/{part['folder']}" for part in self._parts(name)]

    def read(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame | None:
        """Return a dataset's current rows, or None if it was never published.

        ``key_filter`` filters rows by key before the parts of a keyed dataset are merged.
        """
        if name not in self._datasets:
            return None
        return self._combine(self._parts(name), self._datasets[name]["key"], key_filter)

    def require(self, name: str) -> DataFrame:
        """Read a dataset, raising LookupError if it has not been published."""
        if name not in self._datasets:
            raise LookupError(f"there is no {name} in {self.root}")
        return self.read(name)

    def write(self, output: Output | StagedOutput) -> StagedOutput:
        """Stage an output's files ahead of :meth:`publish`, so writing can overlap other work."""
        if isinstance(output, StagedOutput):
            return output
        entry = {"key": list(output.key), "parts": []}
        if output.key:
            entry["parts"] = self._folded(output)
        elif output.append and (existing_entry := self._datasets.get(output.name)):
            is_full = len(existing_entry["parts"]) >= MAX_LISTED_PARTS
            entry |= {"earlier": self.version} if is_full else existing_entry
        return StagedOutput(
            output.name, entry | {"parts": [*entry["parts"], self._write_part(output)]}
        )

    def reread(self, staged: StagedOutput) -> DataFrame:
        """Read back the staged rows so downstream outputs do not recompute them."""
        return self._load(staged.entry["parts"][-1:])

    def preview(self, staged: StagedOutput) -> DataFrame:
        """Return the full dataset as it will be once the staged output is published."""
        parts = self._parts(staged.name, staged.entry)
        return self._combine(parts, staged.entry["key"], lambda df: df)

    def publish(
        self,
        *outputs: Output | StagedOutput,
        notes: dict | None = None,
        withdraw: Sequence[str] = (),
    ) -> None:
        """Write the outputs concurrently, then commit them and the notes atomically.

        Datasets named in ``withdraw`` are dropped from the new manifest.
        """
        staged_outputs = run_concurrently(
            self.spark, *(partial(self.write, output) for output in outputs)
        )
        with self._publishing:
            retained_datasets = {
                name: entry
                for name, entry in self._datasets.items()
                if name not in withdraw
            }
            manifest = {
                "version": self.version + 1,
                "notes": self.notes | (notes or {}),
                "datasets": retained_datasets
                | {staged.name: staged.entry for staged in staged_outputs},
            }
            self._files.create(
                self._version_file(manifest["version"]), json.dumps(manifest).encode()
            )
            self.version, self.notes, self._datasets = manifest.values()

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _parts(self, name: str, staged_entry: dict | None = None) -> list[dict]:
        entry = staged_entry or self._datasets.get(name, {"parts": []})
        part_lists = [entry["parts"]]
        while "earlier" in entry:
            manifest = json.loads(
                self._files.read_text(self._version_file(entry["earlier"]))
            )
            entry = manifest["datasets"][name]
            part_lists.append(entry["parts"])
        return [part for parts in reversed(part_lists) for part in parts]

    def _write_part(self, output: Output) -> dict:
        folder = f"{output.name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        part = {
            "folder": folder,
            "format": output.format,
            "partition_by": list(output.partition_by),
            "schema": output.rows.schema.jsonValue(),
        }
        path = f"{self.root}/{folder}"
        partition_cols = output.partition_by
        if output.buckets:
            num_buckets = next(
                (existing["buckets"] for existing in self._parts(output.name)),
                output.buckets,
            )
            part |= buckets.write_part(output.rows, path, *output.key, num_buckets)
        elif (
            output.format == "json"
            and len(partition_cols) == 1
            and self._files.is_mounted()
        ):
            size = write_partitioned_json(
                output.rows, self._files.absolute(path), *partition_cols
            )
            return part | {"bytes": size}
        else:
            compress = self.compress and not partition_cols
            write_files(output.rows, path, output.format, partition_cols, compress)
        if output.key:
            part["bytes"] = self._files.total_bytes(path)
        return part

    def _folded(self, output: Output) -> list[dict]:
        """Return the stored parts, compacting the latest ones if needed.

        A part is only compacted with at least as much newer data, so n runs leave about log n
        parts and rewrite each row about log n times.
        """
        parts = self._parts(output.name)
        sizes = [part.get("bytes", 0) for part in parts]
        for i in range(len(parts) - COMPACTION_PARTS + 1):
            if sizes[i] <= sum(sizes[i + 1 :]):
                merged_df = self._combine(parts[i:], output.key, lambda df: df)
                compacted = replace(
                    output, rows=merged_df, partition_by=parts[-1]["partition_by"]
                )
                return [*parts[:i], self._write_part(compacted)]
        return parts

    def _combine(
        self,
        parts: list[dict],
        key_cols: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if "buckets" in parts[0]:
            return buckets.read_parts(
                self.spark, self.root, parts, *key_cols, key_filter
            )
        if key_cols and len(parts) > 1:
            part_dfs = [
                self._load([part]).withColumn("_part", lit(i))
                for i, part in enumerate(parts)
            ]
            df = key_filter(union_preserving_strings(part_dfs))
            df = with_group_aggregates(
                df, key_cols, F.max("_part").alias("_newest"), min_rows=2
            )
            return df.where("_part = coalesce(_newest, _part)").drop("_part", "_newest")
        # Spark can read parts with matching metadata in one scan, unless they are partitioned.
        scan_groups = groupby(
            parts, lambda part: part if part["partition_by"] else part | {"folder": ""}
        )
        return key_filter(
            union_preserving_strings(
                [self._load(list(group)) for _, group in scan_groups]
            )
        )

    def _load(self, parts: list[dict]) -> DataFrame:
        folders = [f"{self.root}/{part['folder']}" for part in parts]
        schema = StructType.fromJson(parts[0]["schema"])
        return read_files(self.spark, folders, parts[0]["format"], schema)
