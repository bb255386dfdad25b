"""Shared job state: hierarchy, location master, registers, cleaned rows and reports."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    left,
    length,
    lit,
    lower,
    md5,
    when,
)

from placekit.functions.text import Text, replace_each, slug
from placekit.operators.documents import serialize_hierarchy, parse_hierarchy
from placekit.operators.frames import empty_frame, materialize_with_metrics, stage
from placekit.operators.hierarchy import NODE_COLUMNS, flatten
from placekit.operators.hierarchy_growth import filter_relevant_nodes, extend, new_nodes
from placekit.operators.location_codes import LocationCoder, abbreviations
from placekit.operators.location_master import PlaceValidator
from placekit.operators.lookup import Lookup
from placekit.session import (
    new_output_folder,
    get_compression_threshold,
    get_shuffle_partitions,
)
from placekit.sources.formats import is_corrupt_parquet
from placekit.sources.rules import Rules
from placekit.sources.schemas import SCHEMAS
from placekit.sources.store import Output, Store, StagedOutput
from placekit.sources.tables import Tables

log = logging.getLogger(__name__)

# The flat hierarchy used by jobs, and its nested JSON export for other tools.
NODES = "locations/nodes"
HIERARCHY = "locations/hierarchy"
ABBREVIATIONS = "locations/abbreviations"
MASTER_RECORDS = "locations/master_records"
MASTER_NAMES = "locations/master_names"
MASTER_CODES = "locations/master_codes"
# The school register as CSV, and its bucketed working copy.
SCHOOL_REGISTER = "facilities/education_facilities"
SCHOOL_BUCKETS = "buckets/education_facilities"

_MAX_FOLDER_NAME_LENGTH = 120


class Workspace(Store):
    """A store that manages the datasets shared between jobs.

    Until a job publishes a hierarchy, location master or school register, reads fall back
    to the corresponding table in ``seed``. Seed tables are never modified. ``rules``
    defaults to the seed's rules, or to the standard rules if there is no seed.

    Cleaned rows and reports always include ``source_file``. With ``folder_per_file`` they
    are also partitioned by file or report name, with no limit on the number of folders.

    ``compress`` works as in :class:`Store`. Text output is over ten times the size of the
    source tables, so it is enabled by default if the seed exceeds ``spark.placekit.plainBytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Tables | None = None,
        rules: Rules | None = None,
        folder_per_file: bool = False,
        compress: bool | None = None,
    ):
        if compress is None:
            compress = (
                seed is not None
                and seed.total_bytes() > get_compression_threshold(spark)
            )
        super().__init__(spark, root, compress=compress)
        self.seed = seed
        self.folder_per_file = folder_per_file
        self._rules = rules
        self._prepared: dict[str, tuple[list[str], Any]] = {}
        self._preparing = {name: threading.Lock() for name in (NODES, MASTER_RECORDS)}

    @classmethod
    def scratch(
        cls, seed: Tables, label: str, folder_per_file: bool = False
    ) -> Workspace:
        """Create a workspace in the shared folder for a single run over the seed tables."""
        root = new_output_folder(seed.spark, label)
        log.info("writing to %s", root)
        return cls(seed.spark, root, seed, folder_per_file=folder_per_file)

    @property
    def rules(self) -> Rules:
        """The header and alias settings."""
        return self._rules or (self.seed.rules if self.seed else Rules.standard())

    def publish(
        self,
        *outputs: Output | StagedOutput,
        notes: dict | None = None,
        withdraw: Sequence[str] = (),
    ) -> None:
        """Publish outputs. A full overwrite of the school register drops its bucketed copy."""
        names = {output.name for output in outputs}
        if SCHOOL_REGISTER in names and SCHOOL_BUCKETS not in names:
            withdraw = [*withdraw, SCHOOL_BUCKETS]
        super().publish(*outputs, notes=notes, withdraw=withdraw)

    def nodes(self) -> DataFrame | None:
        """Return the flat hierarchy, or None if it is missing or unreadable.

        Corrupt node files fall back to the JSON document so that codes are not reassigned.
        """
        if self._has_sound_nodes():
            return self.read(NODES)
        if NODES in self.names():
            log.warning("the flat hierarchy in %s is unreadable", self.root)
            return (
                parse_hierarchy(self.read(HIERARCHY))
                if HIERARCHY in self.names()
                else None
            )
        # Workspaces from release 0.1 contain only the nested hierarchy, one district per line.
        if HIERARCHY in self.names():
            return flatten(self.read(HIERARCHY))
        table = "location_hierarchy"
        return flatten(self.seed.spread(table)) if self._is_seeded(table) else None

    def write_hierarchy(self, nodes: DataFrame) -> tuple[StagedOutput, Output]:
        """Stage the nodes and return them with their JSON document, to be published together."""
        staged_output = self.write(build_nodes_output(nodes))
        return staged_output, Output(
            HIERARCHY, serialize_hierarchy(self.reread(staged_output)), "text"
        )

    def write_new_places(
        self, rows: DataFrame
    ) -> tuple[DataFrame, Sequence[StagedOutput | Output]]:
        """Add the places in ``rows`` to the hierarchy; return its nodes and the outputs to publish.

        For a stored hierarchy, only the referenced districts are read and only new nodes are
        appended. If there are no new nodes, the hierarchy and its JSON document are unchanged.
        """
        if HIERARCHY not in self.names() or not self._has_sound_nodes():
            outputs = self.write_hierarchy(extend(self.nodes(), rows))
            return self.reread(outputs[0]), outputs
        stored_nodes = self.read(NODES)
        added_nodes, metrics = materialize_with_metrics(
            new_nodes(rows, filter_relevant_nodes(stored_nodes, rows))
        )
        if not metrics["rows"]:
            return stored_nodes, ()
        staged_output = self.write(build_nodes_output(added_nodes, append=True))
        nodes = self.preview(staged_output)
        return nodes, (
            staged_output,
            Output(HIERARCHY, serialize_hierarchy(nodes), "text"),
        )

    def master(self) -> DataFrame:
        """Return the location master records, or an empty DataFrame if there is no master."""
        return self._state(MASTER_RECORDS, "location_master")

    def school_register(self) -> DataFrame:
        """Return the school register, or an empty DataFrame if there is none."""
        return self._state(SCHOOL_REGISTER, "education_facilities")

    def coder(self) -> LocationCoder:
        """Return a cached location coder for the current hierarchy."""
        return self._once(NODES, lambda: LocationCoder(self.nodes(), self._abbreviate))

    def validator(self) -> PlaceValidator:
        """Return a cached place validator for the current location master."""
        return self._once(MASTER_RECORDS, lambda: PlaceValidator(self.master()))

    def cleaned_rows(self, job: str, source_file: str | None = None) -> DataFrame:
        """Read a job's cleaned rows, optionally filtered to one source file."""
        rows = self.read(
            f"cleaned/{job}", lambda df: filter_by_source_file(df, source_file)
        )
        if rows is None:
            raise LookupError(f"the job {job} has not run in {self.root}")
        return rows.drop("file_folder")

    def cleaned_output(self, job: str, rows: DataFrame) -> Output:
        """Build a CSV output that replaces the job's cleaned rows from the same source files."""
        return self._per_file(
            f"cleaned/{job}", rows, "csv", ("source_file",), "source_file"
        )

    def report_output(
        self, name: str, reports: DataFrame, prefix: Text, upserted: str | None = None
    ) -> Output:
        """Build a JSON output with one timestamped report per file, named by prefix and timestamp.

        A stored report is kept if its results are unchanged, making reruns idempotent. The
        ``new_<upserted>`` and ``updated_<upserted>`` counts are excluded from the comparison,
        but a nonzero ``new_<upserted>`` always counts as a change.
        """
        stored_df = self.read(f"reports/{name}")
        if stored_df is not None:
            count_columns = (f"new_{upserted}", f"updated_{upserted}")
            compared_columns = (
                column for column in reports.columns if column not in count_columns
            )
            conditions = [
                f"this.{column} <=> stored.{column}" for column in compared_columns
            ]
            conditions += [f"this.{count_columns[0]} = 0"] if upserted else []
            is_unchanged = expr(" AND ".join(conditions))
            reports = reports.alias("this").join(
                stored_df.alias("stored"), is_unchanged, "left_anti"
            )
        now = datetime.now(UTC)
        timestamped_df = reports.withColumns(
            {
                "report_name": concat_ws("_", prefix, lit(f"{now:%Y%m%d_%H%M%S}")),
                "generated_at": lit(now),
            }
        )
        key = tuple(
            column for column in ("job", "source_file") if column in reports.columns
        )
        return self._per_file(
            f"reports/{name}", timestamped_df, "json", key, "report_name"
        )

    def file_findings_output(
        self, name: str, findings: DataFrame, checked_files: DataFrame
    ) -> Output:
        """Build an output that replaces findings only for ``checked_files``, by ``source_file``.

        If a rechecked file has no findings, its previous findings are removed.
        """
        stored_df = self.read(f"reports/{name}")
        if stored_df is not None:
            file_lookup = Lookup(
                checked_files.selectExpr(
                    "source_file AS key", "true AS value"
                ).distinct()
            )
            retained_df = file_lookup.probe(
                stored_df, ["source_file"], "_checked"
            ).where("_checked[0] IS NULL")
            findings = retained_df.drop("_checked").unionByName(findings)
        return build_findings_output(name, findings)

    def _once(self, name: str, factory: Callable[[], Any]) -> Any:
        """Return the cached result of ``factory``, rebuilding it when the dataset changes."""
        with self._preparing[name]:
            current_folders = self.folders(name)
            if name not in self._prepared or self._prepared[name][0] != current_folders:
                self._prepared[name] = current_folders, factory()
            return self._prepared[name][1]

    def _abbreviate(self, rows: DataFrame) -> DataFrame:
        """Assign abbreviations and publish them before use so later runs cannot reassign them."""
        self.publish(
            Output(ABBREVIATIONS, abbreviations(rows, self.read(ABBREVIATIONS)), "json")
        )
        return self.read(ABBREVIATIONS)

    def _per_file(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        key: tuple[str, ...],
        label_column: str,
    ) -> Output:
        if not self.folder_per_file:
            return Output(name, rows, file_format, key)
        full_slug = slug(label_column, "_")
        digest = left(md5(label_column), lit(12))
        truncated_slug = concat_ws(
            "_", left(full_slug, lit(_MAX_FOLDER_NAME_LENGTH)), digest
        )
        folder = when(
            length(full_slug) <= _MAX_FOLDER_NAME_LENGTH, full_slug
        ).otherwise(truncated_slug)
        rows = stage(rows.withColumn("file_folder", folder))
        # Range partitioning colocates a folder's rows but still splits very large files.
        range_columns = [
            "file_folder",
            "row_id" if "row_id" in rows.columns else "source_file",
        ]
        rows = rows.repartitionByRange(
            get_shuffle_partitions(self.spark), *range_columns
        )
        return Output(name, rows, file_format, key, partition_by=("file_folder",))

    def _has_sound_nodes(self) -> bool:
        return NODES in self.names() and not is_corrupt_parquet(
            self.spark, self.folders(NODES)
        )

    def _is_seeded(self, table: str) -> bool:
        return self.seed is not None and self.seed.is_readable(table)

    def _state(self, name: str, table: str) -> DataFrame:
        if name in self.names():
            return self.read(name)
        if self._is_seeded(table):
            return self.seed.read(table)
        return empty_frame(self.spark, SCHEMAS[table])


def filter_by_source_file(rows: DataFrame, source_file: str | None) -> DataFrame:
    """Return the rows from ``source_file``, or all rows if it is None."""
    return (
        rows if source_file is None else rows.where(col("source_file") == source_file)
    )


def build_nodes_output(nodes: DataFrame, append: bool = False) -> Output:
    """Build an output that overwrites or appends to the flat hierarchy."""
    return Output(NODES, nodes.select(*NODE_COLUMNS), "parquet", append=append)


def build_school_register_output(entries: DataFrame) -> Output:
    """Build the school register output, using each entry's ``_stored_id`` as its ``row_id``."""
    register_df = entries.selectExpr(
        "_stored_id AS row_id", "* EXCEPT (row_id, _stored_id)"
    )
    return Output(SCHOOL_REGISTER, register_df)


def build_findings_output(name: str, rows: DataFrame) -> Output:
    """Build a JSON output of a run's summary or findings that overwrites the previous run's."""
    return Output(f"reports/{name}", rows, "json")


def report_prefix(district: Text, label: Text) -> Column:
    """Build a report name prefix, e.g. 'abo_hills_health' from 'Abo Hills' and 'health'."""
    district_slug = replace_each(lower(coalesce(district, lit("unknown"))), {" ": "_"})
    return concat_ws("_", district_slug, label)
