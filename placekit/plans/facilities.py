"""Facility job: clean rows, extend the hierarchy, assign codes, validate and upsert into a register.

There is one register per theme. Each file replaces existing rows with matching
facility ids. Rows without an id are appended, once per file.

A register is published as CSV. From its first update on, a copy bucketed by key is also stored,
so that a run shuffles only the incoming rows and never parses the CSV again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    nvl2,
    transform,
    when,
)

from placekit.functions.checks import coordinate_status
from placekit.functions.facilities import facility_id
from placekit.functions.files import DEFAULT_THEME
from placekit.functions.headers import COORDINATE_ROLES
from placekit.functions.places import LEVELS
from placekit.functions.text import camel_case, lookup_value
from placekit.operators import catalogue, facilities, quality, registers
from placekit.operators.frames import (
    checkpoint,
    compute_once,
    run_concurrently,
    stage,
    union_all,
)
from placekit.operators.location_codes import LocationCoder
from placekit.operators.lookup import (
    SERIAL,
    GroupSummary,
    filter_by_serials,
    with_serials,
)
from placekit.operators.places import clean_places
from placekit.operators.tabulate import Tabulation
from placekit.plans.batch import BatchResult, run_batch
from placekit.plans.workspace import Workspace, filter_by_source_file, report_prefix
from placekit.session import get_shuffle_partitions
from placekit.sources.conventions import ROLE_COLUMNS
from placekit.sources.rules import Rules
from placekit.sources.store import Output, StagedOutput

# Columns read by the quality checks, and columns the job adds to register rows.
_CHECKED_COLUMNS = (
    "row_id",
    "source_file",
    "data_type",
    "thematic_area",
    *LEVELS,
    "facility_name",
    "raw_latitude",
    "raw_longitude",
    "status",
)
_DERIVED_COLUMNS = ("location_code", "facility_id", "thematic_area")
_UPSERT_KEY = ["thematic_area", "_entry"]


def register_name(theme: str) -> str:
    """Return the register name for a theme."""
    return f"{'facilities' if theme == DEFAULT_THEME else theme}_facilities_cleaned"


def read_register(workspace: Workspace, theme: str) -> DataFrame | None:
    """Read a theme's register, or return None if no file has been loaded for that theme."""
    return workspace.read(f"facilities/{register_name(theme)}")


def build_register_output(rows: DataFrame, theme: str) -> Output:
    """Build the output that stores rows as a theme's register, in fully quoted CSV."""
    return Output(f"facilities/{register_name(theme)}", rows)


def bucketed_name(theme: str) -> str:
    """Return the dataset name of a theme's bucketed register."""
    return f"buckets/{register_name(theme)}"


def find_facilities(
    workspace: Workspace, theme: str, facility_ids: Sequence[str]
) -> DataFrame:
    """Return the register rows with the given facility ids, using bucket pruning if available."""
    key_filter = col("_entry").isin(*facility_ids)
    register = workspace.read(bucketed_name(theme), lambda rows: rows.where(key_filter))
    if register is None:
        register = workspace.require(f"facilities/{register_name(theme)}")
    return register.where(col("facility_id").isin(*facility_ids)).drop("_entry")


def build_quality_output(reports: DataFrame, workspace: Workspace) -> Output:
    """Build the output for quality reports, named by first row's district, theme and timestamp."""
    prefix = report_prefix("first_district", "thematic_area")
    return workspace.report_output(
        "facility_quality", reports, prefix, upserted="records"
    )


def check_health_rows(rows: DataFrame, workspace: Workspace) -> quality.FacilityChecks:
    """Run the job's quality checks on health survey rows without storing anything."""
    prepared, validator = run_concurrently(
        workspace.spark,
        lambda: checkpoint(
            _prepare_health_rows(rows, workspace.rules).select(*_CHECKED_COLUMNS)
        ),
        workspace.validator,
    )
    return quality.FacilityChecks(validator.check(prepared))


def load_health_facilities(
    rows: DataFrame, workspace: Workspace, source_file: str | None = None
) -> DataFrame:
    """Run the job on health survey rows from one or all source files; return the stored register."""

    def format_register(coded: DataFrame, theme: str) -> DataFrame:
        projected = coded.selectExpr(*rows.columns, *_DERIVED_COLUMNS)
        return facilities.clean_fields(
            projected, workspace.rules.conventions, except_for=_DERIVED_COLUMNS
        )

    prepared = _prepare_health_rows(
        filter_by_source_file(rows, source_file), workspace.rules
    )
    _, outputs = _FacilityLoad(prepared, ["health"], format_register, workspace).write()
    workspace.publish(*outputs)
    return read_register(workspace, "health")


def load_facility_files(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the job on raw files with arbitrary headers and themes; return per-file outcomes."""
    conventions = workspace.rules.conventions

    def process_batch(valid_chunks: DataFrame) -> BatchResult:
        table = Tabulation(valid_chunks, group="thematic_area")
        themes = list(
            filter(
                table.is_used_by, dict.fromkeys([*conventions.themes, DEFAULT_THEME])
            )
        )
        records = _prepare_records(table, workspace.rules)
        records = records.withColumn(
            "row_id", col("row_id") + _get_max_row_id(workspace, themes)
        )
        format_register = partial(table.widen, after=_DERIVED_COLUMNS)
        reports, outputs = _FacilityLoad(
            records, themes, format_register, workspace
        ).write()
        register = lookup_value(
            "thematic_area", {theme: register_name(theme) for theme in themes}
        )
        summary_columns = (
            "source_file",
            "data_type",
            "thematic_area",
            "valid_coordinates",
            "facilities",
        )
        return BatchResult(
            outputs, reports.select(*summary_columns, register.alias("register_name"))
        )

    field_kinds = transform(
        "names", lambda name: facilities.field_kind(name, conventions)
    )
    annotated_chunks = catalogue.describe_files(chunks, workspace.rules).withColumns(
        {"job": lit("facility"), "kinds": field_kinds}
    )
    return run_batch("facility_files", annotated_chunks, workspace, process_batch)


def _get_max_row_id(workspace: Workspace, themes: Sequence[str]) -> int:
    """Return the highest ``row_id`` in the themes' registers, used as the offset for new rows."""
    stored = (_ensure_bucketed_register(workspace, theme) for theme in themes)
    row_ids = [register.select("row_id") for register in stored if register is not None]
    return (
        union_all(row_ids).agg(greatest(F.max("row_id"), lit(0))).first()[0]
        if row_ids
        else 0
    )


def _ensure_bucketed_register(workspace: Workspace, theme: str) -> DataFrame | None:
    """Return a theme's bucketed register, creating it from the CSV if needed, or None if absent."""
    if bucketed_name(theme) not in workspace.names():
        if (register := read_register(workspace, theme)) is None:
            return None
        workspace.publish(_build_bucketed_output(register, theme))
    return workspace.read(bucketed_name(theme))


def _build_bucketed_output(rows: DataFrame, theme: str) -> Output:
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    return Output(
        bucketed_name(theme),
        _with_upsert_key(rows),
        "parquet",
        ("_entry",),
        buckets=num_buckets,
    )


def _with_coordinate_status(rows: DataFrame) -> DataFrame:
    return rows.withColumn("status", coordinate_status("raw_latitude", "raw_longitude"))


def _prepare_health_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    annotated = facilities.identify(rows, rules).selectExpr(
        "*",
        *(f"geo_points_{axis} AS raw_{axis}" for axis in COORDINATE_ROLES),
        "'facility' AS data_type",
        "'health' AS thematic_area",
    )
    return _with_coordinate_status(annotated)


def _prepare_records(table: Tabulation, rules: Rules) -> DataFrame:
    """Return records with the job's working columns added and their cell values cleaned."""
    records = table.records(
        "data_type", "thematic_area", "kinds", *ROLE_COLUMNS, merge_equal_names=True
    )
    role_exprs = {
        **{level: catalogue.role_cell(level) for level in LEVELS},
        **{f"raw_{axis}": catalogue.role_cell(axis) for axis in COORDINATE_ROLES},
        "facility_name": camel_case(catalogue.role_cell("name")),
    }

    def clean_value(cell: Column, index: Column) -> Column:
        places = (
            when(index + 1 == col(f"{level}_col"), col(level)) for level in LEVELS
        )
        return coalesce(*places, facilities.clean_cell(get("kinds", index), cell))

    has_id_columns = expr(
        "name_col IS NOT NULL AND coalesce(subcounty_col, district_col) IS NOT NULL"
    )
    place = nvl2("subcounty_col", "subcounty", "district")
    with_places = clean_places(compute_once(records, role_exprs), rules)
    with_ids = compute_once(
        with_places,
        {"facility_id": when(has_id_columns, facility_id("facility_name", place))},
    )
    cells = transform("merged_cells", clean_value)
    prepared = _with_coordinate_status(with_ids).withColumn("cells", cells)
    return prepared.drop("merged_cells", "kinds", *ROLE_COLUMNS)


def _with_upsert_key(rows: DataFrame) -> DataFrame:
    """Add the upsert key ``_entry``. Facility ids have no colon, so never collide with file keys."""
    upsert_key = expr("coalesce(nullif(facility_id, ''), 'file:' || source_file)")
    return rows.withColumn("_entry", upsert_key)


class _FacilityLoad:
    """A single job run on prepared rows. ``format_register`` maps rows to a register's schema.

    The rows are cleaned once and staged as Parquet. Planning and validation read only a few
    columns; the rest are read once, when the output is written.
    """

    def __init__(
        self,
        prepared: DataFrame,
        themes: Sequence[str],
        format_register: Callable[[DataFrame, str], DataFrame],
        workspace: Workspace,
    ):
        self._prepared = stage(with_serials(_with_upsert_key(prepared)))
        self._themes = themes
        self._layout = format_register
        self._workspace = workspace
        self._rows = self._prepared.select(*_CHECKED_COLUMNS, "facility_id", "_entry")
        self._stored = [
            theme
            for theme in themes
            if _ensure_bucketed_register(workspace, theme) is not None
        ]
        (self._nodes, self._grown), (self._order, self._marked), self._checks = (
            run_concurrently(
                workspace.spark,
                lambda: workspace.write_new_places(self._rows),
                self._plan_upsert,
                lambda: quality.FacilityChecks(workspace.validator().check(self._rows)),
            )
        )

    def write(self) -> tuple[DataFrame, list[StagedOutput]]:
        """Publish the hierarchy; return the reports and the other outputs, staged for publishing."""
        staged_registers, (reports, staged_reports), staged_issues = run_concurrently(
            self._workspace.spark,
            self._write_registers,
            self._write_reports,
            self._write_issues,
        )
        return reports, [*staged_registers, staged_reports, staged_issues]

    def _plan_upsert(self) -> tuple[GroupSummary, DataFrame]:
        """Return the file order and the upsert action for each row."""
        file_order = registers.file_order(self._rows)
        keys = self._rows.select("_entry").distinct()
        existing = [
            self._workspace.read(
                name, lambda rows: rows.join(keys, "_entry", "left_semi")
            )
            for name in map(bucketed_name, self._stored)
        ]
        incoming = self._prepared.select(
            SERIAL, "source_file", "facility_id", *_UPSERT_KEY
        )
        incoming = file_order.onto(incoming)
        flagged = registers.Upsert(incoming, existing, _UPSERT_KEY).mark(incoming)
        return file_order, checkpoint(flagged.drop("_batch", *_UPSERT_KEY))

    def _write_registers(self) -> list[StagedOutput]:
        # Publish the hierarchy first, so that stored rows never reference a missing location code.
        publish_tasks = (
            [partial(self._workspace.publish, *self._grown)] if self._grown else []
        )
        coded, *_ = run_concurrently(
            self._workspace.spark, self._code_survivors, *publish_tasks
        )
        write_tasks = (
            partial(self._write_register, coded, theme) for theme in self._themes
        )
        return [
            output
            for outputs in run_concurrently(self._workspace.spark, *write_tasks)
            for output in outputs
        ]

    def _code_survivors(self) -> DataFrame:
        retained_rows = filter_by_serials(
            self._prepared, self._marked.where("_survives")
        )
        return LocationCoder(self._nodes).assign(retained_rows)

    def _write_register(self, coded: DataFrame, theme: str) -> list[StagedOutput]:
        register = self._layout(coded.where(col("thematic_area") == theme), theme)
        staged = []
        if theme in self._stored:
            staged.append(
                self._workspace.write(_build_bucketed_output(register, theme))
            )
            register = self._workspace.preview(*staged).drop("_entry")
        return [*staged, self._workspace.write(build_register_output(register, theme))]

    def _write_reports(self) -> tuple[DataFrame, StagedOutput]:
        change_counts = self._marked.groupBy("source_file").agg(
            expr("count_if(NOT _is_update) AS new_records"),
            expr("count_if(_is_update) AS updated_records"),
            expr("count(DISTINCT facility_id) AS facilities"),
        )
        reports = checkpoint(self._checks.reports().join(change_counts, "source_file"))
        return reports, self._workspace.write(
            build_quality_output(reports, self._workspace)
        )

    def _write_issues(self) -> StagedOutput:
        issues = self._checks.issues()
        files = self._order.table
        output = self._workspace.file_findings_output("facility_issues", issues, files)
        return self._workspace.write(output)
