"""Streaming updates to the facility register and the place hierarchy from survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from placekit.functions.places import LEVELS
from placekit.operators.facilities import identify
from placekit.operators.frames import (
    fill_null_strings,
    checkpoint,
    latest_per_key,
    materialize_with_metrics,
)
from placekit.operators.hierarchy_growth import filter_relevant_nodes, extend, new_nodes
from placekit.operators.places import clean_places
from placekit.plans.workspace import HIERARCHY, NODES, Workspace, build_nodes_output
from placekit.sources.store import Output
from placekit.streaming.runner import start

LIVE_REGISTER = "live/facilities"


def keep_register_current(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each facility's most recently received row into :data:`LIVE_REGISTER`.

    Spark's state holds the latest row per facility, so a late file never overwrites a newer
    one and a batch writes only the facilities it updated. There is no watermark, because the
    state holds the entire register.
    """
    coder = workspace.coder()
    visits = identify(rows, workspace.rules).select(
        "facility_id", "received_at", "row_id", "facility_name", *LEVELS
    )
    latest_visits = latest_per_key(
        visits,
        ["facility_id"],
        F.min("received_at").alias("first_received_at"),
        count("*").alias("reports"),
    )

    def build_outputs(batch: DataFrame) -> list[Output]:
        coded = fill_null_strings(coder.assign(checkpoint(batch)))
        return [Output(LIVE_REGISTER, coded, "parquet", key=("facility_id",))]

    return start("facility_register", latest_visits, workspace, build_outputs, every)


def grow_hierarchy(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Merge each batch's places into the workspace's hierarchy, preserving existing codes.

    Once the hierarchy is stored, a batch processes only the districts it references and appends
    only new nodes. The JSON document is unpublished because it would go stale; export it on demand.
    """
    places = clean_places(rows.select("row_id", *LEVELS), workspace.rules)

    def build_outputs(batch: DataFrame) -> list[Output]:
        stored_nodes = workspace.nodes()
        if stored_nodes is None or NODES not in workspace.names():
            return [build_nodes_output(extend(stored_nodes, batch))]
        added_nodes, metrics = materialize_with_metrics(
            new_nodes(batch, filter_relevant_nodes(stored_nodes, batch))
        )
        return [build_nodes_output(added_nodes, append=True)] if metrics["rows"] else []

    return start(
        "hierarchy", places, workspace, build_outputs, every, withdraw=[HIERARCHY]
    )
