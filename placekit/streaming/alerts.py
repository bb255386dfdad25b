"""Raise an alert when a known district has sent no health survey for over a year.

Spark keeps each district's *sessions* in state: intervals in which deliveries arrived on time.
There is at most one per year, and the gaps between them are the alerts. An event-time timeout
fires when a district stops sending data, and a late row simply closes, shortens or splits a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.streaming import StreamingQuery

from placekit.operators.lookup import Lookup
from placekit.operators.places import clean_places
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output
from placekit.streaming.runner import MICROSECONDS_PER_HOUR, start

ALERTS = "live/overdue_districts"
DUE_DAYS = 365

_DUE_AFTER_MICROS = DUE_DAYS * 24 * MICROSECONDS_PER_HOUR
_GAPS_SCHEMA = "district string, silences array<struct<last bigint, next bigint>>"
# The largest epoch millisecond value that a timestamp can hold.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def watch_deliveries(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each district's alerts on change, using the latest event time as the current time."""
    district_lookup = Lookup(
        workspace.master().selectExpr("district AS key", "district AS value").distinct()
    )
    cleaned_df = clean_places(rows.select("district", "received_at"), workspace.rules)
    deliveries_df = district_lookup.probe(cleaned_df, ["district"], "known").selectExpr(
        "known[0] AS district",
        "unix_micros(received_at) AS at",
        f"unix_micros(received_at) - pmod(unix_micros(received_at), {_DUE_AFTER_MICROS}) AS period",
    )
    updates_df = (
        _with_watermark(_preaggregate_deliveries(deliveries_df))
        .groupBy("district")
        .applyInPandasWithState(
            _make_state_function(),
            _GAPS_SCHEMA,
            "limits array<bigint>, overdue boolean",
            "update",
            "EventTimeTimeout",
        )
    )

    def build_outputs(batch_df: DataFrame) -> list[Output]:
        return [Output(ALERTS, batch_df, "parquet", key=("district",))]

    return start("overdue_districts", updates_df, workspace, build_outputs, every)


def read_alerts(workspace: Workspace) -> DataFrame:
    """Return one row per gap: ``last_received_at``, ``due_at``, ``resolved_at`` (null if open)."""
    return (
        workspace.read(ALERTS)
        .select("district", inline("silences"))
        .selectExpr(
            "district",
            "timestamp_micros(last) AS last_received_at",
            f"timestamp_micros(last + {_DUE_AFTER_MICROS}) AS due_at",
            "timestamp_micros(next) AS resolved_at",
        )
    )


def _preaggregate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to the first and last delivery time per district and period.

    Only these can bound a gap. This shrinks hot keys before the shuffle without a streaming
    aggregation, which would keep its own state.
    """

    def aggregate_batches(batches):
        import pyarrow as pa

        for batch in batches:
            grouped = pa.table(batch).group_by(
                ["district", "period"], use_threads=False
            )
            sessions = grouped.aggregate([("at", "min"), ("at", "max")])
            yield from sessions.select(["district", "at_min", "at_max"]).to_batches()

    return deliveries_df.mapInArrow(
        aggregate_batches, "district string, at_min bigint, at_max bigint"
    )


def _with_watermark(sessions_df: DataFrame) -> DataFrame:
    """Advance the watermark with all rows, and emit known districts' rows with a null event time.

    Spark drops rows behind the watermark, but never those with a null event time. Watermarks have
    millisecond precision, so each microsecond is encoded as one millisecond.
    """
    event_time = f"timestamp_millis(greatest(0, least(at_max, {_MAX_TIMESTAMP_MS})))"
    event_times = expr(
        f"explode(if(district IS NULL, array({event_time}), array({event_time}, NULL)))"
    )
    watermarked_df = sessions_df.withColumn("clock", event_times).withWatermark(
        "clock", "0 seconds"
    )
    return watermarked_df.where("clock IS NULL")


def _make_state_function():
    """Build the state update function as a closure, so executors need not import this library."""

    def find_gaps(bounds: list[int], is_overdue: bool) -> list[dict]:
        gap_starts = bounds[1::2]
        gap_ends = [*bounds[2::2], *[None] * is_overdue]
        return [
            {"last": gap_start, "next": gap_end}
            for gap_start, gap_end in zip(gap_starts, gap_ends)
        ]

    def update_state(key, batches, state):
        import pandas as pd

        previous_bounds, was_overdue = state.get if state.exists else ([], False)
        sessions = set(zip(previous_bounds[::2], previous_bounds[1::2]))
        for batch in batches:
            sessions.update(zip(batch["at_min"].tolist(), batch["at_max"].tolist()))
        bounds = []
        for session_start, session_end in sorted(sessions):
            if bounds and session_start <= bounds[-1] + _DUE_AFTER_MICROS:
                bounds[-1] = max(bounds[-1], session_end)
            else:
                bounds += [session_start, session_end]
        due_at = bounds[-1] + _DUE_AFTER_MICROS
        is_overdue = due_at < state.getCurrentWatermarkMs()
        state.update((bounds, is_overdue))
        if not is_overdue:
            state.setTimeoutTimestamp(max(1, due_at))
        if (gaps := find_gaps(bounds, is_overdue)) != find_gaps(
            previous_bounds, was_overdue
        ):
            yield pd.DataFrame({"district": [key[0]], "silences": [gaps]})

    return update_state
