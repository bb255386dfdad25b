"""Upserts and soft deletes for stored streaming results that late data can still change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from placekit.operators.frames import union_all
from placekit.sources.store import Output, Store

_WITHDRAWN = "withdrawn"


def build_upsert_output(
    name: str, key_cols: Sequence[str], rows: DataFrame, stale_df: DataFrame | None
) -> Output:
    """Build an upsert of ``rows``, with a tombstone for each ``stale_df`` key not in ``rows``."""
    change_dfs = [rows.withColumn(_WITHDRAWN, lit(False))]
    if stale_df is not None:
        deleted_keys_df = stale_df.select(*key_cols).join(
            rows.select(*key_cols), list(key_cols), "left_anti"
        )
        change_dfs.append(deleted_keys_df.withColumn(_WITHDRAWN, lit(True)))
    return Output(name, union_all(change_dfs), "parquet", key=tuple(key_cols))


def read_active_rows(
    store: Store,
    name: str,
    key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame | None:
    """Return the stored rows excluding tombstones, or None before the first batch."""
    df = store.read(name, key_filter)
    return None if df is None else df.where(~col(_WITHDRAWN)).drop(_WITHDRAWN)
