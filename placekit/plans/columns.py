"""Jobs that train the column matcher and predict standard column names from cell values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from placekit.models.column_matcher import (
    COLUMN_KEY,
    STANDARD_NAMES,
    ColumnMatcher,
    accuracy_per_name,
)
from placekit.operators.catalogue import standard_columns
from placekit.operators.frames import checkpoint
from placekit.plans.workspace import Workspace, build_findings_output
from placekit.sources.raw_csv import get_file_metadata
from placekit.sources.store import Output

MODEL_PATHS = ("models/column_matcher/places", "models/column_matcher/weights")


def learn_columns(chunks: DataFrame, workspace: Workspace) -> None:
    """Train the model on files with trusted headers and the location master, then store it."""
    chunks = chunks.where("error IS NULL")
    model = ColumnMatcher.learn(
        chunks, _label_columns(chunks, workspace), workspace.master()
    )
    tables = (model.places, model.weights)
    workspace.publish(
        *(Output(name, rows, "parquet") for name, rows in zip(MODEL_PATHS, tables))
    )


def name_columns(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each column's ``predicted`` name from the stored model and its header-based ``label``.

    Also stores the prediction accuracy per name.
    """
    chunks = chunks.where("error IS NULL")
    predictions = ColumnMatcher(*map(workspace.require, MODEL_PATHS)).predict(chunks)
    results = _label_columns(chunks, workspace).join(predictions, COLUMN_KEY, "left")
    results = checkpoint(results.fillna({"filled_cells": 0}))
    workspace.publish(
        build_findings_output("column_accuracy", accuracy_per_name(results))
    )
    return results.select(*COLUMN_KEY, "header", "filled_cells", "label", "predicted")


def _label_columns(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    name = col("standard_name")
    columns = standard_columns(get_file_metadata(chunks), workspace.rules)
    return columns.select(
        *COLUMN_KEY, "header", when(name.isin(*STANDARD_NAMES), name).alias("label")
    )
