"""Jobs that precompute summaries for later queries: service scorecards and school sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from placekit.operators import sketches
from placekit.operators.enrolment import SCHOOL_KEY, with_school_year_keys
from placekit.operators.services import service_scorecard
from placekit.plans.workspace import Workspace
from placekit.sources.store import Output

SCORECARD = "summaries/service_scorecard"
SCHOOL_SKETCHES = "summaries/schools_per_year"


def publish_scorecard(
    schools_df: DataFrame, health_df: DataFrame, workspace: Workspace
) -> None:
    """Publish the scorecard sorted by district to enable data skipping on district filters."""
    scorecard = service_scorecard(schools_df, health_df, workspace.rules)
    workspace.publish(
        Output(SCORECARD, scorecard.orderBy("district", "sector"), "parquet")
    )


def read_scorecard(workspace: Workspace, district: str | None = None) -> DataFrame:
    """Read the stored scorecard, optionally filtered to one district."""
    scorecard = workspace.require(SCORECARD)
    return (
        scorecard if district is None else scorecard.where(col("district") == district)
    )


def update_school_sketches(enrolment_df: DataFrame, workspace: Workspace) -> None:
    """Merge the schools in new enrolment rows into the stored sketch for each year.

    The update is incremental and idempotent: earlier rows are not reread, and reloading
    the same rows does not change the estimates.
    """
    sketches_df = sketches.sketch(
        with_school_year_keys(enrolment_df, workspace.rules),
        "year",
        xxhash64(*SCHOOL_KEY),
    )
    if (stored_df := workspace.read(SCHOOL_SKETCHES)) is not None:
        sketches_df = sketches.merge_sketches(sketches_df.union(stored_df), "year")
    workspace.publish(Output(SCHOOL_SKETCHES, sketches_df, "parquet"))


def estimate_school_overlaps(workspace: Workspace) -> DataFrame:
    """Estimate school counts and overlap for each pair of years using only the stored sketches."""
    overlaps = sketches.estimate_overlaps(workspace.require(SCHOOL_SKETCHES), "year")
    return overlaps.toDF(
        "year_a", "year_b", "schools_a", "schools_b", "in_either", "in_both"
    )
