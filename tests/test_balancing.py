"""Tests for population repair against a reference iterative proportional fitting (IPF)."""

import random

import numpy as np
import pytest

from placekit.plans.audits import REPAIRED_AREAS, repair_areas
from placekit.plans.workspace import Workspace
from placekit.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, create_df_from_dicts

FIELDS = "district subcounty parish population_male population_female population_total".split()
RNG = random.Random(0)
RANDOM_POPULATIONS = [
    (RNG.randint(1, 10 ** (1 + i % 5)), RNG.randint(1, 900)) for i in range(900)
]
AREA_ROWS = [
    ("Kel", None, None, 60, 40, 100),
    ("Kel", "Lek", None, 30, None, 50),
    ("Kel", "Lek", "Dorvan", 3, 2, 900),
    ("Kel", "Mir", None, 0, 10, 10),
    ("Kel", "Mir", "Tuk", 50, 50, 101),
    ("Abo", None, None, 70_000, 930_000, None),
    *(
        ("Abo", f"Place{i}", None, *counts, None)
        for i, counts in enumerate(RANDOM_POPULATIONS)
    ),
]


@pytest.fixture(scope="module")
def workspace(large_spark, tmp_path_factory):
    defaults = {"year": 2020, "received_at": "2021-01-01T00:00:00Z"}
    rows = [
        {"row_id": i, **defaults, **dict(zip(FIELDS, row))}
        for i, row in enumerate(AREA_ROWS)
    ]
    workspace = Workspace(large_spark, tmp_path_factory.mktemp("repair"))
    repair_areas(
        create_df_from_dicts(large_spark, rows, SCHEMAS["area_statistics"]), workspace
    )
    return workspace


def test_skewed_sibling_group_matches_reference_ipf(workspace):
    expected = np.array(RANDOM_POPULATIONS, float)
    row_totals = expected.sum(axis=1, keepdims=True) * 1e6 / expected.sum()
    for _ in range(2000):
        expected *= np.array([70_000, 930_000]) / expected.sum(axis=0)
        expected *= row_totals / expected.sum(axis=1, keepdims=True)
    fitted_df = workspace.read(REPAIRED_AREAS).where("row_id > 5").orderBy("row_id")
    assert np.array(fitted_df.select("male", "female").collect()) == pytest.approx(
        expected, rel=1e-10
    )


def test_children_of_unusable_row_become_anchors(workspace):
    repaired_df = workspace.read(REPAIRED_AREAS).where("district = 'Kel'")
    assert_same_rows(
        repaired_df.select(
            "subcounty", "parish", "year", "status", "male", "female", "total"
        ),
        [
            (None, None, 2020, "anchor", 60.0, 40.0, 100.0),
            ("Lek", None, 2020, "fitted", 60.0, 40.0, 100.0),
            ("Lek", "Dorvan", 2020, "fitted", 60.0, 40.0, 100.0),
            ("Mir", None, 2020, "unusable", None, None, None),
            ("Mir", "Tuk", 2020, "anchor", 50.5, 50.5, 101.0),
        ],
    )


def test_reports_all_changes_and_negligible_residual(workspace):
    changes = workspace.read("reports/repaired_figures").where("row_id IN (0, 1, 3, 4)")
    assert_same_rows(
        changes.select("row_id", "figure", "old_value", "new_value"),
        [
            (1, "male", 30, 60.0),
            (1, "female", None, 40.0),
            (1, "total", 50, 100.0),
            (4, "male", 50, 50.5),
            (4, "female", 50, 50.5),
        ],
    )
    residual_summary = workspace.read("reports/repair_gap").first()
    assert residual_summary.families == 3 and residual_summary.largest_gap < 1e-6
