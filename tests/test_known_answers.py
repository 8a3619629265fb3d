"""Tests against results computed by hand, independently of the SQL definitions.

The grid is a row of three adjacent cells, 0.02° wide, with 3, 1 and 1 accidents.
"""

from __future__ import annotations

import math

import pytest
from gridstats.plans.legacy.jobs import run_legacy_job
from gridstats.sources.tables import ParquetTables
from tests.support import assert_same_rows, write_tables

STEP_KM = 0.02 * 111.139


def test_circle_rule_with_asymmetric_neighbor_pair(spark, tmp_path):
    # Only the tall cell's circle reaches cell 3, so the pairs have counts (3, 1), (1, 3), (3, 2).
    cells = [(1, "0", "0.02", "0", "0.03"), (2, "0.02", "0.022", "0.02", "0.022")]
    points = [("0.01", "0.01"), ("0.021", "0.021"), ("0.011", "0.033")]
    data_dir = write_tables(
        tmp_path,
        cards=[(card_id, *[None] * 5) for card_id in range(3)],
        card_accidents=zip([0, 0, 0, 1, 2, 2]),
        geocodes=[
            (card_id, None, None, *point) for card_id, point in enumerate(points)
        ],
        grid_cells=[*cells, (3, "0.01", "0.012", "0.032", "0.034")],
    )
    result_df = run_legacy_job(
        ParquetTables(spark, data_dir), rule="circle", radius=0.001
    )
    assert_same_rows(result_df, [(3, 3, 3, 1.0, 7 / 3, -2 / (8 / 3), -0.5)])
