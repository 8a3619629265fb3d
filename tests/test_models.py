from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from gridstats.operators.regression import predict_holdout_risks, spatial_lag_regression
from gridstats.operators.time_series import forecast_weekly_pattern
from gridstats.plans.models.jobs import cell_accident_forecast
from tests.support import (
    assert_same_rows,
    grid_of,
    make_lattice,
    collect_rows,
    make_df,
    write_tables,
)


def get_weekly_forecasts(spark, counts) -> list[float]:
    series_df = make_df(spark, "day INT, actual BIGINT", enumerate(counts, -9)).where(
        "actual > 0"
    )
    return [
        forecast
        for _, _, forecast in sorted(collect_rows(forecast_weekly_pattern(series_df)))
    ]


def test_forecast_repeats_weekly_pattern_regardless_of_holdout_values(spark):
    weekly_pattern = [3, 0, 0, 1, 5, 9, 2]
    assert get_weekly_forecasts(
        spark, weekly_pattern * 4 + [1000] * 28
    ) == pytest.approx(weekly_pattern * 4)
    assert get_weekly_forecasts(spark, weekly_pattern * 4 + [1000] * 27) == []


def test_forecast_decays_from_recent_level_toward_mean(spark):
    forecast = get_weekly_forecasts(spark, [10] * 70 + [20] * 35 + [1] * 28)
    assert 20 > forecast[0] > forecast[-1] > 40 / 3


def test_holdout_data_does_not_leak_into_cell_forecasts(spark, tmp_path):
    def run_forecast(scenario, extra_days):
        card_days = list(enumerate([*range(84), *extra_days]))
        start = datetime(2024, 1, 1)
        data_dir = write_tables(
            tmp_path / scenario,
            cards=[
                (card_id, None, None, None, start + timedelta(day), None)
                for card_id, day in card_days
            ],
            card_accidents=[(card_id,) for card_id, _ in card_days],
            geocodes=[(card_id, None, None, "0.5", "0.5") for card_id, _ in card_days],
            grid_cells=[(1, "0", "1", "0", "1"), (2, "5", "6", "0", "1")],
        )
        return cell_accident_forecast(spark, data_dir)

    assert_same_rows(run_forecast("calm", []), [(1, 28, 28.0), (2, 0, 0.0)])
    assert_same_rows(
        run_forecast("surge", [56, 83] * 50), [(1, 128, 28.0), (2, 0, 0.0)]
    )


def test_predicted_risks_match_true_risks_and_ignore_holdout_labels(spark):
    rng = random.Random(9)
    schema = "kind INT, hour INT, place INT, is_training BOOLEAN, label BOOLEAN"
    levels = [
        (kind, hour, place) for kind in (0, 1) for hour in (0, 1) for place in (0, 1)
    ]
    true_risks = {
        level: 1 / (1 + np.exp(1 - np.dot(level, (1, 0.5, 0.8)))) for level in levels
    }
    training_rows = [
        (*level, True, bool(rng.random() < true_risks[level]))
        for level in levels * 1500
    ]

    def predict_risks(holdout_label):
        holdout_rows = [
            (*level, False, holdout_label) for level in [*levels, (7, 7, 7)]
        ]
        cases_df = make_df(spark, schema, training_rows + holdout_rows)
        scored_rows = predict_holdout_risks(
            cases_df, "kind", ["hour"], ["place"]
        ).collect()
        return {(row.kind, row.hour, row.place): row.risk for row in scored_rows}

    predicted = predict_risks(True)
    assert predicted == pytest.approx(
        {**true_risks, (7, 7, 7): np.mean(list(true_risks.values()))}, abs=0.03
    )
    assert predict_risks(False) == pytest.approx(predicted, rel=1e-12)


def fit_spatial_lag_model(spark, boxes, predictor_expr, response_expr):
    grid = grid_of(spark, boxes)
    cells_df = grid.cells.selectExpr(
        "*", f"double({predictor_expr}) AS own", f"double({response_expr}) AS response"
    )
    return spatial_lag_regression(grid.with_cells(cells_df))


def test_lag_regression_matches_least_squares(spark):
    cell_ids = np.arange(12)
    predictor = cell_ids * cell_ids % 7
    response = cell_ids * 5 % 11
    weights = 1.0 * (np.abs(cell_ids[:, None] - cell_ids) == 1)
    design_matrix = np.column_stack(
        [np.ones(12), predictor, weights @ predictor / weights.sum(axis=1)]
    )
    coefficients = np.linalg.lstsq(design_matrix, response)[0]
    residuals = response - design_matrix @ coefficients
    residual_moran_i = (
        12 / weights.sum() * (residuals @ weights @ residuals) / (residuals @ residuals)
    )
    assert_same_rows(
        fit_spatial_lag_model(
            spark, make_lattice(12, 1), "cell_id * cell_id % 7", "cell_id * 5 % 11"
        ),
        [(12, *coefficients, 1 - residuals.var() / response.var(), residual_moran_i)],
    )


@pytest.mark.parametrize(
    ("boxes", "own", "response", "expected"),
    [
        (make_lattice(2, 2), "ln(1 + cell_id)", "cell_id", (4, *[None] * 5)),
        (make_lattice(9, 1)[::2], "cell_id", "cell_id", (5, *[None] * 5)),
        (
            make_lattice(6, 1),
            "cell_id % 4",
            "0.3 + 0.7 * (cell_id % 4)",
            (6, 0.3, 0.7, 0.0, 1.0, None),
        ),
        (make_lattice(6, 1), "cell_id % 4", "0.1", (6, 0.1, 0.0, 0.0, None, None)),
    ],
    ids=["collinear", "no neighbours", "perfect fit", "constant response"],
)
def test_degenerate_regressions(spark, boxes, own, response, expected):
    assert_same_rows(fit_spatial_lag_model(spark, boxes, own, response), [expected])
