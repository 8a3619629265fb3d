"""Regression models fitted from aggregates to avoid repeated scans of the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.functions.numbers import double, variance
from gridstats.operators.global_statistics import global_statistics
from gridstats.operators.grid import Grid
from gridstats.operators.joins import join_group_totals, lookup_join, apply_join_hint
from gridstats.operators.neighbourhoods import Measures
from gridstats.operators.relational import create_literal_df, summarise
from gridstats.operators.weights import by_contiguity
from gridstats.workspace import checkpoint_with_metrics

# Variance fractions below this threshold are treated as rounding error.
ZERO_TOLERANCE = 1e-12
# L2 penalty: the Fisher information at which a factor level's effect is shrunk by half.
SHRINKAGE = 10.0


def spatial_lag_regression(grid: Grid, radius: float = SEARCH_RADIUS) -> DataFrame:
    """Regress each cell's `response` on its `own` predictor and that predictor's neighbour mean.

    Returns one row with `n`, the least-squares coefficients, `r_squared` and `residual_i` (Moran's
    I of the residuals). If there is no unique solution, all columns except `n` are null.
    """
    neighbourhoods = by_contiguity(
        grid, Measures(["own"], carry=[*BOUNDS, "response"]), radius
    )
    cells, moments = checkpoint_with_metrics(
        neighbourhoods.rows().selectExpr(
            "cell_id",
            *BOUNDS,
            "value AS u",
            "coalesce(try_divide(lag, weight_sum), 0D) AS v",
            "response AS w",
        ),
        "count(*) AS n",
        *(f"avg({name}) AS {name}" for name in "uvw"),
        *(f"{variance(name)} AS {name}{name}" for name in "uvw"),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in ("uv", "uw", "vw")),
    )
    fit = _solve_least_squares(moments)
    columns = {"n": f"{moments['n']}L"}
    for name in ("intercept", "own_slope", "lag_slope", "r_squared"):
        columns[name] = double(fit[name]) if name in fit else "double(NULL)"
    if fit.get("r_squared", 1) > 1 - ZERO_TOLERANCE:
        return create_literal_df(
            cells.sparkSession, [{**columns, "residual_i": "double(NULL)"}]
        )
    predicted = "{intercept} + {own_slope} * u + {lag_slope} * v".format(**columns)
    residuals = grid.with_cells(
        cells.selectExpr("cell_id", *BOUNDS, f"w - ({predicted}) AS value")
    )
    return global_statistics(by_contiguity(residuals, radius=radius)).selectExpr(
        *(f"{value} AS {name}" for name, value in columns.items()),
        "moran_i AS residual_i",
    )


def _solve_least_squares(moments: dict[str, float]) -> dict[str, float]:
    """Fit w = a + b * u + c * v from means and covariances, omitting undefined results."""
    if (
        moments["n"] < 3
        or moments["uu"] == 0
        or moments["vv"] <= (ZERO_TOLERANCE * moments["v"]) ** 2
    ):
        return {}
    determinant = moments["uu"] * moments["vv"] - moments["uv"] ** 2
    if determinant <= ZERO_TOLERANCE * moments["uu"] * moments["vv"]:
        return {}
    own_slope = (
        moments["uw"] * moments["vv"] - moments["vw"] * moments["uv"]
    ) / determinant
    lag_slope = (
        moments["vw"] * moments["uu"] - moments["uw"] * moments["uv"]
    ) / determinant
    fit = {
        "intercept": moments["w"] - own_slope * moments["u"] - lag_slope * moments["v"],
        "own_slope": own_slope,
        "lag_slope": lag_slope,
    }
    if moments["ww"] > 0:
        fit["r_squared"] = (
            own_slope * moments["uw"] + lag_slope * moments["vw"]
        ) / moments["ww"]
    return fit


def _add_factor_effect(patterns: DataFrame, factor: str) -> DataFrame:
    """Update `log_odds` with one penalised Newton step for each level of `factor`."""
    level_window = f"OVER (PARTITION BY {factor})"
    newton_step = (
        f"sum(positives - trials * risk) {level_window}"
        f" / (sum(trials * risk * (1 - risk)) {level_window} + {double(SHRINKAGE)})"
    )
    return patterns.selectExpr("*", "1 / (1 + exp(-log_odds)) AS risk").selectExpr(
        "* EXCEPT (log_odds, risk)", f"log_odds + {newton_step} AS log_odds"
    )


def predict_holdout_risks(
    cases: DataFrame, base_factor: str, common: Sequence[str], nested: Sequence[str]
) -> DataFrame:
    """Fit the boolean `label` on `is_training` rows and return the holdout rows with their `risk`.

    The model is logistic and additive in categorical factors, which are fitted sequentially. It
    starts from the positive rate per level of `base_factor`, then fits the low-cardinality `common`
    factors, then the `nested` factors from coarse to fine (e.g. district, then square), which may
    have any cardinality. Factors must not be null. Levels without training rows have no effect.
    """
    coarse_factors = [base_factor, *common]
    factors = [base_factor, *common, *nested]
    patterns, metrics = checkpoint_with_metrics(
        summarise(
            cases,
            factors,
            "count_if(is_training) AS trials",
            "count_if(is_training AND label) AS positives",
        ),
        "coalesce((sum(positives) + 0.5D) / (sum(trials) + 1), 0.5D) AS rate",
        "count(*) AS patterns",
    )
    base_window = f"OVER (PARTITION BY {base_factor})"
    base_rate = f"(sum(positives) {base_window} + {double(metrics['rate'])}) / (sum(trials) {base_window} + 1)"
    coarse_patterns = (
        summarise(
            patterns,
            coarse_factors,
            "sum(trials) AS trials",
            "sum(positives) AS positives",
        )
        .selectExpr("*", f"{base_rate} AS rate")
        .selectExpr("* EXCEPT (rate)", "ln(rate / (1 - rate)) AS log_odds")
    )
    for factor in common:
        coarse_patterns = _add_factor_effect(coarse_patterns, factor)
    patterns = join_group_totals(
        patterns, coarse_patterns.select(*coarse_factors, "log_odds"), coarse_factors
    )
    for factor in nested:
        patterns = _add_factor_effect(patterns, factor)
    risks = patterns.selectExpr(*factors, "1 / (1 + exp(-log_odds)) AS risk")
    return lookup_join(
        cases.where("NOT is_training"),
        apply_join_hint(risks, metrics["patterns"]),
        factors,
    )
