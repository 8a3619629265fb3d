"""Per-cell statistics: Getis-Ord Gi and Gi*, and the local forms of Moran's I and Geary's C.

Each returns one row per cell, measure and weighting. Undefined results are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridstats.functions.numbers import double, subtract_with_tolerance, variance
from gridstats.operators.joins import join_group_totals
from gridstats.operators.neighbourhoods import Neighbourhoods
from gridstats.operators.relational import summarise

# Critical value of the standard normal distribution for a two-sided test at the 5% level.
HOT_SPOT_Z_THRESHOLD = 1.96
IS_HOT = f"z >= {double(HOT_SPOT_Z_THRESHOLD)}"
SPOT_LABEL_EXPR = f"CASE WHEN {IS_HOT} THEN 'hot' WHEN z <= {double(-HOT_SPOT_Z_THRESHOLD)} THEN 'cold' ELSE 'none' END"
LOCAL_G_EXPR = "IF(lowest >= 0, try_divide(lag, total - value), NULL) AS g"


def _join_map_statistics(
    df: DataFrame, map_stats: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Join statistics with one row per group and measure, or one per measure if ungrouped."""
    if neighbourhoods.measures.by:
        return join_group_totals(
            df, map_stats, [*neighbourhoods.measures.by, "measure"]
        )
    return df.join(map_stats.hint("broadcast"), "measure")


def _select_cell_statistics(
    neighbourhoods: Neighbourhoods, moments: DataFrame, *stat_exprs: str
) -> DataFrame:
    base_columns = (
        *neighbourhoods.keys,
        "cell_id",
        *neighbourhoods.measures.carry,
        "value",
        "neighbour_count",
    )
    return _join_map_statistics(
        neighbourhoods.rows(), moments, neighbourhoods
    ).selectExpr(*base_columns, *stat_exprs)


def _z_score(
    lag: str,
    weight_sum: str,
    weight_squares: str,
    n: str,
    mean: str,
    variance_expr: str,
) -> str:
    """Build SQL for the z-score of a weighted sum over `n` cells (Ord and Getis, 1995)."""
    weight_dispersion = subtract_with_tolerance(
        f"({n}) * ({weight_squares})", f"({weight_sum}) * ({weight_sum})"
    )
    stddev = f"sqrt(({variance_expr}) * try_divide({weight_dispersion}, ({n}) - 1))"
    return f"try_divide(({lag}) - ({weight_sum}) * ({mean}), {stddev})"


def local_g_statistics(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute `g` (see `local_g`) along with `g_star` and `z` (see `local_g_star`) in one pass."""
    z = _z_score(
        "lag + value", "weight_sum + 1", "weight_squares + 1", "n", "mean", "variance"
    )
    g_star = "IF(lowest >= 0, try_divide(lag + value, total), NULL)"
    return _select_cell_statistics(
        neighbourhoods,
        neighbourhoods.moments(),
        LOCAL_G_EXPR,
        f"{g_star} AS g_star",
        f"{z} AS z",
    )


def local_g_star(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute `g_star`, the share of the total in each cell and its neighbours, and its `z`."""
    return local_g_statistics(neighbourhoods).drop("g")


def local_g(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute `g`, the neighbours' share of the total excluding the cell itself, and its `z`.

    The leave-one-out variance is derived by subtracting the cell's contribution from the overall
    variance. If the cell dominates the variance, that would leave only rounding error, so it is
    computed directly instead.
    """
    contribution = "try_divide(pow(value - mean, 2), n - 1)"
    dominates_variance = f"coalesce({contribution} > 0.9 * variance, false)"
    moments, keys = neighbourhoods.moments(), [*neighbourhoods.measures.by, "measure"]
    moments = summarise(
        _join_map_statistics(neighbourhoods.values(), moments, neighbourhoods),
        keys,
        *(f"max({name}) AS {name}" for name in moments.columns[len(keys) :]),
        f"{variance(f'IF({dominates_variance}, NULL, value)')} AS calm_variance",
    )
    leave_one_out_variance = f"IF({dominates_variance}, calm_variance, try_divide(n * (variance - {contribution}), n - 1))"
    z = _z_score(
        "lag",
        "weight_sum",
        "weight_squares",
        "n - 1",
        "try_divide(total - value, n - 1)",
        leave_one_out_variance,
    )
    return _select_cell_statistics(neighbourhoods, moments, LOCAL_G_EXPR, f"{z} AS z")


def local_moran(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute each cell's `local_i` (Anselin, 1995), `neighbour_mean` and `quadrant`.

    'HH' and 'LL' mark clusters of high and low values; 'HL' and 'LH' mark outliers.
    """
    neighbour_mean = "try_divide(lag, weight_sum)"
    quadrant = (
        f"concat(IF(value > mean, 'H', 'L'), IF({neighbour_mean} > mean, 'H', 'L'))"
    )
    return _select_cell_statistics(
        neighbourhoods,
        neighbourhoods.moments(),
        f"{neighbour_mean} AS neighbour_mean",
        f"try_divide((value - mean) * ({neighbour_mean} - mean), variance) AS local_i",
        f"IF(weight_sum > 0, {quadrant}, NULL) AS quadrant",
    )


def local_geary(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute Anselin's `local_c`: mean squared difference from neighbours, divided by variance."""
    local_c = "try_divide(squared_gaps, weight_sum * variance)"
    return _select_cell_statistics(
        neighbourhoods, neighbourhoods.moments(), f"{local_c} AS local_c"
    )


def smooth_counts(neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute `smoothed` counts using local empirical Bayes shrinkage (Marshall, 1991).

    Each count shrinks towards the mean of the cell and its neighbours: fully where the local
    variance is no greater than Poisson noise, and only slightly where it is much greater.
    """
    local_mean = "((lag + value) / (weight_sum + 1))"
    local_variance = f"(squared_gaps / (weight_sum + 1) - pow(value - {local_mean}, 2))"
    observed_weight = f"IF({local_variance} > {local_mean}, 1 - try_divide({local_mean}, {local_variance}), 0D)"
    base_columns = (
        *neighbourhoods.keys,
        "cell_id",
        *neighbourhoods.measures.carry,
        "value",
    )
    return neighbourhoods.rows().selectExpr(
        *base_columns,
        f"{local_mean} + {observed_weight} * (value - {local_mean}) AS smoothed",
    )
