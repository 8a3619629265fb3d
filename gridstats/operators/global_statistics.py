"""Global spatial autocorrelation statistics: Moran's I, Geary's C and Getis-Ord G, with z-scores.

Each is one aggregation over `Neighbourhoods` and returns one row per group, measure and weighting.
Undefined results are null: no pairs, constant values, or a variance over fewer than four cells.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from gridstats.functions.numbers import subtract_with_tolerance, variance
from gridstats.operators.neighbourhoods import Neighbourhoods
from gridstats.operators.relational import summarise

EXPECTED_I = "try_divide(-1D, n - 1)"

# Each statistic is a sum over pairs multiplied by a permutation-invariant normalisation factor.
MORAN_FACTOR = "try_divide(size, s0 * m2)"
GEARY_FACTOR = "try_divide(size - 1, 2 * s0 * m2)"
G_FACTOR = "IF(s0 > 0 AND lowest >= 0, try_divide(1D, total * total - squares), NULL)"


def _cross_products(value_col: str, lag_col: str, lag_source_col: str) -> str:
    """Return SQL for sum(w_ij * (a_i - mean(a)) * (b_j - mean(b))) using one-pass covariances."""
    centred_cov = f"covar_pop({value_col}, {lag_col}) - avg({lag_source_col}) * covar_pop({value_col}, weight_sum)"
    return f"count({value_col}) * ({centred_cov})"


def _compute_summary(hoods: Neighbourhoods) -> DataFrame:
    """Compute the statistics and their aggregates; `m2` sums squared deviations from the mean."""
    labels = [{"measure": name} for name in hoods.measures.names]
    return summarise(
        hoods.even_if_empty(hoods.rows(), labels),
        hoods.keys,
        "count(value) AS n",
        "double(count(value)) AS size",
        "coalesce(sum(value), 0D) AS total",
        "sum(value * value) AS squares",
        "avg(value) AS mean",
        "min(value) AS lowest",
        f"count(value) * {variance('value')} AS m2",
        "skewness(value) AS skewness",
        "IF(min(value) < max(value), kurtosis(value) + 3, NULL) AS kurtosis",
        "coalesce(sum(neighbour_count), 0) AS pair_count",
        "coalesce(sum(weight_sum), 0D) AS s0",
        "IF(count(value) = 0, 0D, 2 * sum(mutual_squares)) AS s1",
        "IF(count(value) = 0, 0D, 4 * sum(mutual_sum * mutual_sum)) AS s2",
        f"{_cross_products('value', 'lag', 'value')} AS cross_products",
        "sum(squared_gaps) AS squared_gaps",
        "sum(value * lag) AS products",
    ).selectExpr(
        "*",
        f"cross_products * {MORAN_FACTOR} AS moran_i",
        f"{EXPECTED_I} AS expected_i",
        f"squared_gaps * {GEARY_FACTOR} AS geary_c",
        "1D AS expected_c",
        f"products * {G_FACTOR} AS general_g",
        "try_divide(s0, size * (size - 1)) AS expected_g",
    )


def _with_z_score(
    summary: DataFrame, deviation: str, factor: str, row_ss: str, residual_ss: str
) -> DataFrame:
    """Add the permutation `variance` and `z` for a statistic's `deviation` from its expectation.

    A statistic is sum(w_ij * y_ij) for some matrix y of the values. Both matrices decompose into
    row effects and residuals; `row_ss` and `residual_ss` are those sums of squares for y. The
    variance equals Cliff and Ord's, but is written as a sum of two non-negative products to avoid
    catastrophic cancellation for large n.
    """
    m4 = "coalesce(kurtosis * m2 * m2 / size, 0D)"
    num_pairs = "(size * (size - 1))"
    unscaled_variance = (
        f"4 * weight_rows * ({row_ss}) / ((size - 1) * pow(size - 2, 2))"
        f" + 2 * weight_rest * ({residual_ss}) / (size * (size - 3))"
    )
    return (
        summary.selectExpr("* EXCEPT (size)", "IF(size >= 4, size, NULL) AS size")
        .selectExpr(
            "*",
            f"{subtract_with_tolerance('s2 / 4', 's0 * s0 / size')} AS weight_rows",
            f"{subtract_with_tolerance(m4, 'm2 * m2 / size')} AS value_rows",
        )
        .selectExpr(
            "*",
            subtract_with_tolerance(
                "s1 / 2", f"s0 * s0 / {num_pairs} + 2 * weight_rows / (size - 2)"
            )
            + " AS weight_rest",
            subtract_with_tolerance(
                "m2 * m2", f"{m4} + m2 * m2 / {num_pairs} + 2 * value_rows / (size - 2)"
            )
            + " AS value_rest",
        )
        .selectExpr("*", f"pow({factor}, 2) * ({unscaled_variance}) AS variance")
        .selectExpr("*", f"try_divide({deviation}, sqrt(variance)) AS z")
    )


def global_statistics(hoods: Neighbourhoods) -> DataFrame:
    """Return all three statistics, the cell count `n`, the values' `total` and `mean`, and `s0`."""
    return _compute_summary(hoods).select(
        *hoods.keys,
        *("n", "total", "mean", "pair_count", "s0"),
        *("moran_i", "expected_i", "geary_c", "general_g"),
    )


def moran(hoods: Neighbourhoods) -> DataFrame:
    """Compute Moran's I (1950). Values above its expectation indicate positive autocorrelation."""
    scored_df = _with_z_score(
        _compute_summary(hoods),
        "moran_i - expected_i",
        MORAN_FACTOR,
        "value_rows",
        "value_rest",
    )
    return scored_df.select(
        *hoods.keys,
        *("n", "pair_count", "s0", "s1", "s2", "kurtosis"),
        *("moran_i", "expected_i", "variance", "z"),
    )


def geary(hoods: Neighbourhoods) -> DataFrame:
    """Compute Geary's C (1954). Values below 1 indicate positive autocorrelation."""
    scored_df = _with_z_score(
        _compute_summary(hoods),
        "geary_c - 1",
        GEARY_FACTOR,
        "size * size * value_rows",
        "4 * value_rest",
    )
    return scored_df.select(
        *hoods.keys, "n", "pair_count", "s0", "geary_c", "expected_c", "variance", "z"
    )


def general_g(hoods: Neighbourhoods) -> DataFrame:
    """Compute the Getis-Ord General G (1992). A G above its expectation means high values cluster.

    The statistic is defined only for non-negative values.
    """
    scaled_mean = "(mean * (size - 2))"
    m3 = "IF(m2 > 0, skewness * m2 * sqrt(m2 / size), 0D)"
    row_ss = subtract_with_tolerance(
        f"{scaled_mean} * {scaled_mean} * m2 + value_rows", f"2 * {scaled_mean} * {m3}"
    )
    scored_df = _with_z_score(
        _compute_summary(hoods),
        "general_g - expected_g",
        G_FACTOR,
        row_ss,
        "value_rest",
    )
    return scored_df.select(
        *hoods.keys, "n", "pair_count", "s0", "general_g", "expected_g", "variance", "z"
    )


def cross_moran(hoods: Neighbourhoods) -> DataFrame:
    """Compute bivariate Moran's I (`cross_i`) and correlation (`same_cell_r`) per measure pair."""
    labels = [
        {"measure_a": a, "measure_b": b}
        for a, b in combinations(hoods.measures.names, 2)
    ]
    if not labels:
        raise ValueError("cross_moran needs at least two measures")
    stddev_product = f"sqrt({variance('value_a')} * {variance('value_b')})"
    cross_products = _cross_products("value_a", "lag_b", "value_b")
    return summarise(
        hoods.even_if_empty(hoods.measure_pairs(), labels),
        [*hoods.measures.by, "measure_a", "measure_b", "weighting"],
        f"try_divide({cross_products}, sum(weight_sum) * {stddev_product}) AS cross_i",
        f"try_divide(covar_pop(value_a, value_b), {stddev_product}) AS same_cell_r",
    )
