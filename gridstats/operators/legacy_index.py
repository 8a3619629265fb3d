"""The legacy variant of Moran's I, kept for continuity with previously reported results.

It is not the published statistic, and its values are not comparable with it:

* the sums include only pairs of non-empty neighbours within a distance range;
* distances are measured between legacy centres;
* the mean and the denominator are computed over those pairs, not over cells;
* `n` and `s0` nevertheless count all cells and all neighbour pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.functions.numbers import double
from gridstats.operators.global_statistics import EXPECTED_I
from gridstats.operators.grid import Grid
from gridstats.operators.neighbours import (
    LEGACY_KM,
    columns_equal_expr,
    join_rectangles_by_circle,
    join_nearby_rectangles,
    neighbour_count_expr,
)
from gridstats.operators.relational import explode_records_expr, summarise

MAX_KM = 5.0
BOUNDARY = "interior"
NEIGHBOUR_RULES = ("gap", "circle")


def legacy_moran(
    grid: Grid,
    ranges_km: Sequence[tuple[float, float]] = ((0.0, MAX_KM),),
    radius: float = SEARCH_RADIUS,
    rule: str = "gap",
) -> DataFrame:
    """Compute legacy Moran's I of the integer `value` column, one row per closed distance range.

    With `rule` 'gap', cells at most `radius` apart are neighbours. With 'circle', neighbours are
    defined as in `circle_neighbours` and may be asymmetric. Cell ids are not required. All ranges
    share one aggregation of exact integer sums, which are mean-centred afterwards.
    """
    if rule not in NEIGHBOUR_RULES:
        raise ValueError(f"rule must be one of {NEIGHBOUR_RULES}, got {rule!r}")
    dedup_keys = [*BOUNDS, "value"]
    distinct_cells = summarise(grid.cells, dedup_keys, "count(*) AS copies")
    if rule == "circle":
        pairs = join_rectangles_by_circle(distinct_cells, radius)
    else:
        pairs = join_nearby_rectangles(
            grid.with_cells(distinct_cells), distinct_cells, radius
        )
    pairs = pairs.selectExpr(
        f"IF({columns_equal_expr(dedup_keys)}, a.copies, 0) AS own_cells",
        f"a.copies * {neighbour_count_expr(dedup_keys)} AS pairs",
        "CAST(a.value AS DECIMAL(18, 0)) AS here",
        "CAST(b.value AS DECIMAL(18, 0)) AS there",
        f"IF(a.value > 0 AND b.value > 0, {LEGACY_KM}, NULL) AS km",
    )
    terms = {
        "kept": "pairs",
        "total": "pairs * here",
        "far_total": "pairs * there",
        "squares": "pairs * here * here",
        "products": "pairs * here * there",
    }
    sums = summarise(
        pairs,
        [],
        "coalesce(sum(own_cells), 0) AS n",
        "coalesce(sum(pairs), 0) AS s0",
        *(
            f"sum(IF(km >= {double(low)} AND km <= {double(high)}, {term}, NULL)) AS {name}_{index}"
            for index, (low, high) in enumerate(ranges_km)
            for name, term in terms.items()
        ),
    )
    per_range = explode_records_expr(
        {"max_km": double(high), **{name: f"{name}_{index}" for name in terms}}
        for index, (_, high) in enumerate(ranges_km)
    )
    products = _centred_sum_expr("products", "far_total")
    squares = _centred_sum_expr("squares", "total")
    return sums.selectExpr("n", "s0", per_range).selectExpr(
        "max_km",
        "n",
        "s0",
        "coalesce(kept, 0) AS kept_pairs",
        "try_divide(n, s0) AS n_over_s0",
        "try_divide(double(total), kept) AS mean_count",
        f"try_divide(n * {products}, s0 * {squares}) AS moran_i",
        f"{EXPECTED_I} AS expected_i",
    )


def _centred_sum_expr(raw_sum: str, other_total: str) -> str:
    """Build SQL for `raw_sum - total * other_total / kept`.

    The integer parts of the means are subtracted exactly to preserve precision.
    """

    def divmod_by_count(total: str) -> tuple[str, str]:
        quotient = f"CAST({total} DIV nullif(kept, 0) AS DECIMAL(18, 0))"
        return quotient, f"({total} - kept * {quotient})"

    (quotient, remainder), (other_quotient, other_remainder) = map(
        divmod_by_count, ("total", other_total)
    )
    return (
        f"(double({raw_sum} - {quotient} * {other_total} - {remainder} * {other_quotient})"
        f" - try_divide(double({remainder}) * {other_remainder}, kept))"
    )


def add_deviation_products(pairs: DataFrame) -> DataFrame:
    """Add each pair's Moran's I terms, computed from `src_value` and `dst_value`.

    The index equals `sum(product) / sum(src_square) * n / s0`.
    """
    mean = pairs.agg(F.avg("src_value")).scalar()
    return (
        pairs.withColumn("mean_count", mean)
        .selectExpr(
            "*",
            "src_value - mean_count AS src_deviation",
            "dst_value - mean_count AS dst_deviation",
        )
        .selectExpr(
            "*",
            "src_deviation * dst_deviation AS product",
            "src_deviation * src_deviation AS src_square",
        )
    )


def summarise_deviations(
    df: DataFrame, distance_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the deviations of non-null `distance_expr` values from their mean.

    `deviation_sum` and `ratio` are 0 up to rounding error and serve only as a sanity check.
    """
    return summarise(
        df.selectExpr(*by, f"{distance_expr} AS d"),
        by,
        "count(d) AS edge_count",
        "avg(d) AS mean_distance",
        "IF(min(d) = max(d), 0D, count(d) * var_pop(d)) AS squared_sum",
        "sum(d) - count(d) * avg(d) AS deviation_sum",
    ).selectExpr("*", "try_divide(deviation_sum, squared_sum) AS ratio")
