"""K-nearest-neighbour search in a single spatial join, regardless of skew in point density.

A point's few predecessors and successors on a Z-order curve give an upper bound on the distance to
its nearest neighbours. A large bound implies few other points in its square of that size, so few
search boxes of the same size overlap at any location and the candidate count stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridstats.functions import geometry
from gridstats.functions.geometry import POINT, Box, Point
from gridstats.functions.numbers import double
from gridstats.operators.containment import points_in_cells
from gridstats.operators.grid import Extent, Grid

CURVE_BITS = 31
# Masks that spread an integer's bits for interleaving, using shifts of 16, 8, 4, 2 and 1.
_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def _add_z_order_position(points: DataFrame, extent: Extent) -> DataFrame:
    """Add the Z-order index `_place`, range-partition by it and add the partition id `_stretch`."""
    scale = double((2**CURVE_BITS - 1) / (extent.diagonal or 1))
    quantised = (
        f"floor(({axis} - {double(getattr(extent, f'min_{axis}'))}) * {scale}) _{axis}"
        for axis in POINT
    )
    points = points.selectExpr("*", *quantised)
    other_columns = "* EXCEPT (_x, _y)"
    for shift, mask in _INTERLEAVE_MASKS.items():
        spread_bits = (
            f"(_{axis} | shiftleft(_{axis}, {shift})) & {mask}L AS _{axis}"
            for axis in POINT
        )
        points = points.selectExpr(other_columns, *spread_bits)
    indexed = points.selectExpr(other_columns, "_x | shiftleft(_y, 1) AS _place")
    return indexed.repartitionByRange("_place", "seeker").selectExpr(
        "*", "spark_partition_id() AS _stretch"
    )


def find_nearest_candidates(
    query_points: DataFrame, points: DataFrame, extent: Extent, k: int
) -> DataFrame:
    """Return candidate rows of `points`, each with its query point in a `seeker` struct.

    The struct holds the fixed-width columns of `query_points`. Both inputs must contain the same
    `x, y` locations within `extent`. Each query point is matched to at least its `k` + 1 nearest
    points, including itself and all ties.
    """

    def distance_bound_expr(preceding: int) -> str:
        window = (
            "OVER (PARTITION BY _stretch ORDER BY _place, seeker"
            f" ROWS BETWEEN {preceding} PRECEDING AND {k - preceding} FOLLOWING)"
        )
        bbox = Box(
            *(f"({agg}({axis}) {window})" for axis in POINT for agg in ("min", "max"))
        )
        return f"IF(count(*) {window} > {k}, {geometry.max_distance_to_box(POINT, bbox)}, NULL)"

    bounds = [
        *map(distance_bound_expr, sorted({0, k // 2, k})),
        double(extent.diagonal),
    ]
    search_radius = f"least({', '.join(bounds)}) + {double(10 * geometry.DISTANCE_TOLERANCE)} AS _reach"
    search_boxes = (
        _add_z_order_position(
            query_points.selectExpr(*POINT, "struct(*) AS seeker"), extent
        )
        .selectExpr("*", search_radius)
        .selectExpr("seeker", "_reach", *Box.at(POINT).grown("_reach").as_columns())
    )
    within_radius = f"{geometry.distance(POINT, Point.of('seeker'))} <= _reach"
    matches = points_in_cells(points, Grid.measure(search_boxes), "closed").where(
        within_radius
    )
    return matches.select(*points.columns, "seeker")
