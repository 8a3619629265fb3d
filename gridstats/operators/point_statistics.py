"""Point pattern statistics that measure clustering directly from locations, without a grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from gridstats.functions import geometry
from gridstats.functions.geometry import KM_PER_DEGREE, POINT, Point
from gridstats.functions.numbers import double
from gridstats.operators.grid import Extent
from gridstats.operators.nearest import find_nearest_candidates
from gridstats.operators.relational import summarise, with_summary
from gridstats.workspace import checkpoint

# Standard error of the mean distance (Clark and Evans, 1954), in units of sqrt(area) / n.
CLARK_EVANS_ERROR = 0.26136
NODES_PER_TILE = 64


def nearest_neighbour_test(locations: DataFrame, extent: Extent) -> DataFrame:
    """Run the Clark-Evans test on the distinct locations `x, y, weight` within `extent`.

    Returns each location with `nearest_km`, the distance to its nearest neighbour. Every row also
    has the overall `mean_km`, the `expected_km` under complete spatial randomness, their `ratio`
    and its `z` score. A ratio below 1 indicates clustering. No edge correction is applied.
    """
    min_x, max_x, min_y, max_y = map(double, extent)
    in_extent = f"x BETWEEN {min_x} AND {max_x} AND y BETWEEN {min_y} AND {max_y}"
    locations = checkpoint(locations.where(in_extent).select(*POINT, "weight"))
    distance_km = geometry.planar_km(Point.of("seeker"), POINT)
    nearest = summarise(
        find_nearest_candidates(locations, locations.select(*POINT), extent, 1),
        ["seeker"],
        f"min(IF(x = seeker.x AND y = seeker.y, NULL, {distance_km})) AS nearest_km",
    )
    nearest = checkpoint(nearest.select("seeker.*", "nearest_km"))
    side_km = KM_PER_DEGREE * math.sqrt(
        (extent.max_x - extent.min_x) * (extent.max_y - extent.min_y)
    )
    summary = summarise(
        nearest, [], "avg(nearest_km) AS mean_km", "count(*) AS n"
    ).selectExpr(
        "mean_km",
        f"try_divide({double(side_km / 2)}, sqrt(n)) AS expected_km",
        "try_divide(mean_km, expected_km) AS ratio",
        f"try_divide((mean_km - expected_km) * n, {double(CLARK_EVANS_ERROR * side_km)}) AS z",
    )
    return with_summary(nearest, summary)


def kernel_density(
    locations: DataFrame, bandwidth: float, nodes_per_degree: int
) -> DataFrame:
    """Estimate the weighted `density` per square km at each node `ix, iy` in range of a location.

    Nodes are `1 / nodes_per_degree` degrees apart. The quartic kernel has a radius of `bandwidth`
    degrees. Locations are partitioned by tile so each task pre-aggregates nodes before the shuffle.
    """
    if not (0 < bandwidth < math.inf and nodes_per_degree > 0):
        raise ValueError("the bandwidth and the nodes per degree must be positive")
    radius = double(bandwidth)
    peak = double(3 / (math.pi * (bandwidth * KM_PER_DEGREE) ** 2))
    tile_exprs = (
        f"floor({axis} * {nodes_per_degree} / {NODES_PER_TILE}) AS tile_{axis}"
        for axis in POINT
    )
    candidates = locations.selectExpr("*", *tile_exprs).hint(
        "rebalance", "tile_x", "tile_y"
    )
    for axis in POINT:
        low, high = (f"({axis} {sign} {radius}) * {nodes_per_degree}" for sign in "-+")
        candidates = candidates.selectExpr(
            "*", f"explode(sequence(floor({low}), floor({high}))) i{axis}"
        )
    distance = geometry.distance(
        POINT, Point(f"ix / {nodes_per_degree}", f"iy / {nodes_per_degree}")
    )
    kernel_terms = candidates.selectExpr(
        "*", f"1 - pow({distance} / {radius}, 2) AS closeness"
    )
    density_expr = f"{peak} * sum(weight * closeness * closeness) AS density"
    return summarise(kernel_terms.where("closeness > 0"), ["ix", "iy"], density_expr)
