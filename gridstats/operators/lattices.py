"""Statistics on regular square lattices, computed from the non-empty squares only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.functions.geometry import KM_PER_DEGREE
from gridstats.functions.numbers import double, subtract_with_tolerance
from gridstats.operators.grid import Extent
from gridstats.operators.relational import (
    create_literal_df,
    explode_records_expr,
    summarise,
    union_all,
)
from gridstats.operators.tiling import count_points_per_square
from gridstats.workspace import checkpoint

# These offsets and their negations cover all eight neighbours of a square.
FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _lattice_bounds(extent: Extent, depth: int) -> dict[str, str]:
    """Return SQL literals for `depth` and the min and max square indices covering `extent`."""
    indices = (f"{math.floor(bound * 2.0**depth)}L" for bound in extent)
    return {"depth": str(depth), **dict(zip(extent._fields, indices))}


def lattice_moran(
    points: DataFrame, extent: Extent, depths: Sequence[int]
) -> DataFrame:
    """Compute Moran's I of weighted points on squares of 2^-depth degrees, for each of `depths`.

    The study area is the full lattice covering `extent`, and squares sharing a side or corner are
    neighbours (queen contiguity). Empty squares are handled analytically and never materialised.
    """
    max_depth = max(depths)
    lattices = [_lattice_bounds(extent, depth) for depth in depths]
    lattice_cols = list(lattices[0])
    squares = summarise(
        count_points_per_square(points, max_depth).selectExpr(
            "*", explode_records_expr(lattices)
        ),
        [
            *lattice_cols,
            *(
                f"shiftright({index}, {max_depth} - depth) AS {index}"
                for index in ("ix", "iy")
            ),
        ],
        "double(sum(weight)) AS weight",
    ).where("ix BETWEEN min_x AND max_x AND iy BETWEEN min_y AND max_y")
    contributions = [
        {"ix": "ix", "iy": "iy", "own": "weight", "behind": "0D"},
        *(
            {"ix": f"ix + {dx}", "iy": f"iy + {dy}", "own": "0D", "behind": "weight"}
            for dx, dy in FORWARD_OFFSETS
        ),
    ]
    squares = summarise(
        squares.selectExpr(*lattice_cols, explode_records_expr(contributions)),
        [*lattice_cols, "ix", "iy"],
        "sum(own) AS own",
        "sum(behind) AS behind",
    )
    neighbour_count = "((1 + int(ix > min_x) + int(ix < max_x)) * (1 + int(iy > min_y) + int(iy < max_y)) - 1)"
    width = "(max_x - min_x + 1)"
    height = "(max_y - min_y + 1)"
    sums = summarise(
        union_all([squares, create_literal_df(points.sparkSession, lattices)]),
        lattice_cols,
        f"{width} * {height} AS n",
        f"(3 * {width} - 2) * (3 * {height} - 2) - {width} * {height} AS s0",
        "coalesce(sum(own), 0D) AS total",
        "sum(own * own) AS squares",
        "2 * sum(own * behind) AS products",
        f"sum(own * {neighbour_count}) AS ends",
    )
    cross_products = "products - 2 * total / n * ends + pow(total / n, 2) * s0"
    squared_deviations = subtract_with_tolerance("squares", "total * total / n")
    return sums.selectExpr(
        "depth",
        "n",
        "s0",
        "bigint(total) AS point_count",
        f"try_divide(n * ({cross_products}), s0 * {squared_deviations}) AS moran_i",
    )


def estimate_close_pair_counts(
    points: DataFrame, radii_km: Sequence[int], tolerance: float = 0.1
) -> DataFrame:
    """Estimate the number of weighted point pairs within each planar radius (Ripley's K).

    Points are binned into squares whose diagonal is less than `tolerance` times the radius, and
    squares are paired by centre distance. This guarantees that `pair_count` lies between the exact
    counts at (1 +/- tolerance) times the radius, and bounds the join fan-out per square regardless
    of point density.
    """
    bins_per_radius = math.floor(math.sqrt(2) / tolerance) + 1
    scales = [
        {"radius_km": radius, "side": double(radius / KM_PER_DEGREE / bins_per_radius)}
        for radius in radii_km
    ]
    squares = summarise(
        points.selectExpr("x", "y", "weight", explode_records_expr(scales)),
        ["radius_km", "floor(x / side) AS ix", "floor(y / side) AS iy"],
        "sum(weight) AS weight",
    ).selectExpr(
        "*",
        f"floor(ix / {bins_per_radius}) AS block_x",
        f"floor(iy / {bins_per_radius}) AS block_y",
    )
    squares = checkpoint(squares)
    target_blocks_expr = explode_records_expr(
        {
            "block_x": f"block_x + {dx}",
            "block_y": f"block_y + {dy}",
            "at_home": (dx, dy) == (0, 0),
        }
        for dx, dy in ((0, 0), *FORWARD_OFFSETS)
    )
    replicated_squares = squares.selectExpr(
        "* EXCEPT (block_x, block_y)", target_blocks_expr
    )
    dx, dy = "(a.ix - b.ix)", "(a.iy - b.iy)"
    is_same_square = f"{dx} = 0 AND {dy} = 0"
    pairs = (
        squares.alias("a")
        .join(
            replicated_squares.hint("merge").alias("b"),
            ["radius_km", "block_x", "block_y"],
        )
        .where(f"{dx} * {dx} + {dy} * {dy} <= {bins_per_radius * bins_per_radius}")
        .selectExpr(
            "radius_km",
            f"IF({is_same_square}, a.weight, 0) AS points",
            f"double(a.weight) * (b.weight - int({is_same_square})) * IF(at_home, 0.5D, 1D) AS pairs",
        )
    )
    radii_df = create_literal_df(
        points.sparkSession, ({"radius_km": radius} for radius in radii_km)
    )
    return summarise(
        union_all([pairs, radii_df]),
        ["radius_km"],
        "coalesce(sum(points), 0) AS point_count",
        "coalesce(sum(pairs), 0D) AS pair_count",
    )
