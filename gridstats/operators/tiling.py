"""Spatial tilings fitted to the data: regular grids, balanced tiles and adaptive quadtrees."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.numbers import double, doubles
from gridstats.operators.grid import Extent
from gridstats.operators.relational import (
    create_empty_df,
    explode_records_expr,
    summarise,
)
from gridstats.workspace import checkpoint_with_metrics

CELLS_PER_TASK = 1_000_000

# Split points have a relative rank error of at most 1/SKETCH_STEPS + 1/SKETCH_ACCURACY.
SKETCH_STEPS = 1000
SKETCH_ACCURACY = 2000

TILE_SCHEMA = "ix INT, iy INT, min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, max_y DOUBLE, point_count BIGINT"


def make_grid(
    spark: SparkSession, extent: Extent, columns: int, rows: int
) -> DataFrame:
    """Split `extent` into equal-sized cells, with y varying fastest in `cell_id`.

    Adjacent cells share exactly the same edge value, and the outer edges match the extent.
    """

    def edge_expr(index: str, low: float, high: float, steps: int) -> str:
        interpolated = f"{double(low)} + ({index}) * {double(high - low)} / {steps}"
        return f"IF({index} = {steps}, {double(high)}, {interpolated})"

    column, row = f"id DIV {rows}", f"id % {rows}"
    num_partitions = math.ceil(columns * rows / CELLS_PER_TASK)
    return spark.range(columns * rows, numPartitions=num_partitions).selectExpr(
        "id AS cell_id",
        f"{edge_expr(column, extent.min_x, extent.max_x, columns)} AS min_x",
        f"{edge_expr(f'{column} + 1', extent.min_x, extent.max_x, columns)} AS max_x",
        f"{edge_expr(row, extent.min_y, extent.max_y, rows)} AS min_y",
        f"{edge_expr(f'{row} + 1', extent.min_y, extent.max_y, rows)} AS max_y",
    )


def count_points_per_square(points: DataFrame, depth: int) -> DataFrame:
    """Sum `weight` for each non-empty square `ix, iy` with a side length of 2^-depth degrees."""
    scale = double(2.0**depth)
    square_keys = [f"floor(x * {scale}) AS ix", f"floor(y * {scale}) AS iy"]
    return summarise(points, square_keys, "sum(weight) AS weight")


def build_quadtree_squares(
    points: DataFrame, capacity: int, max_depth: int
) -> DataFrame:
    """Subdivide one-degree squares with more than `capacity` points, down to `max_depth`.

    A square exists if and only if its parent exceeds capacity, so no iteration is needed: a single
    aggregation counts the four quadrants of every possible parent.
    """
    ancestors = (
        count_points_per_square(points, max_depth)
        .selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .selectExpr(
            "depth",
            f"shiftright(ix, {max_depth} - depth) AS ix",
            f"shiftright(iy, {max_depth} - depth) AS iy",
            "weight",
        )
    )
    quadrants = [(dx, dy) for dx in (0, 1) for dy in (0, 1)]
    parents = summarise(
        ancestors,
        ["depth", "shiftright(ix, 1) AS parent_x", "shiftright(iy, 1) AS parent_y"],
        "sum(weight) AS total",
        *(
            f"sum(IF((ix & 1) = {dx} AND (iy & 1) = {dy}, weight, 0)) AS quarter_{dx}{dy}"
            for dx, dy in quadrants
        ),
    )
    children_expr = explode_records_expr(
        {
            "ix": f"2 * parent_x + {dx}",
            "iy": f"2 * parent_y + {dy}",
            "point_count": f"quarter_{dx}{dy}",
        }
        for dx, dy in quadrants
    )
    return (
        parents.where(f"depth = 0 OR total > {capacity}")
        .selectExpr("depth", "pow(2, -depth) AS side", children_expr)
        .where(
            f"point_count > 0 AND (point_count <= {capacity} OR depth = {max_depth})"
        )
        .selectExpr(
            "depth",
            "ix",
            "iy",
            "side",
            "ix * side AS min_x",
            "iy * side AS min_y",
            "point_count",
        )
    )


def _approx_weighted_quantiles(
    points: DataFrame, group_key: str, axis: str, num_bins: int
) -> dict[int, list[float]]:
    """Return, per group, the coordinates that split `axis` into `num_bins` bins of similar weight.

    Spark's quantile sketch does not support weights, so one sketch is built per bit of the weights.
    Each group's quantiles (at most 63 * SKETCH_STEPS) are then merged by weight.
    """
    weight_bits = points.selectExpr(
        f"{group_key} AS slab",
        axis,
        "weight",
        "explode(sequence(0, length(bin(weight)) - 1)) AS digit",
    ).where("bit_get(weight, digit) = 1")
    probabilities = ",".join(
        str(step / SKETCH_STEPS) for step in range(1, SKETCH_STEPS + 1)
    )
    probabilities = f"CAST(split('{probabilities}', ',') AS ARRAY<DOUBLE>)"
    sketches = summarise(
        weight_bits,
        ["slab", "digit"],
        "count(*) * pow(2, digit) AS mass",
        f"percentile_approx({axis}, {probabilities}, {SKETCH_ACCURACY}) AS quantiles",
    )
    cdf = sketches.selectExpr("slab", "mass", "explode(quantiles) AS place").selectExpr(
        "slab",
        "place",
        "sum(mass) OVER (PARTITION BY slab ORDER BY place)"
        " / sum(mass) OVER (PARTITION BY slab) AS share",
    )
    split_exprs = ", ".join(
        f"min(IF(share >= {k} / {num_bins}, place, NULL))" for k in range(1, num_bins)
    )
    return dict(summarise(cdf, ["slab"], f"array({split_exprs}) AS cuts").collect())


def _bin_index_expr(value: str, edges: str, num_bins: int) -> str:
    """Build a SQL expression for the bin index of `value`; only the last bin is right-inclusive."""
    return " + ".join(
        ["0", *(f"int({value} >= {edges}[{k}])" for k in range(1, num_bins))]
    )


def balanced_tiles(points: DataFrame, columns: int, rows: int) -> DataFrame:
    """Split the points' extent into vertical slabs, then into tiles of roughly equal weight.

    Split points are approximate, but `point_count` is exact for the resulting tiles. A location
    with more than one tile's weight produces duplicate splits; the empty tiles are omitted.
    """
    points, bounds = checkpoint_with_metrics(
        points.select("x", "y", "weight"),
        *(f"{agg}({axis}) AS {agg}_{axis}" for axis in "xy" for agg in ("min", "max")),
    )
    if bounds["min_x"] is None:
        return create_empty_df(points.sparkSession, TILE_SCHEMA)
    x_edges = doubles(
        [
            bounds["min_x"],
            *_approx_weighted_quantiles(points, "0", "x", columns)[0],
            bounds["max_x"],
        ]
    )
    points = points.selectExpr("*", f"{x_edges} AS edges").selectExpr(
        f"{_bin_index_expr('x', 'edges', columns)} AS ix", "y", "weight"
    )
    y_splits = _approx_weighted_quantiles(points, "ix", "y", rows)
    edges_per_slab = (
        [bounds["min_y"], *y_splits.get(ix, []), bounds["max_y"]]
        for ix in range(columns)
    )
    y_edges = f"array({', '.join(map(doubles, edges_per_slab))})[ix]"
    tiles = summarise(
        points.selectExpr("*", f"{y_edges} AS edges"),
        ["ix", f"{_bin_index_expr('y', 'edges', rows)} AS iy"],
        "sum(weight) AS point_count",
    )
    return tiles.selectExpr(
        "ix",
        "iy",
        f"{x_edges}[ix] AS min_x",
        f"{x_edges}[ix + 1] AS max_x",
        f"{y_edges}[iy] AS min_y",
        f"{y_edges}[iy + 1] AS max_y",
        "point_count",
    )
