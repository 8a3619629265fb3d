"""Point-in-cell joins and per-cell aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame

from gridstats.functions.geometry import (
    BOUNDS,
    DISTANCE_TOLERANCE,
    POINT,
    Box,
    box_distance,
)
from gridstats.functions.numbers import double
from gridstats.operators.buckets import point_cell_candidates, requires_point_shuffle
from gridstats.operators.grid import Grid
from gridstats.operators.joins import force_shuffle, apply_join_hint
from gridstats.operators.relational import summarise
from gridstats.workspace import checkpoint, checkpoint_with_metrics

BOUNDARY_RULES = ("interior", "half_open", "tiling", "closed")
POINT_COUNT = MappingProxyType({"value": "weight"})


def contains_point(grid: Grid, boundary: str) -> str:
    """Build the point-in-cell SQL predicate. Boundary rules only affect points exactly on an edge.

    'interior' excludes all edges and 'closed' includes all. 'half_open' includes the lower edges,
    so adjacent cells never share a point. 'tiling' also includes the grid's outermost upper edges.
    """
    if boundary not in BOUNDARY_RULES:
        raise ValueError(f"boundary must be one of {BOUNDARY_RULES}, got {boundary!r}")
    lower_op = ">" if boundary == "interior" else ">="
    upper_op = "<=" if boundary == "closed" else "<"
    conditions = []
    for axis in POINT:
        upper_condition = f"{axis} {upper_op} max_{axis}"
        if boundary == "tiling" and grid.extent:
            grid_max = double(getattr(grid.extent, f"max_{axis}"))
            upper_condition += f" OR ({axis} = max_{axis} AND {axis} = {grid_max})"
        conditions.append(f"{axis} {lower_op} min_{axis} AND ({upper_condition})")
    return " AND ".join(conditions)


def points_in_cells(
    points: DataFrame, grid: Grid, boundary: str = "half_open"
) -> DataFrame:
    """Join each point to the cells that contain it, keeping columns from both sides."""
    return point_cell_candidates(points, grid).where(contains_point(grid, boundary))


def points_near_cells(points: DataFrame, grid: Grid, radius: float) -> DataFrame:
    """Join each point to the cells within `radius` degrees, keeping columns from both sides."""
    max_distance = radius + DISTANCE_TOLERANCE
    within_radius = f"{box_distance(Box.at(POINT), BOUNDS)} <= {double(max_distance)}"
    return point_cell_candidates(points, grid, max_distance).where(within_radius)


def join_counts_to_cells(
    grid: Grid,
    rectangle_counts: DataFrame,
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Left join cells to `rectangle_counts`, filling missing `count_cols` with 0."""
    hinted_counts = apply_join_hint(
        force_shuffle(rectangle_counts, "min_x"), grid.max_cells
    )
    return grid.cells.join(hinted_counts, [*BOUNDS, *by], "left").fillna(
        0, list(count_cols)
    )


def aggregate_by_rectangle(
    points: DataFrame,
    grid: Grid,
    measures: Mapping[str, str] = POINT_COUNT,
    boundary: str = "half_open",
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures`, grouped by distinct non-empty rectangle and the `by` columns.

    `measures` maps each output column to the per-point SQL expression to sum. Partial aggregation
    runs in the join's tasks, so the joined rows are never shuffled. If the points must be shuffled,
    they are pre-aggregated by location.
    """
    outlines = grid.outlines()
    agg_exprs = [f"sum({expr}) AS `{name}`" for name, expr in measures.items()]
    if requires_point_shuffle(outlines):
        points = summarise(points, [*POINT, *by], *agg_exprs)
        agg_exprs = [f"sum(`{name}`) AS `{name}`" for name in measures]
    return summarise(
        points_in_cells(points, outlines, boundary), [*BOUNDS, *by], *agg_exprs
    )


def cell_counts(
    points: DataFrame,
    grid: Grid,
    measures: Mapping[str, str] = POINT_COUNT,
    boundary: str = "half_open",
) -> DataFrame:
    """Return every cell with `measures` summed over its points; empty cells get 0."""
    return join_counts_to_cells(
        grid, aggregate_by_rectangle(points, grid, measures, boundary), list(measures)
    )


def counted_grid(
    points: DataFrame,
    grid: Grid,
    measures: Mapping[str, str] = POINT_COUNT,
    boundary: str = "half_open",
) -> Grid:
    """Return a grid with checkpointed `cell_counts`, so statistics do not rescan the points."""
    return grid.with_cells(checkpoint(cell_counts(points, grid, measures, boundary)))


def counted_grid_per_period(
    points: DataFrame,
    grid: Grid,
    period_col: str,
    measures: Mapping[str, str] = POINT_COUNT,
) -> Grid:
    """Return a `counted_grid` with its cells repeated for each period that has points.

    `period_col` is an integer column, such as a year.
    """
    totals, metrics = checkpoint_with_metrics(
        aggregate_by_rectangle(points, grid, measures, by=[period_col]),
        f"collect_set({period_col}) AS periods",
    )
    grid = grid.repeated(period_col, sorted(metrics["periods"]))
    return grid.with_cells(
        checkpoint(join_counts_to_cells(grid, totals, list(measures), [period_col]))
    )


def point_and_card_counts(matches: DataFrame, grid: Grid) -> DataFrame:
    """Compute `point_count` and `card_count` for every cell from weighted rectangle matches."""
    totals = summarise(
        matches,
        BOUNDS,
        "sum(weight) AS point_count",
        "count(DISTINCT id) AS card_count",
    )
    return join_counts_to_cells(grid, totals, ["point_count", "card_count"])


def covering_cells(
    locations: DataFrame, grid: Grid, boundary: str = "half_open"
) -> DataFrame:
    """Join locations to each distinct containing rectangle, adding its cell count as `copies`."""
    outlines = grid.with_cells(summarise(grid.cells, BOUNDS, "count(*) AS copies"))
    return points_in_cells(locations, outlines, boundary).drop(*BOUNDS)
