"""Neighbour graphs of a grid, as lists of directed edges from `src` to `dst`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.functions import geometry
from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS, Box, Point
from gridstats.functions.numbers import double
from gridstats.operators.buckets import cell_cell_candidates, point_point_candidates
from gridstats.operators.grid import Grid
from gridstats.operators.joins import lookup_join
from gridstats.operators.nearest import find_nearest_candidates
from gridstats.operators.relational import create_empty_df, summarise
from gridstats.workspace import checkpoint

A, B = Box.of("a"), Box.of("b")
EDGE_ENDPOINTS = ("a.cell_id AS src", "b.cell_id AS dst")
MIDPOINT_KM = geometry.planar_km(Point.of("a"), Point.of("b"))
LEGACY_KM = geometry.planar_km(geometry.legacy_centre(A), geometry.legacy_centre(B))

# A diagonal neighbour touches a cell's circle at one corner only, so allow for rounding error.
CIRCLE_TOLERANCE = 1e-9

NEAREST_SCHEMA = "src BIGINT, dst BIGINT, distance_km DOUBLE, place INT"


def deduplicate_cells(cells: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Deduplicate on `dedup_keys`, returning the smallest `cell_id` and the number of `copies`."""
    return summarise(cells, dedup_keys, "min(cell_id) AS cell_id", "count(*) AS copies")


def columns_equal_expr(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether rows `a` and `b` are equal on `columns`."""
    return " AND ".join(f"a.{column} = b.{column}" for column in columns) or "true"


def neighbour_count_expr(dedup_keys: Sequence[str]) -> str:
    """Build SQL for the number of cells the deduplicated row `b` represents, excluding `a`."""
    return f"(b.copies - IF({columns_equal_expr(dedup_keys)}, 1, 0))"


def join_nearby_rectangles(
    grid: Grid, rectangles: DataFrame, radius: float
) -> DataFrame:
    """Join cells `a` to rectangles `b` at most `radius` away, including self-pairs."""
    candidates = cell_cell_candidates(grid, rectangles, radius)
    return candidates.where(f"{geometry.box_distance(A, B)} <= {double(radius)}")


def join_nearby_midpoints(
    left: DataFrame, right: DataFrame, max_right_rows: int, max_km: float
) -> DataFrame:
    """Join midpoints `a` to midpoints `b` within a planar distance of `max_km`."""
    radius_degrees = max_km / geometry.KM_PER_DEGREE
    candidates = point_point_candidates(left, right, max_right_rows, radius_degrees)
    return candidates.where(f"{MIDPOINT_KM} <= {double(max_km)}")


def with_midpoints(cells: DataFrame) -> DataFrame:
    midpoint = geometry.midpoint()
    return cells.selectExpr("*", f"{midpoint.x} AS x", f"{midpoint.y} AS y")


def drop_self_pairs(edges: DataFrame) -> DataFrame:
    return edges.where("src <> dst")


def cell_neighbours(grid: Grid, radius: float = SEARCH_RADIUS) -> DataFrame:
    """Return cell pairs whose rectangles are at most `radius` degrees apart; 0 gives contiguity.

    Each has its `gap`, the `distance_km` between midpoints, `written_km` between legacy centres,
    and both geometries as `src_wkt` and `dst_wkt`. Catalyst prunes unused columns.
    """
    edges = join_nearby_rectangles(grid, grid.cells, radius).selectExpr(
        *EDGE_ENDPOINTS,
        f"{geometry.box_distance(A, B)} AS gap",
        f"{geometry.planar_km(geometry.midpoint(A), geometry.midpoint(B))} AS distance_km",
        f"{LEGACY_KM} AS written_km",
        f"{geometry.box_wkt(A)} AS src_wkt",
        f"{geometry.box_wkt(B)} AS dst_wkt",
    )
    return drop_self_pairs(edges)


def neighbour_distances(grid: Grid, radius: float = SEARCH_RADIUS) -> DataFrame:
    """Return `distance_km` and `written_km` (see `cell_neighbours`) per distinct rectangle pair.

    `pairs` is the number of cell pairs that each row represents.
    """
    distinct_cells = deduplicate_cells(grid.cells, BOUNDS)
    return join_nearby_rectangles(
        grid.with_cells(distinct_cells), distinct_cells, radius
    ).selectExpr(
        f"a.copies * {neighbour_count_expr(BOUNDS)} AS pairs",
        f"{geometry.planar_km(geometry.midpoint(A), geometry.midpoint(B))} AS distance_km",
        f"{LEGACY_KM} AS written_km",
    )


def build_connectivity_edges(grid: Grid, radius: float = SEARCH_RADIUS) -> DataFrame:
    """Build a graph with the connectivity of `cell_neighbours` but fewer edges for duplicates.

    Each cell links to one representative of every nearby rectangle, including its own.
    `neighbours` is the number of other cells that the edge represents.
    """
    pairs = join_nearby_rectangles(grid, deduplicate_cells(grid.cells, BOUNDS), radius)
    return pairs.selectExpr(
        *EDGE_ENDPOINTS, f"{neighbour_count_expr(BOUNDS)} AS neighbours"
    )


def _circle_intersects_expr(circle_alias: str, box_alias: str) -> str:
    distance = geometry.box_distance(
        Box.at(geometry.midpoint(Box.of(circle_alias))), Box.of(box_alias)
    )
    return f"{distance} <= {circle_alias}.radius + {double(CIRCLE_TOLERANCE)}"


def join_rectangles_by_circle(cells: DataFrame, min_radius: float) -> DataFrame:
    """Join each cell `a` to the cells `b` that intersect its circle, including itself.

    The circle's `radius`, included in the output, is the larger of the cell's circumradius and
    `min_radius`.
    """
    bbox = Box.at(geometry.midpoint()).grown(
        f"(radius + {double(2 * CIRCLE_TOLERANCE)})"
    )
    radius = f"greatest({double(min_radius)}, {geometry.diagonal()} / 2) AS radius"
    circles = cells.selectExpr("*", radius)
    # Pass flat columns through the join: Catalyst cannot prune a struct across its generators.
    prefixed_columns = [f"{name} AS own_{name}" for name in circles.columns]
    search_boxes = Grid.measure(
        circles.selectExpr(*prefixed_columns, *bbox.as_columns())
    )
    struct_exprs = (
        f"struct({', '.join(f'{alias}.own_{name} AS {name}' for name in circles.columns)}) AS {alias}"
        for alias in "ab"
    )
    return (
        cell_cell_candidates(search_boxes, search_boxes.cells, 0.0)
        .selectExpr(*struct_exprs)
        .where(_circle_intersects_expr("a", "b"))
    )


def circle_neighbours(cells: DataFrame, min_radius: float = SEARCH_RADIUS) -> DataFrame:
    """Return pairs where `dst` intersects the circumcircle of `src`.

    The circle is enlarged to `min_radius` if smaller. The relation can be asymmetric between large
    and small cells; `mutual` indicates whether the reverse edge also exists.
    """
    pairs = join_rectangles_by_circle(cells.select("cell_id", *BOUNDS), min_radius)
    return drop_self_pairs(
        pairs.selectExpr(
            *EDGE_ENDPOINTS,
            "a.radius",
            f"{_circle_intersects_expr('b', 'a')} AS mutual",
        )
    )


def find_overlapping_cells(grid: Grid) -> DataFrame:
    """Return each overlapping cell pair once, with its `overlap_area` and spatial `relation`."""
    width = "(least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x))"
    height = "(least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y))"

    def within_expr(inner: Box, outer: Box) -> str:
        return (
            f"({inner.min_x} >= {outer.min_x} AND {inner.max_x} <= {outer.max_x}"
            f" AND {inner.min_y} >= {outer.min_y} AND {inner.max_y} <= {outer.max_y})"
        )

    return (
        cell_cell_candidates(grid, grid.cells, 0.0)
        .where(f"a.cell_id < b.cell_id AND {width} > 0 AND {height} > 0")
        .selectExpr(
            "a.cell_id AS cell_a",
            "b.cell_id AS cell_b",
            f"{width} * {height} AS overlap_area",
            f"""CASE WHEN {within_expr(A, B)} AND {within_expr(B, A)} THEN 'equal'
                     WHEN {within_expr(A, B)} OR {within_expr(B, A)} THEN 'nested'
                     ELSE 'partial' END AS relation""",
        )
    )


def distance_band_weights(
    grid: Grid, max_km: float, min_km: float | None = None
) -> DataFrame:
    """Return edges of `weight` 1 for cell pairs with a midpoint distance in `(min_km, max_km]`."""
    midpoints = with_midpoints(grid.cells).select("cell_id", "x", "y")
    pairs = join_nearby_midpoints(midpoints, midpoints, grid.max_cells, max_km)
    edges = pairs.selectExpr(
        *EDGE_ENDPOINTS, f"{MIDPOINT_KM} AS distance_km", "1D AS weight"
    )
    edges = drop_self_pairs(edges)
    return edges if min_km is None else edges.where(f"distance_km > {double(min_km)}")


def great_circle_band(grid: Grid, max_km: float) -> DataFrame:
    """Return cell pairs whose midpoints are within a great-circle distance of `max_km`.

    `planar_km` is included for comparison. Bucketing is in 3D, so pairs across a pole or the
    antimeridian are also found. Midpoints with an invalid longitude or latitude are excluded.
    """
    midpoints = with_midpoints(grid.cells).select("cell_id", "x", "y")
    midpoints = midpoints.where("abs(x) <= 180 AND abs(y) <= 90")
    max_radians = max_km / geometry.EARTH_RADIUS_KM
    pairs = point_point_candidates(
        midpoints,
        midpoints,
        grid.max_cells,
        max_radians,
        axes=geometry.unit_vector(),
        stretch=2,
    )
    edges = pairs.selectExpr(
        *EDGE_ENDPOINTS,
        f"{geometry.great_circle_km(Point.of('a'), Point.of('b'))} AS distance_km",
        f"{MIDPOINT_KM} AS planar_km",
    )
    return drop_self_pairs(edges).where(f"distance_km <= {double(max_km)}")


def find_nearest_cells(grid: Grid, k: int) -> DataFrame:
    """Return edges to each cell's `k` nearest neighbours by midpoint distance.

    Each edge has its `distance_km` and its rank as `place`. Ties are broken by ascending id.
    """
    if not grid.extent:
        return create_empty_df(grid.cells.sparkSession, NEAREST_SCHEMA)
    midpoints = with_midpoints(grid.cells).select("x", "y", "cell_id")
    # Among cells with the same midpoint, only the k + 1 lowest ids can be nearest neighbours.
    colocated_rank = "row_number() OVER (PARTITION BY x, y ORDER BY cell_id) AS on_spot"
    eligible = midpoints.selectExpr("*", colocated_rank).where(f"on_spot <= {k + 1}")
    distance_km = geometry.planar_km(Point.of("seeker"), Point())
    edges = find_nearest_candidates(midpoints, eligible, grid.extent, k).selectExpr(
        "seeker.cell_id AS src", "cell_id AS dst", f"{distance_km} AS distance_km"
    )
    distance_rank = (
        "row_number() OVER (PARTITION BY src ORDER BY distance_km, dst) AS place"
    )
    return drop_self_pairs(edges).selectExpr("*", distance_rank).where(f"place <= {k}")


def with_row_weights(edges: DataFrame) -> DataFrame:
    """Add `row_weight`: each edge's weight divided by the total outgoing weight of its `src`."""
    edges = checkpoint(edges)
    totals = summarise(edges, ["src"], "sum(weight) AS _total")
    return lookup_join(edges, totals, ["src"]).selectExpr(
        "* EXCEPT (_total)", "try_divide(weight, _total) AS row_weight"
    )


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, measure: str = "value"
) -> DataFrame:
    """Add `src_value` and `dst_value`, dropping edges where either is missing or null."""
    non_null_values = values.where(f"`{measure}` IS NOT NULL")
    for endpoint in ("src", "dst"):
        endpoint_values = non_null_values.selectExpr(
            f"cell_id AS {endpoint}", f"`{measure}` AS {endpoint}_value"
        )
        edges = lookup_join(edges, endpoint_values, [endpoint])
    return edges


def weight_sums(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `edge_count` and Cliff and Ord's `s0`, `s1` and `s2` for a weighted, directed graph.

    Self-loops and zero-weight edges contribute nothing, but their `by` group stays in the result.
    """
    pairs = summarise(
        edges.selectExpr(*by, "src", "dst", "IF(src = dst, 0D, weight) AS weight"),
        [*by, "least(src, dst) AS low", "greatest(src, dst) AS high"],
        "count_if(weight > 0) AS edges",
        "sum(weight) AS both_ways",
    )
    nodes = summarise(
        pairs.selectExpr("*", "explode(array(low, high)) AS node"),
        [*by, "node"],
        "sum(edges) AS edges",
        "sum(both_ways) AS strength",
        "sum(both_ways * both_ways) AS squares",
    )
    return summarise(
        nodes,
        by,
        "coalesce(sum(edges) DIV 2, 0) AS edge_count",
        "coalesce(sum(strength) / 2, 0D) AS s0",
        "coalesce(sum(squares) / 2, 0D) AS s1",
        "coalesce(sum(strength * strength), 0D) AS s2",
    )
