"""Exact density-based clustering (DBSCAN) of weighted locations.

The plane is divided into squares whose diagonal is just under the radius, so all locations in a
square are neighbours (Gunawan, 2013). In a square with enough points, every location is a core
point without any distance checks. The remaining squares are sparse, so they need few comparisons.
Clusters are the connected components of a graph of squares rather than individual locations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from gridstats.functions import geometry
from gridstats.functions.geometry import (
    BOUNDS,
    DISTANCE_TOLERANCE,
    POINT,
    Box,
    Point,
    bounding_box_aggs,
)
from gridstats.functions.numbers import COORDINATE_LIMIT, double
from gridstats.operators.buckets import point_point_candidates
from gridstats.operators.components import with_component_totals
from gridstats.operators.disc_search import DENSE_BOX_THRESHOLD, search_discs
from gridstats.operators.joins import lookup_join, apply_join_hint
from gridstats.operators.relational import explode_records_expr, summarise, union_all
from gridstats.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

CLUSTER_RADIUS = 0.001
MIN_POINTS = 5

# A square's id is its column * COLUMN_STRIDE + its row.
COLUMN_STRIDE = 2**32

# These offsets and their negations cover every other square that can contain a neighbour.
FORWARD_OFFSETS = tuple(
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
)
DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))


def density_clusters(
    locations: DataFrame,
    radius: float = CLUSTER_RADIUS,
    min_points: int = MIN_POINTS,
    crowd: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Assign distinct locations `x, y, weight` a `role` and a cluster label `cluster_x, cluster_y`.

    A 'core' point has at least `min_points` within `radius`, a 'border' point is within `radius` of
    a core point, and the rest are 'noise'. Each cluster is labelled by its smallest core point, and
    a border point takes the smallest label among its neighbouring core points.
    """
    max_distance = radius + DISTANCE_TOLERANCE
    square_size = 0.999 * max_distance / math.sqrt(2)
    if not square_size * (COLUMN_STRIDE // 2 - 4) > COORDINATE_LIMIT:
        raise ValueError(f"radius {radius} is too small for squares to be numbered")
    square_expr = f"floor(x / {double(square_size)}) * {COLUMN_STRIDE}L + floor(y / {double(square_size)}) AS square"
    locations, location_count = checkpoint_with_count(
        locations.selectExpr("x", "y", "weight", square_expr)
    )

    flagged_locations, metrics = checkpoint_with_metrics(
        _mark_core_points(locations, location_count, max_distance, min_points),
        "count_if(is_core) AS cores",
    )
    cores = flagged_locations.where("is_core").drop("is_core")
    squares = checkpoint(_summarise_core_squares(cores))
    edges = _build_square_edges(squares, cores, max_distance, crowd)
    labels = with_component_totals(
        squares.select("square", "smallest"), "square", edges, "min(smallest) AS name"
    )
    labels = labels.selectExpr("square", "name.x AS cluster_x", "name.y AS cluster_y")
    labelled_cores = cores.join(
        apply_join_hint(labels, metrics["cores"]), "square"
    ).selectExpr("*", "'core' AS role")
    non_cores = _assign_border_points(
        flagged_locations.where("NOT is_core"),
        location_count - metrics["cores"],
        labelled_cores,
        max_distance,
    )
    return union_all([labelled_cores, non_cores]).selectExpr(
        "x", "y", "weight AS point_count", "role", "cluster_x", "cluster_y"
    )


def _assign_border_points(
    non_cores: DataFrame, non_core_count: int, cores: DataFrame, max_distance: float
) -> DataFrame:
    """Label each non-core location as a border point of a neighbouring cluster, or as noise."""
    non_cores = non_cores.select("x", "y", "weight")
    candidate_labels = _find_neighbour_pairs(
        cores, non_cores, non_core_count, max_distance
    ).selectExpr("b.x", "b.y", "b.weight", "struct(cluster_x, cluster_y) AS name")
    assignments = summarise(
        union_all([candidate_labels, non_cores]),
        [*POINT, "weight"],
        "min(name) AS name",
    )
    return assignments.selectExpr(
        "*", "name.*", "IF(name IS NULL, 'noise', 'border') AS role"
    )


def _find_neighbour_pairs(
    locations: DataFrame,
    sparse_locations: DataFrame,
    max_sparse_rows: int,
    max_distance: float,
) -> DataFrame:
    """Return location pairs within `max_distance`.

    `sparse_locations` has only a few rows per square, which bounds the number of pairs.
    """
    pairs = point_point_candidates(
        locations, sparse_locations, max_sparse_rows, max_distance, stretch=2
    )
    return pairs.where(
        f"{geometry.distance(Point.of('a'), Point.of('b'))} <= {double(max_distance)}"
    )


def _mark_core_points(
    locations: DataFrame, location_count: int, max_distance: float, min_points: int
) -> DataFrame:
    squares = summarise(
        locations, ["square"], f"sum(weight) >= {min_points} AS is_core"
    )
    locations_by_square = lookup_join(locations, squares, ["square"])
    sparse_locations = locations_by_square.where("NOT is_core").drop("is_core")
    flagged_sparse = summarise(
        _find_neighbour_pairs(
            locations, sparse_locations, location_count, max_distance
        ),
        ["b.square", "b.x", "b.y", "b.weight"],
        f"sum(a.weight) >= {min_points} AS is_core",
    )
    return union_all([locations_by_square.where("is_core"), flagged_sparse])


def _summarise_core_squares(cores: DataFrame) -> DataFrame:
    """Compute the bounding box of each square's core points and their extremes per direction."""

    def build_extremes_expr(agg_func: str) -> str:
        extremes = (
            f"{agg_func}(struct({dx} * x + {dy} * y AS along, x, y))"
            for dx, dy in DIRECTIONS
        )
        return f"array({', '.join(extremes)})"

    return summarise(
        cores,
        ["square"],
        "min(struct(x, y)) AS smallest",
        *bounding_box_aggs(Box.at(POINT)),
        f"{build_extremes_expr('max')} AS front",
        f"{build_extremes_expr('min')} AS rear",
    )


def _build_square_edges(
    squares: DataFrame, cores: DataFrame, max_distance: float, crowd: int
) -> DataFrame:
    """Build edges between squares with neighbouring core points, plus a self-loop per square.

    Most pairs are resolved by comparing each square's extreme core point in the direction of the
    other. Only unresolved pairs need a full radius search.
    """
    distance_literal = double(max_distance)
    neighbours_expr = explode_records_expr(
        {
            "dst": f"square + {dx * COLUMN_STRIDE + dy}L",
            "direction": DIRECTIONS.index((min(dx, 1), max(-1, min(dy, 1)))),
        }
        for dx, dy in FORWARD_OFFSETS
    )
    box_expr = f"struct({', '.join(BOUNDS)})"
    src_squares = squares.selectExpr(
        "square AS src", f"{box_expr} AS src_box", "front", neighbours_expr
    ).selectExpr("* EXCEPT (front)", "front[direction] AS facing")
    dst_squares = squares.selectExpr("square AS dst", f"{box_expr} AS dst_box", "rear")
    extremes_distance = geometry.distance(
        Point.of("facing"), Point.of("rear[direction]")
    )
    candidates, metrics = checkpoint_with_metrics(
        src_squares.join(dst_squares, "dst")
        .where(
            f"{geometry.box_distance(Box.of('src_box'), Box.of('dst_box'))} <= {distance_literal}"
        )
        .selectExpr(
            "src",
            "dst",
            "dst_box",
            f"{extremes_distance} <= {distance_literal} AS linked",
        ),
        "count_if(NOT linked) AS unsure",
    )
    edge_dfs = [
        squares.selectExpr("square AS src", "square AS dst"),
        candidates.where("linked").select("src", "dst"),
    ]
    if metrics["unsure"]:
        unresolved = candidates.where("NOT linked").selectExpr(
            "src AS square", "dst", "dst_box.*"
        )
        edge_dfs.append(
            _verify_candidate_edges(
                apply_join_hint(unresolved, metrics["unsure"]),
                cores,
                max_distance,
                crowd,
            )
        )
    return union_all(edge_dfs).repartitionByRange("src")


def _verify_candidate_edges(
    candidates: DataFrame, cores: DataFrame, max_distance: float, crowd: int
) -> DataFrame:
    """Return candidate edges whose squares have a pair of core points within `max_distance`.

    `candidates` contains `square`, `dst` and the bounding box of `dst`.
    """
    probes = (
        cores.join(candidates, "square")
        .where(
            f"{geometry.box_distance(Box.at(POINT), BOUNDS)} <= {double(max_distance)}"
        )
        .selectExpr("dst", "struct(x, y, square AS src, dst) AS probe")
    )
    targets = cores.selectExpr("square AS dst", "struct(x, y) AS point").join(
        candidates, "dst", "semi"
    )
    matches = search_discs(probes, targets, ["dst"], max_distance, crowd)
    match_dfs = (df for df in (matches.pairs, matches.whole_boxes) if df is not None)
    return union_all(df.select("probe.src", "probe.dst") for df in match_dfs).distinct()
