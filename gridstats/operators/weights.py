"""Spatial weights that define which cells are neighbours and the weight of each pair.

There are ten to several hundred times as many pairs as cells, so the geometric weightings never
materialise or shuffle them. Values are carried through the spatial join, and pairs are aggregated
in the task that produces them. Each cell also gets a zero-weight self-pair to retain isolated cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridstats.functions.geometry import (
    BOUNDS,
    POINT,
    RING_LIMITS_KM,
    SEARCH_RADIUS,
    distance_band,
)
from gridstats.functions.numbers import double
from gridstats.operators import neighbours
from gridstats.operators.grid import Grid
from gridstats.operators.joins import lookup_join
from gridstats.operators.neighbourhoods import (
    DEFAULT_MEASURES,
    Measures,
    Neighbourhoods,
    sum_pairs,
)
from gridstats.operators.neighbours import (
    columns_equal_expr,
    deduplicate_cells,
    neighbour_count_expr,
)
from gridstats.operators.relational import explode_records_expr, summarise


def by_contiguity(
    grid: Grid, measures: Measures = DEFAULT_MEASURES, radius: float = SEARCH_RADIUS
) -> Neighbourhoods:
    """Apply 'binary' weights: 1 for cells whose rectangles are at most `radius` degrees apart."""
    cells = measures.known(grid.cells)
    dedup_keys = [*BOUNDS, *measures.columns]
    pairs = neighbours.join_nearby_rectangles(
        grid.with_cells(cells), deduplicate_cells(cells, dedup_keys), radius
    ).where(columns_equal_expr(measures.by))
    return sum_pairs(
        pairs, cells, measures, {"binary": "1"}, neighbour_count_expr(dedup_keys)
    )


def by_distance(
    grid: Grid,
    max_km: float,
    weights: Mapping[str, str],
    measures: Measures = DEFAULT_MEASURES,
) -> Neighbourhoods:
    """Apply weights based on the planar distance between midpoints, with 0 beyond `max_km`.

    `weights` maps each weighting name to a SQL expression with a `{km}` distance placeholder.
    """
    cells = neighbours.with_midpoints(measures.known(grid.cells))
    dedup_keys = [*POINT, *measures.columns]
    pairs = neighbours.join_nearby_midpoints(
        cells, deduplicate_cells(cells, dedup_keys), grid.max_cells, max_km
    ).where(columns_equal_expr(measures.by))
    pairs = pairs.selectExpr("*", f"{neighbours.MIDPOINT_KM} AS _km")
    weights = {name: template.format(km="_km") for name, template in weights.items()}
    return sum_pairs(pairs, cells, measures, weights, neighbour_count_expr(dedup_keys))


def by_rings(
    grid: Grid,
    limits_km: Sequence[float] = RING_LIMITS_KM,
    measures: Measures = DEFAULT_MEASURES,
) -> Neighbourhoods:
    """Apply one weighting per distance ring, named after its inclusive upper bound."""
    ring_expr = distance_band("{km}", limits_km)
    ring_weights = {
        str(limit): f"IF({ring_expr} = {double(limit)}, 1, 0)" for limit in limits_km
    }
    return by_distance(grid, max(limits_km), ring_weights, measures)


def along_edges(
    values: DataFrame, edges: DataFrame, measures: Measures = DEFAULT_MEASURES
) -> Neighbourhoods:
    """Apply 'supplied' weights from directed edges `src, dst, weight` between `cell_id`s in `values`.

    No geometry is used, so cells may have any shape. Parallel edges are summed; self-loops and
    edges to unknown cells are ignored.
    """
    cells = measures.known(values)
    bidirectional_edges = neighbours.drop_self_pairs(edges).selectExpr(
        explode_records_expr(
            [
                {
                    "src": "src",
                    "dst": "dst",
                    "out": "double(weight)",
                    "back": "0D",
                    "edges": 1,
                },
                {
                    "src": "dst",
                    "dst": "src",
                    "out": "0D",
                    "back": "double(weight)",
                    "edges": 0,
                },
            ]
        )
    )
    self_loops = cells.selectExpr("cell_id", "cell_id", "0D", "0D", "0")
    pairs = summarise(
        bidirectional_edges.union(self_loops),
        ["src", "dst"],
        "sum(out) AS weight",
        "sum(out + back) / 2 AS mutual",
        "sum(edges) AS edges",
    )
    cell_struct = (
        f"struct({', '.join(['cell_id', *measures.columns, *measures.carry])})"
    )
    sources = cells.selectExpr("cell_id AS src", *measures.by, f"{cell_struct} AS a")
    targets = cells.selectExpr("cell_id AS dst", *measures.by, f"{cell_struct} AS b")
    pairs = lookup_join(
        lookup_join(pairs, sources, ["src"]), targets, ["dst", *measures.by]
    )
    return sum_pairs(
        pairs, cells, measures, {"supplied": "weight"}, links="edges", mutual="mutual"
    )
