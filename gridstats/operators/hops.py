"""Aggregates over the cells exactly 1, 2, ... hops away in the neighbour graph.

Uses multi-source BFS: the searches from a patch of 64 cells share one bitmask (Then et al., "The
More the Merrier", 2014), so each hop shuffles a few rows per cell rather than one per pair.

A hub (a high-degree node, such as a zone covering the map) would put all cells within two hops of
each other, so the BFS excludes hubs. Instead, cells with the same distances to nearby hubs form an
equivalence class, and contributions via hubs are aggregated between classes. The BFS then only
corrects the few pairs that have a shorter path without a hub.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.operators.grid import Grid, assign_spatial_order
from gridstats.operators.joins import join_group_totals, lookup_join, apply_join_hint
from gridstats.operators.neighbourhoods import (
    DEFAULT_MEASURES,
    Measures,
    Neighbourhoods,
)
from gridstats.operators.neighbours import (
    columns_equal_expr,
    deduplicate_cells,
    join_nearby_rectangles,
)
from gridstats.operators.relational import summarise, union_all
from gridstats.workspace import checkpoint, checkpoint_with_count

PATCH_SIDE = 8
PATCH_CELLS = PATCH_SIDE**2
HUB_NEIGHBOURS = 256

_PATCH = f"node DIV {PATCH_CELLS} AS patch"
_BIT = f"shiftleft(1L, int(node % {PATCH_CELLS}))"


def by_hops(
    grid: Grid,
    max_hops: int,
    measures: Measures = DEFAULT_MEASURES,
    radius: float = SEARCH_RADIUS,
    hub_neighbours: int = HUB_NEIGHBOURS,
) -> Neighbourhoods:
    """Build weightings '1', '2', ...: weight 1 for cell pairs whose shortest path has that length.

    Cells with more than `hub_neighbours` neighbours are treated as hubs; results are unaffected.
    """
    cells = measures.known(grid.cells)
    hops = range(1, max_hops + 1)
    dedup_cols = [*BOUNDS, *measures.columns]
    # Each node represents a set of duplicate cells. Its `mass_*` columns hold their power sums:
    # the count, then the sum and sum of squares of each measure.
    powers = [f"pow(`{name}`, {power})" for name in measures.names for power in (1, 2)]
    mass_exprs = {f"mass_{index}": term for index, term in enumerate(["1", *powers])}
    nodes = assign_spatial_order(
        grid.with_cells(deduplicate_cells(cells, dedup_cols)), PATCH_SIDE
    ).cells
    nodes = nodes.selectExpr(
        *dedup_cols,
        "cell_no AS node",
        *(f"copies * {term} AS {name}" for name, term in mass_exprs.items()),
    )
    edges, edge_count = checkpoint_with_count(
        join_nearby_rectangles(grid.with_cells(nodes), nodes, radius)
        .where(columns_equal_expr(measures.by))
        .selectExpr("a.node", "b.node AS next")
    )
    degrees = summarise(edges, ["node"], "count(*) - 1 AS degree")
    hubs, hub_count = checkpoint_with_count(
        degrees.where(f"degree > {hub_neighbours}").select("node")
    )

    duplicate_sums = (
        f"{name} - {term} AS {name}_1" for name, term in mass_exprs.items()
    )
    partial_sums = [nodes.selectExpr("node", *duplicate_sums)]
    weighted_nodes = nodes.select("node", *mass_exprs)
    if hub_count:
        classified_nodes, class_hops = _classify_by_hub_distance(
            weighted_nodes, apply_join_hint(edges, edge_count), hubs, max_hops
        )
        partial_sums.append(
            _sums_between_classes(classified_nodes, class_hops, list(mass_exprs), hops)
        )
        edges = _exclude_hub_edges(edges, apply_join_hint(hubs, hub_count))
        reachable = _propagate_reachability(
            nodes, apply_join_hint(edges, edge_count), hops
        ).join(classified_nodes, "node")
        hub_masks = _compute_hub_reachability(classified_nodes, class_hops, max_hops)
        reachable = lookup_join(
            reachable, hub_masks, ["patch", "class"], "left"
        ).fillna(0)
    else:
        reachable = lookup_join(
            _propagate_reachability(nodes, apply_join_hint(edges, edge_count), hops),
            weighted_nodes,
            ["node"],
        )
        reachable = reachable.selectExpr("*", *(f"0L AS via_{k}" for k in (0, *hops)))
    partial_sums.append(_compute_corrections(reachable, list(mass_exprs), hops))

    total_exprs = (
        f"coalesce(sum({name}_{k}), 0) AS {name}_{k}"
        for k in hops
        for name in mass_exprs
    )
    node_totals = summarise(union_all(partial_sums), ["node"], *total_exprs).join(
        nodes.drop(*mass_exprs), "node"
    )
    cell_totals = lookup_join(
        cells, node_totals, [*BOUNDS, *measures.by, *measures.names]
    )
    return _as_neighbourhoods(cell_totals, cells, measures, hops)


def _exclude_hub_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Remove edges to or from a hub, keeping every node's self-loop."""
    non_hub_edges = edges.join(hubs, "node", "anti").join(
        hubs.toDF("next"), "next", "anti"
    )
    return checkpoint(
        non_hub_edges.unionByName(hubs.selectExpr("node", "node AS next"))
    )


def _propagate_reachability(
    nodes: DataFrame, edges: DataFrame, hops: range
) -> DataFrame:
    """Compute `within_k`, the bitmask of sources within k hops, per patch and reachable node."""
    reachable = nodes.selectExpr(_PATCH, "node", f"{_BIT} AS within_0")
    for hop in hops:
        # Self-loops carry each node's masks forward from earlier iterations.
        previous_masks = (
            f"bit_or(IF(node = next, within_{k}, 0)) AS within_{k}" for k in range(hop)
        )
        reachable = summarise(
            reachable.join(edges, "node"),
            ["patch", "next"],
            *previous_masks,
            f"bit_or(within_{hop - 1}) AS within_{hop}",
        ).withColumnRenamed("next", "node")
    return reachable


def _classify_by_hub_distance(
    nodes: DataFrame, edges: DataFrame, hubs: DataFrame, max_hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their `class`, and the `hops` via a hub from each `origin` to each `class`.

    Nodes with no hub within `max_hops` get class -1, which is not connected to any class.
    """
    distances = hubs.selectExpr("node AS hub", "node", "0 AS hops")
    for hop in range(max_hops):
        frontier = distances.where(f"hops = {hop}").join(edges, "node")
        candidates = distances.union(frontier.selectExpr("hub", "next", "hops + 1"))
        distances = checkpoint(
            summarise(candidates, ["hub", "node"], "min(hops) AS hops")
        )
    signatures = checkpoint(
        summarise(
            distances, ["node"], "sort_array(collect_list(struct(hub, hops))) AS ways"
        )
    )
    classes = checkpoint(summarise(signatures, ["ways"], "min(node) AS class"))
    classified_nodes = nodes.join(
        signatures.join(classes, "ways").drop("ways"), "node", "left"
    )
    hub_paths = classes.selectExpr("class", "inline(ways)")
    outbound_hops_expr = f"explode(sequence(0, {max_hops} - hops)) AS hops"
    inbound_paths = hub_paths.selectExpr(
        "class AS origin", "hub", "hops AS inward", outbound_hops_expr
    )
    class_hops = summarise(
        inbound_paths.join(hub_paths, ["hub", "hops"]),
        ["origin", "class"],
        "min(inward + hops) AS hops",
    )
    return checkpoint(classified_nodes.fillna(-1, ["class"])), checkpoint(class_hops)


def _sums_between_classes(
    classified_nodes: DataFrame,
    class_hops: DataFrame,
    mass_cols: Sequence[str],
    hops: range,
) -> DataFrame:
    """Compute each node's sums per hop count, considering only paths through a hub."""
    class_totals = summarise(
        classified_nodes, ["class"], *(f"sum({name}) AS {name}" for name in mass_cols)
    )
    sum_exprs = (
        f"sum(IF(hops = {k}, {name}, 0)) AS {name}_{k}"
        for k in hops
        for name in mass_cols
    )
    origin_totals = summarise(
        class_hops.join(class_totals, "class"), ["origin"], *sum_exprs
    )
    origins = classified_nodes.selectExpr("node", "class AS origin")
    return join_group_totals(origins, origin_totals, ["origin"]).drop("origin")


def _compute_hub_reachability(
    classified_nodes: DataFrame, class_hops: DataFrame, max_hops: int
) -> DataFrame:
    """Compute `via_k`, the bitmask of sources within k hops via a hub, per patch and class."""
    sources = summarise(
        classified_nodes, [_PATCH, "class AS origin"], f"bit_or({_BIT}) AS bits"
    )
    mask_exprs = (
        f"bit_or(IF(hops <= {k}, bits, 0)) AS via_{k}" for k in range(max_hops + 1)
    )
    return summarise(
        lookup_join(sources, class_hops, ["origin"]), ["patch", "class"], *mask_exprs
    )


def _compute_corrections(
    reachable: DataFrame, mass_cols: Sequence[str], hops: range
) -> DataFrame:
    """Compute per-source deltas that move each node from its via-hub distance to its true one."""

    def correction_bit_expr(k: int) -> str:
        return f"getbit(gained_{k}, place)"

    correction_masks = reachable.selectExpr(
        "patch",
        *mass_cols,
        *(f"within_{k} & ~via_{k} AS gained_{k}" for k in (0, *hops)),
    )
    combined_mask = " | ".join(f"gained_{k}" for k in (0, *hops))
    sources = correction_masks.selectExpr(
        "*", f"explode(sequence(0, {PATCH_CELLS - 1})) AS place"
    )
    sum_exprs = (
        f"sum(({correction_bit_expr(k)} - {correction_bit_expr(k - 1)}) * {name}) AS {name}_{k}"
        for k in hops
        for name in mass_cols
    )
    node_expr = f"patch * {PATCH_CELLS} + place AS node"
    return summarise(
        sources.where(f"getbit({combined_mask}, place) = 1"), [node_expr], *sum_exprs
    )


def _as_neighbourhoods(
    cell_totals: DataFrame, cells: DataFrame, measures: Measures, hops: range
) -> Neighbourhoods:
    values = [f"double(`{name}`)" for name in measures.names]
    columns = [f"{value} AS value_{m}" for m, value in enumerate(values)]
    for w, k in enumerate(hops):
        count = f"mass_0_{k}"
        weight_cols = ("weight_sum", "weight_squares", "mutual_sum", "mutual_squares")
        columns.append(f"{count} AS neighbour_count_{w}")
        columns += [f"double({count}) AS {name}_{w}" for name in weight_cols]
        for m, cell_value in enumerate(values):
            lag = f"mass_{2 * m + 1}_{k}"
            sum_squares = f"mass_{2 * m + 2}_{k}"
            squared_diffs = f"greatest(({count} * {cell_value} - 2 * {lag}) * {cell_value} + {sum_squares}, 0D)"
            columns += [
                f"{lag} AS lag_{w}_{m}",
                f"{squared_diffs} AS squared_gaps_{w}_{m}",
            ]
    sums = cell_totals.selectExpr(*measures.by, "cell_id", *measures.carry, *columns)
    return Neighbourhoods(sums, cells, measures, tuple(map(str, hops)))
