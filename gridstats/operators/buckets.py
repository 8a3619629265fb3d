"""Candidate pair generation for spatial joins, using equi-joins on spatial buckets.

A range predicate alone would require a cross join. Instead, each shape is replicated to the buckets
it overlaps and joined on the bucket key. Every pair within the search distance appears exactly
once. Callers apply the exact predicate, so bucket sizes affect performance but never results.

The replicated side is broadcast if the upper bound on its row count allows. Otherwise both sides
are shuffled: buckets with many incidents are salted, and adaptive execution handles any other skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.geometry import BOUNDS, POINT
from gridstats.functions.numbers import double, doubles
from gridstats.operators.grid import SIZE_CODE, Grid, SizeClass
from gridstats.operators.joins import (
    fits_broadcast,
    prepare_salting,
    salted_join,
    apply_join_hint,
)
from gridstats.operators.relational import explode_records_expr, union_all

# Pads search distances by more than the rounding error of a coordinate.
MARGIN_EPSILON = 1e-9
MAX_CELLS_PER_BUCKET = 16
MAX_BUCKETS_PER_CELL = 65536
TYPICAL_BUCKETS_PER_CELL = 16


@dataclass
class Layer:
    """A bucket size and the cell size classes assigned to it."""

    side_x: float
    side_y: float
    members: list[SizeClass] = field(default_factory=list)

    def max_copies(self, size_class: SizeClass, margin: float) -> int:
        """Return an upper bound on a size class's cell-bucket pairs, padding cells by `margin`."""
        buckets_x = math.ceil((size_class.width + 2 * margin) / self.side_x) + 1
        buckets_y = math.ceil((size_class.height + 2 * margin) / self.side_y) + 1
        return size_class.cells * buckets_x * buckets_y


def plan_layers(grid: Grid, margin: float, stretch: float) -> list[Layer]:
    """Choose as few bucket sizes as possible, each `stretch` times a size class's cell size.

    One layer is usually enough. Another is added for cells so large that their replicated rows
    would exceed the grid's cell count, or so small that too many would share a bucket.
    """
    layers: list[Layer] = []
    for size_class in grid.size_classes or [grid.usual_size]:
        new_layer = Layer(
            stretch * max(size_class.width, margin),
            stretch * max(size_class.height, margin),
        )
        copy_budget = max(
            TYPICAL_BUCKETS_PER_CELL * size_class.cells,
            min(grid.max_cells, MAX_BUCKETS_PER_CELL * size_class.cells),
        )
        for layer in layers:
            cells_per_bucket = max(layer.side_x / new_layer.side_x, 1) * max(
                layer.side_y / new_layer.side_y, 1
            )
            if (
                min(cells_per_bucket, size_class.cells) <= MAX_CELLS_PER_BUCKET
                and layer.max_copies(size_class, margin) <= copy_budget
            ):
                layer.members.append(size_class)
                break
        else:
            new_layer.members.append(size_class)
            layers.append(new_layer)
    return layers


def _max_copies(layers: Sequence[Layer], margin: float) -> int:
    return sum(
        layer.max_copies(size_class, margin)
        for layer in layers
        for size_class in layer.members
    )


def _assign_layers(cells: DataFrame, layers: Sequence[Layer]) -> DataFrame:
    """Add each cell's layer index and that layer's bucket dimensions."""
    map_entries = ", ".join(
        f"{size_class.code}, {index}"
        for index, layer in enumerate(layers[1:], start=1)
        for size_class in layer.members
    )
    layer_expr = f"coalesce(map({map_entries})[{SIZE_CODE}], 0)" if map_entries else "0"
    return cells.selectExpr(
        "*",
        f"{layer_expr} AS _layer",
        f"{doubles(layer.side_x for layer in layers)}[{layer_expr}] AS _side_x",
        f"{doubles(layer.side_y for layer in layers)}[{layer_expr}] AS _side_y",
    )


def _bucket_key(*indices: str) -> str:
    """Pack indices into one BIGINT. Overflow wraps around, which only adds false positives."""
    bits = 63 // len(indices)
    fields = (
        f"shiftleft(bigint({index}) & {(1 << bits) - 1}L, {position * bits})"
        for position, index in enumerate(reversed(indices))
    )
    return f"({' | '.join(fields)})"


def _bucket_column(*indices: str) -> str:
    return f"{_bucket_key(*indices)} AS _bucket"


def _explode_to_buckets(cells: DataFrame, margin: float) -> DataFrame:
    """Explode each cell into its buckets. The `_first` bitmask flags its first column and row."""
    box = BOUNDS.grown(double(margin))
    x_indices = f"sequence(floor({box.min_x} / _side_x), floor({box.max_x} / _side_x))"
    y_indices = f"sequence(floor({box.min_y} / _side_y), floor({box.max_y} / _side_y))"
    return (
        cells.selectExpr("*", f"posexplode({x_indices}) AS (_step_x, _x)")
        .selectExpr("*", f"posexplode({y_indices}) AS (_step_y, _y)")
        .selectExpr(
            "* EXCEPT (_layer, _side_x, _side_y, _step_x, _step_y, _x, _y)",
            _bucket_column("_layer", "_x", "_y"),
            "IF(_step_x = 0, 1, 0) + IF(_step_y = 0, 2, 0) AS _first",
        )
    )


def _margin(max_distance: float) -> float:
    if not 0 <= max_distance < math.inf:
        raise ValueError(
            f"a search distance must be finite and not negative, got {max_distance}"
        )
    return max_distance + MARGIN_EPSILON if max_distance else 0.0


def _shuffled_layers(grid: Grid, layers: Sequence[Layer], margin: float) -> list[int]:
    """Return the indices of layers to shuffle after the smallest fill the broadcast limit."""
    bucketed_cells = grid.cells.selectExpr("*", "0L AS _bucket")
    remaining = sorted(
        range(len(layers)), key=lambda i: _max_copies([layers[i]], margin)
    )
    copies = 0
    while remaining and fits_broadcast(
        bucketed_cells, copies := copies + _max_copies([layers[remaining[0]]], margin)
    ):
        del remaining[0]
    return remaining


def requires_point_shuffle(grid: Grid) -> bool:
    """Return whether a containment join with this grid requires shuffling the points."""
    return bool(_shuffled_layers(grid, plan_layers(grid, 0.0, stretch=1), 0.0))


def point_cell_candidates(
    points: DataFrame, grid: Grid, max_distance: float = 0.0
) -> DataFrame:
    """Join points to cells that may be within `max_distance`, keeping columns from both sides.

    Small layers, such as one with a few oversized cells, are broadcast. Points are shuffled only
    for layers that are too large to broadcast.
    """
    margin = _margin(max_distance)
    layers = plan_layers(grid, margin, stretch=1)
    layered_cells = _assign_layers(grid.cells, layers)
    bucket_keys = [
        _bucket_key(
            str(i),
            f"floor(x / {double(layer.side_x)})",
            f"floor(y / {double(layer.side_y)})",
        )
        for i, layer in enumerate(layers)
    ]

    def build_join_inputs(
        df: DataFrame, layer_ids: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        bucket_expr = (
            f"explode(array({', '.join(bucket_keys[i] for i in layer_ids)})) AS _bucket"
        )
        bucketed_cells = _explode_to_buckets(
            layered_cells.where(F.col("_layer").isin(layer_ids)), margin
        )
        return df.selectExpr("*", bucket_expr), bucketed_cells.drop("_first")

    candidate_dfs = []
    shuffle_ids = _shuffled_layers(grid, layers, margin)
    if shuffle_ids:
        points, salt_counts = prepare_salting(
            points, [bucket_keys[i] for i in shuffle_ids]
        )
        candidate_dfs.append(
            salted_join(*build_join_inputs(points, shuffle_ids), "_bucket", salt_counts)
        )
    if broadcast_ids := [i for i in range(len(layers)) if i not in shuffle_ids]:
        probes, bucketed_cells = build_join_inputs(points.drop("_lot"), broadcast_ids)
        candidate_dfs.append(probes.join(bucketed_cells.hint("broadcast"), "_bucket"))
    return union_all(candidate_dfs).drop("_bucket")


def cell_cell_candidates(
    grid: Grid, other_cells: DataFrame, max_distance: float
) -> DataFrame:
    """Join cells `a` to the rectangles `b` in `other_cells` that may be within `max_distance`.

    `other_cells` must come from the same grid. Each pair of layers is joined at the coarser bucket
    size. To avoid duplicates, two cells match only in the first bucket they share.
    """
    margin = _margin(max_distance)
    layers = plan_layers(grid, margin, stretch=2)

    def explode_layer_pairs(
        cells: DataFrame, own_stride: int, other_stride: int
    ) -> DataFrame:
        layer_pairs_expr = explode_records_expr(
            {
                "_layer": f"_layer * {own_stride} + {index * other_stride}",
                "_side_x": f"greatest(_side_x, {double(layer.side_x)})",
                "_side_y": f"greatest(_side_y, {double(layer.side_y)})",
            }
            for index, layer in enumerate(layers)
        )
        layered_cells = _assign_layers(cells, layers)
        return layered_cells.selectExpr(
            "* EXCEPT (_layer, _side_x, _side_y)", layer_pairs_expr
        )

    left = _explode_to_buckets(explode_layer_pairs(grid.cells, len(layers), 1), 0.0)
    right = _explode_to_buckets(
        explode_layer_pairs(other_cells, 1, len(layers)), margin
    )
    right = apply_join_hint(right, len(layers) * _max_copies(layers, margin))
    is_first_shared_bucket = F.expr(
        "a._bucket = b._bucket AND (a._first | b._first) = 3"
    )
    return left.alias("a").join(right.alias("b"), is_first_shared_bucket)


def point_point_candidates(
    points: DataFrame,
    other_points: DataFrame,
    max_other_points: int,
    max_distance: float,
    axes: Sequence[str] = POINT,
    stretch: int = 1,
) -> DataFrame:
    """Join `points` (`a`) to the `other_points` (`b`) that may be within `max_distance`.

    `max_other_points` is an upper bound on the row count of `other_points`. Buckets are `stretch`
    times as wide as the search distance. Use 1 when points have many neighbours, to reduce false
    positives, and 2 when they have few, to reduce replication.
    """
    margin = max(_margin(max_distance), MARGIN_EPSILON)
    bucket_size = double(stretch * margin)
    pad = double(margin)
    bucketed_points = points.selectExpr(
        "*", _bucket_column(*(f"floor(({axis}) / {bucket_size})" for axis in axes))
    )
    index_cols = [f"_index_{i}" for i in range(len(axes))]
    for axis, index_col in zip(axes, index_cols):
        index_range = f"sequence(floor((({axis}) - {pad}) / {bucket_size}), floor((({axis}) + {pad}) / {bucket_size}))"
        other_points = other_points.selectExpr(
            "*", f"explode({index_range}) AS {index_col}"
        )
    other_points = other_points.selectExpr(
        f"* EXCEPT ({', '.join(index_cols)})", _bucket_column(*index_cols)
    )
    copies = (math.ceil(2 / stretch) + 1) ** len(axes)
    return bucketed_points.alias("a").join(
        apply_join_hint(other_points, max_other_points * copies).alias("b"), "_bucket"
    )
