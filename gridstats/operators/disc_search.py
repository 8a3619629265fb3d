"""Exact radius search that avoids materialising every pair in dense regions.

Input points are already bucketed into boxes. Points in sparse boxes are compared pairwise with
their probes. A dense box is matched as a whole if it lies inside a probe's disc, pruned if it lies
outside, and subdivided if many disc boundaries cross it. A dense group of coincident points
therefore produces one row per probe, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridstats.functions import geometry
from gridstats.functions.geometry import BOUNDS, POINT, Box, Point, bounding_box_aggs
from gridstats.functions.numbers import double
from gridstats.operators.joins import lookup_join, apply_join_hint
from gridstats.operators.relational import summarise, union_all
from gridstats.workspace import checkpoint, checkpoint_with_count

# Up to about this many points, pairwise comparison is cheaper than another search iteration.
DENSE_BOX_THRESHOLD = 512
SPLITS_PER_AXIS = 6


@dataclass(frozen=True)
class Matches:
    """Radius search results. Each matching probe-point pair appears once, in one of two forms.

    Fully covered boxes: `whole_boxes` pairs a `probe` with a `box` whose points all match, and
    `box_points` lists each `point` by `box`. Both are None if no box is dense.

    Unresolved boxes: `open_probes` and `open_points` have the same structure, but each probe still
    needs a distance check against the points in its box.
    """

    open_probes: DataFrame
    open_points: DataFrame
    whole_boxes: DataFrame | None
    box_points: DataFrame | None
    radius: float

    @property
    def pairs(self) -> DataFrame:
        return join_within_radius(
            self.open_probes, self.open_points, ["box"], self.radius
        )


def join_within_radius(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Join each `probe` to every `point` in its box and keep the pairs within `radius`."""
    # Use a sort-merge join: a small input can yield many pairs, all in one task under a broadcast.
    pairs = lookup_join(probes, points.hint("merge"), keys).select("probe", "point")
    distance = geometry.distance(Point.of("probe"), Point.of("point"))
    return pairs.where(f"{distance} <= {double(radius)}")


def _sub_box_code() -> str:
    """Build SQL for a point's one-character sub-box code. Opposite edges never share a code."""
    column, row = (
        f"least(int(coalesce(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 0)"
        f" * {SPLITS_PER_AXIS}), {SPLITS_PER_AXIS - 1})"
        for axis in POINT
    )
    return f"char(ascii('0') + {column} * {SPLITS_PER_AXIS} + {row})"


def search_discs(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius: float,
    dense_threshold: int = DENSE_BOX_THRESHOLD,
) -> Matches:
    """Match each probe with the points in its box that are within `radius`.

    Both inputs have the integer columns `keys`, which identify a box. `probes` has a `probe` struct
    and `points` a `point` struct, each with at least `x` and `y`. Both are read multiple times.
    A box is left unresolved only if its point count or probe count is at most `dense_threshold`.
    """
    box_keys = [*keys, "path"]
    box_id_expr = (
        f"concat_ws('/', {', '.join(f'string({key})' for key in box_keys)}) AS box"
    )
    centre = Point.of("probe")
    radius_literal = double(radius)
    intersects_box = (
        f"{geometry.box_distance(Box.at(centre), BOUNDS)} <= {radius_literal}"
    )
    covers_box = (
        f"{geometry.max_distance_to_box(centre, BOUNDS)} <= {radius_literal} AS whole"
    )
    bounds_aggs = bounding_box_aggs(Box.at(POINT))

    def append_unresolved(
        unresolved_probes: DataFrame, unresolved_points: DataFrame
    ) -> None:
        open_probes.append(unresolved_probes.selectExpr(box_id_expr, "probe"))
        open_points.append(unresolved_points.selectExpr(box_id_expr, "point"))

    probes = probes.selectExpr(*keys, "'' AS path", "probe")
    points = points.selectExpr(*keys, "'' AS path", "point", "point.x", "point.y")
    open_probes = []
    open_points = []
    whole_boxes = []
    box_points = []
    while True:
        dense_boxes, box_count = find_dense_boxes(
            points, box_keys, dense_threshold, *bounds_aggs
        )
        if box_count == 0:
            append_unresolved(probes, points)
            break
        append_unresolved(
            *(df.join(dense_boxes, box_keys, "anti") for df in (probes, points))
        )
        points = checkpoint(points.join(dense_boxes, box_keys))
        probes = probes.join(dense_boxes, box_keys).where(intersects_box)
        probes = checkpoint(probes.selectExpr(*box_keys, "probe", covers_box))
        whole_boxes.append(probes.where("whole").selectExpr("probe", box_id_expr))
        box_points.append(points.selectExpr(box_id_expr, "point"))

        partial_overlaps = probes.where("NOT whole")
        boxes_to_split, box_count = find_dense_boxes(
            partial_overlaps, box_keys, dense_threshold
        )
        append_unresolved(
            *(
                df.join(boxes_to_split, box_keys, "anti")
                for df in (partial_overlaps, points)
            )
        )
        if box_count == 0:
            break
        child_path_expr = f"concat(path, {_sub_box_code()}) AS deeper"
        points = points.join(boxes_to_split, box_keys, "semi").selectExpr(
            "*", child_path_expr
        )
        sub_boxes = summarise(points, [*box_keys, "deeper"], *bounds_aggs)
        probes = partial_overlaps.join(
            apply_join_hint(sub_boxes, box_count * SPLITS_PER_AXIS**2), box_keys
        ).where(intersects_box)
        probes = probes.selectExpr(*keys, "deeper AS path", "probe")
        points = points.selectExpr(*keys, "deeper AS path", "point", "x", "y")

    return Matches(
        union_all(open_probes),
        union_all(open_points),
        union_all(whole_boxes) if whole_boxes else None,
        union_all(box_points) if box_points else None,
        radius,
    )


def find_dense_boxes(
    df: DataFrame, box_keys: Sequence[str], dense_threshold: int, *agg_exprs: str
) -> tuple[DataFrame, int]:
    """Return the boxes exceeding `dense_threshold` rows, with a join hint, and their count."""
    boxes = summarise(df, box_keys, "count(*) AS size", *agg_exprs)
    dense_boxes, box_count = checkpoint_with_count(
        boxes.where(f"size > {dense_threshold}").drop("size")
    )
    return apply_join_hint(dense_boxes, box_count), box_count
