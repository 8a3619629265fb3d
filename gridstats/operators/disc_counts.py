"""Event counts within each probe's search radius and time window.

Sparse boxes use pairwise comparison. For dense boxes, each task splits its events as in a k-d tree,
counts fully covered nodes by binary search on time, and compares individual points only in leaves
that cross a disc's boundary. Boxes too large for one task are first subdivided by `disc_search`,
and those fully inside a disc are counted with running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridstats.functions.numbers import double
from gridstats.operators.buckets import MARGIN_EPSILON
from gridstats.operators.disc_search import (
    Matches,
    join_within_radius,
    find_dense_boxes,
    search_discs,
)
from gridstats.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    apply_join_hint,
)
from gridstats.operators.ordering import add_running_totals
from gridstats.operators.relational import explode_records_expr, summarise, union_all
from gridstats.workspace import checkpoint_with_count

DENSE_BOX_THRESHOLD = 128
POINTS_PER_TASK = 1 << 18
# Cost of a probe relative to a point; divides the number of probes per task.
PROBE_COST = 32
LEAF_POINTS = 48

_COUNTS_SCHEMA = "id BIGINT, found BIGINT, first_turn BIGINT, first_id BIGINT"


def count_in_discs(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    keys: Sequence[str] = (),
    dense_threshold: int = DENSE_BOX_THRESHOLD,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the total matched weight `found` and the earliest match `first_id` per probe `id`.

    Points have columns `id, x, y, weight, time, turn`, where `turn` is a sequence number in time
    order. Probes have `id, x, y, since, before`. A probe matches points that share its integer
    `keys`, are within `radius`, and satisfy `time >= since` and `turn < before`. Every point
    earlier than `since` must also satisfy `turn < before`. Probes without matches are omitted.
    Both inputs are read multiple times.
    """
    pad = double(radius + MARGIN_EPSILON)
    box_size = double(4 * (radius + MARGIN_EPSILON))
    points = points.selectExpr(
        *keys,
        *(f"floor({axis} / {box_size}) AS box_{axis}" for axis in "xy"),
        "struct(id, x, y, weight, time, turn) AS point",
    )
    for axis in "xy":
        index_range = f"sequence(floor(({axis} - {pad}) / {box_size}), floor(({axis} + {pad}) / {box_size}))"
        probes = probes.selectExpr("*", f"explode({index_range}) AS box_{axis}")
    keys = [*keys, "box_x", "box_y"]
    probes = probes.selectExpr(*keys, "struct(id, x, y, since, before) AS probe")

    partial_counts = []
    dense_boxes, box_count = find_dense_boxes(points, keys, dense_threshold)
    if box_count:
        dense_inputs = [df.join(dense_boxes, keys, "semi") for df in (probes, points)]
        probes, points = (df.join(dense_boxes, keys, "anti") for df in (probes, points))
        matches = search_discs(*dense_inputs, keys, radius, points_per_task)
        partial_counts.append(_count_in_tasks(matches, points_per_task))
        if matches.whole_boxes is not None:
            partial_counts.append(_count_in_covered_boxes(matches))
    partial_counts.append(
        join_within_radius(probes, points, keys, radius)
        .where("point.time >= probe.since AND point.turn < probe.before")
        .selectExpr(
            "probe.id",
            "point.weight found",
            "point.turn first_turn",
            "point.id first_id",
        )
    )
    agg_exprs = ("sum(found) AS found", "min_by(first_id, first_turn) AS first_id")
    return summarise(union_all(partial_counts), ["id"], *agg_exprs).where("found > 0")


def _make_counting_task(radius: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the counting task as a closure, so executors do not need this package installed."""

    def norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
        return np.sqrt(dx * dx + dy * dy)

    def count_matches(probes: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("turn")
        coords, centres = (
            np.array([table["x"], table["y"]]) for table in (points, probes)
        )
        ids, weights, times, seq_nums = (
            points[c].to_numpy() for c in ("id", "weight", "time", "turn")
        )
        # Index points in time order, so each probe's time window becomes an index range.
        starts = np.searchsorted(times, probes["since"].to_numpy())
        stops = np.searchsorted(seq_nums, probes["before"].to_numpy())
        counts = np.zeros(len(starts), np.int64)
        first_idx = np.full(len(starts), len(ids))
        stack = [(np.flatnonzero(starts < stops), np.arange(len(ids)))]
        while stack:
            probe_idx, point_idx = stack.pop()
            if not len(probe_idx):
                continue
            point_xy = coords[:, point_idx]
            probe_xy = centres[:, probe_idx]
            low = point_xy.min(axis=1, keepdims=True)
            high = point_xy.max(axis=1, keepdims=True)
            covers_box = norm(*np.maximum(probe_xy - low, high - probe_xy)) <= radius
            intersects_box = (
                norm(*np.maximum(low - probe_xy, probe_xy - high).clip(0)) <= radius
            )
            covering_idx, partial_idx = (
                probe_idx[covers_box],
                probe_idx[intersects_box & ~covers_box],
            )
            begin = np.searchsorted(point_idx, starts[covering_idx])
            end = np.searchsorted(point_idx, stops[covering_idx])
            prefix_sums = np.append(0, np.cumsum(weights[point_idx]))
            counts[covering_idx] += prefix_sums[end] - prefix_sums[begin]
            first_idx[covering_idx] = np.minimum(
                first_idx[covering_idx], np.append(point_idx, len(ids))[begin]
            )
            if len(point_idx) > LEAF_POINTS:
                order = np.argpartition(
                    point_xy[np.argmax(high - low)], len(point_idx) // 2
                )
                stack += [
                    (partial_idx, np.sort(half))
                    for half in np.array_split(point_idx[order], 2)
                ]
                continue
            is_match = (
                norm(*(centres[:, None, partial_idx] - point_xy[:, :, None])) <= radius
            )
            is_match &= (point_idx[:, None] >= starts[partial_idx]) & (
                point_idx[:, None] < stops[partial_idx]
            )
            counts[partial_idx] += weights[point_idx] @ is_match
            first_idx[partial_idx] = np.minimum(
                first_idx[partial_idx],
                np.where(is_match, point_idx[:, None], len(ids)).min(axis=0),
            )
        has_match = counts > 0
        columns = [
            probes["id"].filter(has_match),
            counts[has_match],
            seq_nums[first_idx[has_match]],
            ids[first_idx[has_match]],
        ]
        return pa.table(columns, ["id", "found", "first_turn", "first_id"])

    return count_matches


def _count_in_tasks(matches: Matches, points_per_task: int) -> DataFrame:
    """Hash each unresolved box's probes and points into chunks and count matches per chunk pair.

    One side of an unresolved box always fits in a task, so replication is linear in the row count.
    """
    inputs = {"probe": matches.open_probes, "point": matches.open_points}
    chunk_sizes = {
        "probe": max(points_per_task // PROBE_COST, LEAF_POINTS),
        "point": points_per_task,
    }
    agg_exprs = (
        f"ceil(count({name}) / {size}) AS {name}_lots"
        for name, size in chunk_sizes.items()
    )
    chunk_counts = summarise(union_all(inputs.values()), ["box"], *agg_exprs)
    chunk_counts = apply_join_hint(
        *checkpoint_with_count(chunk_counts.where("probe_lots > 0 AND point_lots > 0"))
    )
    cogroup_keys = ["box", "probe_lot", "point_lot"]
    probes, points = (
        lookup_join(inputs[side], chunk_counts, ["box"]).selectExpr(
            "box",
            f"pmod(xxhash64({side}.id), {side}_lots) AS {side}_lot",
            f"explode(sequence(0, {other_side}_lots - 1)) AS {other_side}_lot",
            f"{side}.*",
        )
        # Rows are expensive to process, so set the partition count to avoid size-based coalescing.
        .repartition(
            get_shuffle_partitions(chunk_counts.sparkSession), *cogroup_keys
        ).groupBy(*cogroup_keys)
        for side, other_side in (("probe", "point"), ("point", "probe"))
    )
    return probes.cogroup(points).applyInArrow(
        _make_counting_task(matches.radius), _COUNTS_SCHEMA
    )


def _count_in_covered_boxes(matches: Matches) -> DataFrame:
    """Count matches in fully covered boxes using running totals in reverse time order.

    The totals at the two bounds of a time window have opposite signs, so they sum to the weight
    within the window. The start bound also gives the earliest point at or after it.
    """
    events = matches.box_points.selectExpr(
        "box",
        explode_records_expr(
            [{"sign": 1, "back": "-point.time"}, {"sign": -1, "back": "-point.turn"}]
        ),
        "point.weight",
        "named_struct('turn', point.turn, 'id', point.id) AS event",
    )
    bound_records = [
        {"sign": 1, "back": "-probe.since"},
        {"sign": -1, "back": "-probe.before"},
    ]
    window_bounds = matches.whole_boxes.selectExpr(
        "box", "probe.id", explode_records_expr(bound_records)
    )
    running_totals = add_running_totals(
        union_all([events, window_bounds]),
        keys=["box", "sign"],
        order=["back", "id", "event"],
        totals={"passed": ("sum", "coalesce(weight, 0)"), "first": ("min", "event")},
    )
    return running_totals.where("id IS NOT NULL").selectExpr(
        "id",
        "sign * passed AS found",
        "IF(sign = 1, first.turn, NULL) AS first_turn",
        "first.id AS first_id",
    )
