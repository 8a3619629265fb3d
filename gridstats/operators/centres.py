"""Weighted k-means clustering of locations.

Spark first aggregates the locations into a fixed number of bins, which are used to initialise the
centres. Lloyd's algorithm then refines them on all locations, usually in a single iteration.
Results are deterministic: there is no randomness and coordinates are summed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gridstats.functions.geometry import POINT, Box, bounding_box_aggs
from gridstats.functions.numbers import double, doubles
from gridstats.operators.relational import create_empty_df, summarise
from gridstats.workspace import checkpoint, checkpoint_with_metrics

BINS_PER_BOX_SIDE = 16
TOLERANCE = 5e-4
CENTRE_SCHEMA = (
    "centre_no INT, x DOUBLE, y DOUBLE, point_count BIGINT, squared_sum DOUBLE"
)

Centres = Sequence[tuple[float, float]]


def _weighted_mean(axis: str) -> str:
    """Build a SQL weighted mean that is independent of row order and exact for one location."""
    mean_expr = f"double(sum(CAST({axis} AS DECIMAL(17, 12)) * weight)) / sum(weight)"
    return f"least(greatest({mean_expr}, min({axis})), max({axis})) AS mean_{axis}"


def _init_centres(locations: DataFrame, bounds: dict[str, float], k: int) -> Centres:
    """Run k-means on binned locations, starting from the means of a regular grid over `bounds`.

    The error never exceeds that of the starting grid.
    """
    boxes_per_side = math.isqrt(k)
    bins_per_side = boxes_per_side * BINS_PER_BOX_SIDE

    def build_bin_expr(axis: str) -> str:
        low = bounds[f"min_{axis}"]
        high = bounds[f"max_{axis}"]
        normalised = f"({axis} - {double(low)}) / {double((high - low) or 1)}"
        return f"least(floor({normalised} * {bins_per_side}), {bins_per_side - 1}) AS bin_{axis}"

    bin_stats = summarise(
        locations,
        [*map(build_bin_expr, POINT)],
        *map(_weighted_mean, POINT),
        "sum(weight)",
    )
    bins = np.array(sorted(bin_stats.collect()), dtype=np.float64)
    bin_means, weights = bins[:, 2:4], bins[:, 4]
    labels = (bins[:, :2] // BINS_PER_BOX_SIDE) @ [boxes_per_side, 1]
    # Each iteration lowers the error, so an assignment can only repeat because of rounding.
    seen_states = set()
    while (state := hash(labels.tobytes())) not in seen_states:
        seen_states.add(state)
        _, labels = np.unique(labels, return_inverse=True)
        cluster_weights = np.bincount(labels, weights)
        centres = np.column_stack(
            [
                np.bincount(labels, weights * coords) / cluster_weights
                for coords in bin_means.T
            ]
        )
        squared_distances = ((bin_means[:, None, :] - centres) ** 2).sum(axis=2)
        new_labels = squared_distances.argmin(axis=1)
        if np.array_equal(new_labels, labels):
            if len(centres) >= min(k, len(bin_means)):
                break
            new_labels[np.argmax(weights * squared_distances.min(axis=1))] = len(
                centres
            )
        labels = new_labels
    return [(float(x), float(y)) for x, y in centres]


def _assign_to_centres(locations: DataFrame, centres: Centres) -> DataFrame:
    """Return each non-empty cluster's weight, squared error, mean and highest-error location."""
    squared_distances = ", ".join(
        f"pow(x - {double(x)}, 2) + pow(y - {double(y)}, 2)" for x, y in centres
    )
    assignments = locations.selectExpr(
        "*", f"array({squared_distances}) AS to_each"
    ).selectExpr(
        "*",
        "int(array_position(to_each, array_min(to_each)) - 1) AS centre_no",
        "weight * array_min(to_each) AS error",
    )
    return summarise(
        assignments,
        ["centre_no"],
        "sum(weight) AS point_count",
        "sum(error) AS squared_sum",
        "count(*) AS locations",
        *map(_weighted_mean, POINT),
        "max(struct(error, x, y)) AS worst",
    )


def fit_kmeans(locations: DataFrame, k: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit `k` centres to distinct locations `x, y, weight`, or one per location if there are fewer.

    Centres are numbered by x, then y. Each is assigned at least one location and lies within
    `tolerance` of its cluster's weighted mean.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance}")
    locations, metrics = checkpoint_with_metrics(
        locations, "count(*) AS size", *bounding_box_aggs(Box.at(POINT))
    )
    if metrics["size"] == 0:
        return create_empty_df(locations.sparkSession, CENTRE_SCHEMA)
    centres = _init_centres(locations, metrics, k)
    target_count = min(k, metrics["size"])
    while True:
        centres = sorted(set(centres))
        cluster_stats = checkpoint(_assign_to_centres(locations, centres))
        clusters = sorted(cluster_stats.collect())
        means = [(cluster.mean_x, cluster.mean_y) for cluster in clusters]
        if len(clusters) == target_count and all(
            math.dist(centre, mean) <= (tolerance if cluster.locations > 1 else 0)
            for centre, mean, cluster in zip(centres, means, clusters)
        ):
            xs, ys = map(doubles, zip(*centres))
            return cluster_stats.selectExpr(
                "centre_no",
                f"{xs}[centre_no] AS x",
                f"{ys}[centre_no] AS y",
                "point_count",
                "squared_sum",
            )
        reseed_candidates = sorted(
            (cluster.worst for cluster in clusters if cluster.locations > 1),
            reverse=True,
        )
        centres = means + [
            (point.x, point.y)
            for point in reseed_candidates[: target_count - len(clusters)]
        ]
