"""Brute-force property checks for jobs that have no single expected result."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

PROPERTY_CHECKS = {}


def check(function):
    """Register a check under the name of its job."""
    PROPERTY_CHECKS[function.__name__] = function
    return function


def _to_array(rows, num_columns: int) -> np.ndarray:
    return np.array(rows, dtype=float).reshape(-1, num_columns)


def _parse_wkt_vertices(wkt: str) -> list[tuple[float, ...]]:
    match = re.fullmatch(r"POINT \((.*)\)|POLYGON \(\((.*)\)\)", wkt)
    return [
        tuple(map(float, pair.split())) for pair in match[match.lastindex].split(",")
    ]


def _box_ring(min_x, min_y, max_x, max_y) -> list[tuple[float, float]]:
    return [
        (min_x, min_y),
        (max_x, min_y),
        (max_x, max_y),
        (min_x, max_y),
        (min_x, min_y),
    ]


def ks_statistic(sample: np.ndarray, population: np.ndarray) -> float:
    sample, population = np.sort(sample), np.sort(population)
    eval_points = np.concatenate([sample, population]) + 1e-9
    ecdfs = (
        np.searchsorted(values, eval_points) / len(values)
        for values in (sample, population)
    )
    return np.abs(np.subtract(*ecdfs)).max()


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / (2 * len(negatives) * len(positives))


@check
def sufferer_card_listing(result, _folder):
    assert result["id"].to_pylist() == sorted(result["id"].to_pylist())


def check_centres(rows: list[tuple], points: np.ndarray) -> None:
    assert len(rows) == min(12, len(np.unique(points, axis=0)))
    if not rows:
        return
    centroids = [row[1:3] for row in rows]
    assert centroids == sorted(set(centroids))
    squared_distances = ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)
    for cluster_id, x, y, point_count, sse in rows:
        in_cluster = squared_distances.argmin(axis=1) == cluster_id
        assert point_count == in_cluster.sum() > 0
        assert sse == pytest.approx(squared_distances[in_cluster, cluster_id].sum())
        assert np.hypot(*(points[in_cluster].mean(axis=0) - (x, y))) <= 0.002
    extents = np.maximum(np.ptp(points, axis=0), 1e-300)
    cell_ids = np.minimum((points - points.min(axis=0)) / extents * 3, 2).astype(
        int
    ) @ (3, 1)
    grid_sse = sum(
        points[cell_ids == cell_id].var(axis=0).sum() * n
        for cell_id, n in Counter(cell_ids).items()
    )
    assert sum(row[4] for row in rows) <= grid_sse + 1e-18
