from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from gridstats.operators.centres import fit_kmeans
from gridstats.operators.containment import cell_counts
from gridstats.operators.density import density_clusters
from gridstats.operators.grid import Extent, Grid
from gridstats.operators.knox import knox_test
from gridstats.operators.matrices import transpose_to_rows
from gridstats.operators.near_repeats import count_prior_events
from gridstats.operators.point_statistics import kernel_density, nearest_neighbour_test
from gridstats.operators.relational import summarise
from gridstats.operators.tiling import balanced_tiles
from tests.job_properties import check_centres
from tests.support import assert_same_rows, collect_rows, make_df

LOCATIONS_SCHEMA = "x DOUBLE, y DOUBLE, weight BIGINT"
EVENTS_SCHEMA = "id BIGINT, x DOUBLE, y DOUBLE, datetime TIMESTAMP_NTZ"


def brute_force_clusters(locations: list[tuple], radius: float) -> list[tuple]:
    locations = sorted(locations)
    x, y, weight = np.array(locations).T
    in_radius = np.hypot(x[:, None] - x, y[:, None] - y) <= radius + 1e-12
    is_core = in_radius @ weight >= 5
    noise_label = len(locations)
    labels = np.where(is_core, np.arange(noise_label), noise_label)
    while not np.array_equal(
        labels,
        propagated := np.where(in_radius & is_core, labels, noise_label).min(axis=1),
    ):
        labels = propagated
    return [
        (
            (*location, "noise", None, None)
            if label == noise_label
            else (*location, "core" if core else "border", *locations[label][:2])
        )
        for location, core, label in zip(locations, is_core, labels)
    ]


def make_parallel_point_rows(
    distance: float, start_x: float
) -> list[tuple[float, float]]:
    """Build two dense diagonal rows of points whose bounding boxes are closer than the rows."""
    direction = np.array([0.8, 0.6])
    normal = np.array([-0.6, 0.8])
    return [
        tuple(map(float, (start_x, 0) + step * 0.02 * direction + offset * normal))
        for step in range(60)
        for offset in (0, distance)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_density_clusters_match_brute_force(spark):
    rng = random.Random(4)
    random_coords = [(rng.uniform(-25, 0), rng.uniform(-10, 10)) for _ in range(500)]
    coords = (
        random_coords
        + make_parallel_point_rows(1.0001, 10)
        + make_parallel_point_rows(0.9999, 20)
    )
    coords += [(40.0 + step, 5.0) for step in range(30)]
    locations = [(*coord, rng.choice([1, 1, 1, 2, 2, 6])) for coord in coords]
    clusters_df = density_clusters(
        make_df(spark, LOCATIONS_SCHEMA, locations), 1.0, crowd=4
    )
    expected = brute_force_clusters(locations, 1.0)
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(clusters_df, expected, tolerance=0)


@pytest.mark.parametrize("crowd", [2, 100])
def test_density_clusters_merge_buckets_linked_only_by_non_extreme_core_points(
    spark, crowd
):
    left = [(0.70, 0.0), *((0.69 - step / 1000, 0.70) for step in range(5))]
    right = [(1.60 + step / 1000, 0.70) for step in range(5)] + [(2.1, 0.0)]
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [(*coord, 5) for coord in left + right]
    )
    clusters_df = density_clusters(locations_df, 1.0, crowd=crowd)
    assert collect_rows(clusters_df.select("cluster_x", "cluster_y").distinct()) == [
        min(left)
    ]


def test_dense_block_is_clustered_without_enumerating_pairs(spark):
    """These 90,000 locations form over a billion pairs within the clustering radius."""
    locations_df = spark.range(90_000).selectExpr(
        "id % 300 * 1e-5 AS x", "id DIV 300 * 1e-5 AS y", "1L AS weight"
    )
    clusters_df = summarise(
        density_clusters(locations_df), ["role", "cluster_x", "cluster_y"], "count(*)"
    )
    assert collect_rows(clusters_df) == [("core", 0.0, 0.0, 90_000)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("crowd", "per_task"), [(3, 6), (6, 10**6), (10**6, 10**6)])
def test_prior_event_counts_match_brute_force(spark, crowd, per_task):
    rng = random.Random(5)
    events = []
    for event_id in rng.sample(range(-300, 300), 600):
        random_coord = (rng.gauss(0, 0.01), rng.gauss(0, 0.01))
        x, y = rng.choice([(0.0, 0.0), (0.006, 0.008), random_coord, random_coord])
        delay = timedelta(
            minutes=20 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        events.append((event_id, x, y, datetime(1969, 12, 31, 22) + delay))
    expected = []
    for event_id, x, y, event_time in events:
        prior_events = sorted(
            (other_time, other_id)
            for other_id, other_x, other_y, other_time in events
            if event_time - timedelta(hours=1) <= other_time
            and (other_time, other_id) < (event_time, event_id)
            and math.hypot(x - other_x, y - other_y) <= 0.01 + 1e-12
        )
        expected.append(
            (event_id, len(prior_events), prior_events[0][1] if prior_events else None)
        )
    actual_df = count_prior_events(
        make_df(spark, EVENTS_SCHEMA, events), crowd=crowd, points_per_task=per_task
    )
    assert_same_rows(actual_df, expected)


def test_coincident_events_are_counted_without_enumerating_pairs(spark):
    events_df = spark.range(100_000).selectExpr(
        "id", "1D AS x", "2D AS y", "TIMESTAMP_NTZ '2024-05-01 12:00:00' AS datetime"
    )
    expected_condition = (
        "forerunner_count = id AND first_forerunner_id <=> IF(id > 0, 0, NULL)"
    )
    assert count_prior_events(events_df).where(expected_condition).count() == 100_000


def test_dense_events_are_counted_without_enumerating_pairs(spark):
    """These events span about one hour and two kilometres, forming over two billion close pairs."""
    events_df = spark.range(100_000).selectExpr(
        "id",
        *(f"pmod(xxhash64(id, '{axis}'), 20000) / 1e6 AS {axis}" for axis in "xy"),
        "TIMESTAMP_NTZ '2024-05-01 12:00:00' + id * INTERVAL '0.03' SECOND AS datetime",
    )
    actual = sorted(collect_rows(count_prior_events(events_df)))
    x, y = np.array(collect_rows(events_df.select("x", "y"))).T
    for event_id in range(100, 100_000, 4999):
        prior_ids = np.flatnonzero(
            np.hypot(x - x[event_id], y - y[event_id])[:event_id] <= 0.01 + 1e-12
        )
        assert actual[event_id] == (event_id, len(prior_ids), prior_ids[0])


def test_knox_moments_match_exact_permutation_distribution(spark):
    x = np.array([0, 0, 0.01, 0.015, 0.02, 0.5, 0.505])
    minutes = [0, 30, 60, 60, 121, 400, 430]
    start = datetime(2024, 5, 1)
    events = [(n, x[n], 0.0, start + timedelta(minutes=minutes[n])) for n in range(7)]
    in_radius = np.triu(np.abs(x[:, None] - x) <= 0.01 + 1e-12, 1)
    perms = np.array(list(permutations(minutes)))
    counts = ((np.abs(perms[:, :, None] - perms[:, None]) <= 60) & in_radius).sum(
        axis=(1, 2)
    )
    z = (counts[0] - counts.mean()) / counts.std()
    assert_same_rows(
        knox_test(make_df(spark, EVENTS_SCHEMA, events), [3600]),
        [
            (
                3600,
                7,
                7,
                7,
                int(counts[0]),
                counts.mean(),
                counts[0] / counts.mean(),
                counts.var(),
                z,
            )
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_nearest_neighbours_match_brute_force_on_skewed_locations(spark):
    rng = np.random.default_rng(7)
    coords = np.vstack(
        [rng.normal(0, 10.0**-power, (150, 2)) for power in (1, 3, 6, 11)] + [(9, -9)]
    )
    distances = np.linalg.norm(coords[:, None] - coords, axis=2) + np.diag(
        np.full(len(coords), np.inf)
    )
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [(x, y, 1) for x, y in [*coords.tolist(), (9.1, -9)]]
    )
    actual_df = nearest_neighbour_test(locations_df, Extent(-9, 9, -9, 9)).select(
        "x", "y", "nearest_km"
    )
    assert_same_rows(
        actual_df,
        np.column_stack([coords, 111.139 * distances.min(axis=1)]).tolist(),
        1e-12,
    )


def test_kernel_density_integrates_to_total_weight(spark):
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [(0.0, 0.0, 3), (-0.0031, 0.0007, 2), (5.0, -5.0, 1)]
    )
    [[total]] = collect_rows(
        summarise(kernel_density(locations_df, 0.01, 2048), [], "sum(density)")
    )
    assert total * (111.139 / 2048) ** 2 == pytest.approx(6, rel=1e-4)


def test_balanced_tiles_split_weight_evenly_and_form_valid_grid(spark):
    rng = random.Random(6)
    coords = [(rng.random(), rng.expovariate(1)) for _ in range(20_000)]
    locations = [(x, y, rng.randrange(10**9) if x < 0.5 else 1) for x, y in coords]
    points_df = make_df(spark, LOCATIONS_SCHEMA, locations)
    tiles_df = cell_counts(
        points_df, Grid.measure(balanced_tiles(points_df, 3, 2)), boundary="tiling"
    )
    weight_per_tile = sum(weight for _, _, weight in locations) / 6
    counts = collect_rows(tiles_df.select("point_count", "value"))
    assert [reported for reported, _ in counts] == pytest.approx(
        [weight_per_tile] * 6, rel=0.02
    )
    assert all(reported == recomputed for reported, recomputed in counts)


@pytest.mark.parametrize(
    "locations",
    [
        [(34.1234567890123456, 60.5, 7)],
        [(1.0, 1.0, 3), (1.0, 1.0 + 1e-14, 1), (2.0, 1.0, 10)],
        [(step * 1e-6, step % 3 * 1e-6, 1 + step % 2) for step in range(20)]
        + [(50.0, 50.0, 1)],
        [(step / 50, 3.0, 1) for step in range(200)],
    ],
    ids=["one location", "fewer than centres", "far outlier", "on a line"],
)
def test_kmeans_handles_degenerate_inputs(spark, locations):
    rows = sorted(
        collect_rows(fit_kmeans(make_df(spark, LOCATIONS_SCHEMA, locations), 12))
    )
    check_centres(
        rows, np.array([(x, y) for x, y, weight in locations for _ in range(weight)])
    )


@pytest.mark.parametrize("values_per_block", [1, 12, 10**6])
def test_transposing_twice_restores_matrix(spark, values_per_block):
    columns = [(1, col, [col * 10.0 + row for row in range(7)]) for col in range(5)]
    columns_df = make_df(
        spark, "matrix_id BIGINT, col_no BIGINT, entries ARRAY<DOUBLE>", columns
    )
    transposed_df = transpose_to_rows(columns_df, values_per_block).withColumnRenamed(
        "row_no", "col_no"
    )
    assert_same_rows(
        transpose_to_rows(transposed_df, values_per_block), columns, tolerance=0
    )
