from __future__ import annotations

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridstats.operators import buckets, containment, neighbours
from gridstats.operators.grid import Extent, Grid, SizeClass, assign_cell_ids
from gridstats.operators.relational import summarise
from gridstats.operators.tiling import make_grid
from gridstats.operators.weights import by_rings
from tests.support import assert_same_rows, grid_of, make_lattice, collect_rows, make_df

POINTS_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE"


def make_mixed_scale_boxes(seed: int, count: int = 150) -> list[tuple]:
    """Generate boxes whose widths and heights vary independently over nine orders of magnitude."""
    rng, boxes = random.Random(seed), []
    for _ in range(count):
        x, y = (rng.choice([0.0, 0.25, rng.uniform(-1, 1)]) for _ in "xy")
        width, height = (rng.choice([1e-6, 0.05, 0.25, 0.3, 2000.0]) for _ in "xy")
        boxes.append((x, x + width, y, y + height))
    return boxes


def box_distance(a: tuple, b: tuple) -> float:
    return math.hypot(
        max(a[0] - b[1], b[0] - a[1], 0), max(a[2] - b[3], b[2] - a[3], 0)
    )


@pytest.mark.parametrize(
    ("boundary", "matches"),
    [
        ("interior", [1, 0, 0, 0, 0]),
        ("half_open", [1, 1, 1, 0, 0]),
        ("tiling", [1, 1, 1, 1, 0]),
        ("closed", [1, 2, 4, 1, 0]),
    ],
)
def test_boundary_rules(spark, boundary, matches):
    inside = (0.5, 0.5)
    shared_edge = (1.0, 0.5)
    shared_corner = (1.0, 1.0)
    outer_corner = (2.0, 2.0)
    outside = (2.5, 1.0)
    coords = [inside, shared_edge, shared_corner, outer_corner, outside]
    points_df = make_df(
        spark, POINTS_SCHEMA, [(index, *coord) for index, coord in enumerate(coords)]
    )
    joined_df = containment.points_in_cells(
        points_df, grid_of(spark, make_lattice(2, 2)), boundary
    )
    counts = Counter(
        point_id for (point_id,) in collect_rows(joined_df.select("point_id"))
    )
    assert [counts[index] for index in range(len(coords))] == matches


def test_invalid_arguments_raise_value_error(spark):
    grid = grid_of(spark, make_lattice(1, 1))
    with pytest.raises(ValueError, match="boundary"):
        containment.contains_point(grid, "open")
    with pytest.raises(ValueError, match="distance"):
        neighbours.cell_neighbours(grid, -1)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("radius", [0.0, 0.07])
def test_joins_on_mixed_scale_cells_match_brute_force(spark, radius):
    boxes = make_mixed_scale_boxes(seed=3)
    grid = grid_of(spark, boxes)
    assert len(buckets.plan_layers(grid, radius, stretch=1)) > 2
    assert_same_rows(
        neighbours.cell_neighbours(grid, radius).select("src", "dst"),
        [
            (i, j)
            for (i, a), (j, b) in permutations(enumerate(boxes), 2)
            if box_distance(a, b) <= radius
        ],
    )
    coords = [
        (box[index % 2], box[2 + index % 3 % 2]) for index, box in enumerate(boxes)
    ]
    points_df = make_df(
        spark, POINTS_SCHEMA, [(index, *coord) for index, coord in enumerate(coords)]
    )
    assert_same_rows(
        containment.points_near_cells(points_df, grid, radius).select(
            "point_id", "cell_id"
        ),
        [
            (point_id, cell_id)
            for point_id, (x, y) in enumerate(coords)
            for cell_id, box in enumerate(boxes)
            if box_distance((x, x, y, y), box) <= radius + 1e-12
        ],
    )


@given(
    st.dictionaries(
        st.tuples(st.integers(-30, 15), st.integers(-30, 15)),
        st.integers(1, 10**9),
        min_size=1,
    ),
    st.sampled_from([0.0, 0.01, 3.0]),
)
def test_layers_bound_replication_for_any_size_distribution(counts, margin):
    sizes = [
        SizeClass(*exponents, num_cells)
        for exponents, num_cells in Counter(counts).most_common()
    ]
    grid = Grid(None, tuple(sizes), None)
    layers = buckets.plan_layers(grid, margin, stretch=1)
    assert sorted(size for layer in layers for size in layer.members) == sorted(sizes)
    for layer in layers:
        for size in layer.members:
            assert layer.max_copies(size, margin) <= max(
                16 * size.cells, grid.max_cells
            )


def test_few_large_cells_do_not_need_separate_layer():
    sizes = (SizeClass(-5, -5, 10**6), SizeClass(-6, -6, 50_000), SizeClass(0, 0, 100))
    assert len(buckets.plan_layers(Grid(None, sizes, None), 0.0, stretch=1)) == 1


def test_pair_counts_on_regular_city_grid(spark):
    cells_df = make_grid(spark, Extent(10.0, 10.266048, 20.0, 20.818376), 10, 10)
    grid = Grid.measure(cells_df.selectExpr("*", "1 AS value"))
    assert neighbours.cell_neighbours(grid).count() == 684
    assert neighbours.cell_neighbours(grid, radius=0).count() == 684
    assert neighbours.circle_neighbours(cells_df).count() == 844
    assert neighbours.distance_band_weights(grid, max_km=10, min_km=5).count() == 804
    ring_counts_df = summarise(
        by_rings(grid).rows(), ["weighting"], "sum(neighbour_count)"
    )
    assert dict(collect_rows(ring_counts_df)) == {"5": 180, "10": 804, "20": 2084}


def test_generated_cell_ids_are_ordered_by_bounds(spark):
    cells_df = make_grid(spark, Extent(-0.1, 0.2, 5.0, 5.7), columns=3, rows=7)
    numbered_df = assign_cell_ids(cells_df.repartition(4), "cell_no")
    assert_same_rows(
        numbered_df.select("cell_id", "cell_no"),
        [(index, index) for index in range(21)],
    )
    assert Grid.measure(cells_df).extent == (-0.1, 0.2, 5.0, 5.7)


def test_great_circle_pairs_cross_antimeridian_and_pole(spark):
    midpoints = [
        (179.99, 10),
        (-179.99, 10),
        (0, 89.99),
        (180, 89.99),
        (179.9, 10),
        (180.01, 10),
    ]
    half_side = 2.0**-10
    grid = grid_of(
        spark,
        [
            (x - half_side, x + half_side, y - half_side, y + half_side)
            for x, y in midpoints
        ],
    )
    pairs_df = neighbours.great_circle_band(grid, 5).select("src", "dst")
    assert_same_rows(pairs_df, [(0, 1), (1, 0), (2, 3), (3, 2)])


def test_duplicate_rectangles_do_not_cause_edge_explosion(spark):
    grid = grid_of(spark, make_lattice(2, 1) * 500)
    edge_totals_df = summarise(
        neighbours.build_connectivity_edges(grid), [], "count(*)", "sum(neighbours)"
    )
    assert collect_rows(edge_totals_df) == [(2000, 1000 * 999)]


def test_nearest_cells_returns_all_other_cells_when_fewer_than_k(spark):
    grid = grid_of(spark, [*make_lattice(2, 1), (4.0, 5.0, 0.0, 1.0)])
    assert_same_rows(
        neighbours.find_nearest_cells(grid, 4).select("src", "place", "dst"),
        [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)],
    )
