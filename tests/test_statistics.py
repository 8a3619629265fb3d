from __future__ import annotations

import math
from fractions import Fraction
from itertools import permutations
from statistics import fmean, pstdev

import numpy as np
import pytest

from gridstats.operators import local_statistics as local
from gridstats.operators.false_discovery import with_p_values
from gridstats.operators.global_statistics import (
    geary,
    general_g,
    global_statistics,
    moran,
)
from gridstats.operators.grid import Extent, Grid
from gridstats.operators.hops import by_hops
from gridstats.operators.legacy_index import legacy_moran
from gridstats.operators.neighbourhoods import Measures
from gridstats.operators.neighbours import (
    cell_neighbours,
    weight_sums,
    with_row_weights,
)
from gridstats.operators.tiling import make_grid
from gridstats.operators.weights import along_edges, by_contiguity
from tests.support import assert_same_rows, grid_of, make_lattice, collect_rows, make_df

STATISTICAL_TESTS = {"moran_i": moran, "geary_c": geary, "general_g": general_g}
HALF_ONES_VARIANCES = (0.037151, 0.032652, 0.00238619)


def make_edges_df(spark, weights: np.ndarray):
    rows = [
        (int(i), int(j), float(weights[i, j])) for i, j in zip(*np.nonzero(weights))
    ]
    return make_df(spark, "src BIGINT, dst BIGINT, weight DOUBLE", rows)


def make_graph(spark, values, weights: np.ndarray):
    cells_df = make_df(spark, "cell_id BIGINT, value DOUBLE", enumerate(values))
    return along_edges(cells_df, make_edges_df(spark, weights)).checkpointed()


def rook_contiguity_matrix(side: int) -> np.ndarray:
    ix, iy = np.divmod(np.arange(side * side), side)
    return 1.0 * (np.abs(ix[:, None] - ix) + np.abs(iy[:, None] - iy) == 1)


def compute_dense_statistics(
    values: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    n, d = len(values), values - values.mean()
    return (
        n / weights.sum() * (d @ weights @ d) / (d @ d),
        (n - 1)
        * (weights * (d[:, None] - d) ** 2).sum()
        / (2 * weights.sum() * (d @ d)),
        values @ weights @ values / (values.sum() ** 2 - values @ values),
    )


@pytest.fixture(scope="module")
def asymmetric():
    rng = np.random.default_rng(5)
    weights = rng.random((7, 7)) * (rng.random((7, 7)) < 0.6) * (1 - np.eye(7))
    return np.array([0.0, 1, 1, 2.5, 4, 9, 30]), weights


@pytest.mark.parametrize(
    ("side", "values", "statistics", "variances"),
    [
        (3, range(1, 10), (0.5, 1 / 3, 0.390805), (0.0596875, 0.054630, 0.0014955741)),
        (4, [(k // 4 + k) % 2 for k in range(16)], (-1, 1.875, 0), HALF_ONES_VARIANCES),
        (4, [k // 8 for k in range(16)], (2 / 3, 0.3125, 5 / 14), HALF_ONES_VARIANCES),
    ],
    ids=["ramp", "checkerboard", "halves"],
)
def test_global_statistics_match_reference_values(
    spark, side, values, statistics, variances
):
    neighbourhoods = make_graph(spark, values, rook_contiguity_matrix(side))
    for (name, stat_fn), statistic, variance in zip(
        STATISTICAL_TESTS.items(), statistics, variances
    ):
        row = stat_fn(neighbourhoods).first()
        assert (row[name], row.variance) == pytest.approx(
            (statistic, variance), rel=2e-5
        )


def test_variances_match_exact_permutation_distribution(spark, asymmetric):
    values, weights = asymmetric
    neighbourhoods = make_graph(spark, values, weights)
    permuted_stats = np.array(
        [
            compute_dense_statistics(np.array(perm), weights)
            for perm in permutations(values)
        ]
    )
    for (name, stat_fn), outcomes in zip(STATISTICAL_TESTS.items(), permuted_stats.T):
        row = stat_fn(neighbourhoods).first()
        actual = (row[name], row[f"expected_{name[-1]}"], row.variance, row.z)
        z = (outcomes[0] - outcomes.mean()) / outcomes.std()
        assert actual == pytest.approx(
            (outcomes[0], outcomes.mean(), outcomes.var(), z)
        )


def test_local_z_scores_match_exact_permutation_distribution(spark, asymmetric):
    values, weights = asymmetric
    neighbourhoods = make_graph(spark, values, weights)
    perms = np.array(list(permutations(range(len(values)))))
    expected_g_star, expected_g = [], []
    for cell_id, row in enumerate(weights):
        lags = values[perms] @ row
        sums = lags + values[perms[:, cell_id]]
        conditional_lags = lags[perms[:, cell_id] == cell_id]
        expected_g_star.append(
            (cell_id, sums[0] / values.sum(), (sums[0] - sums.mean()) / sums.std())
        )
        g = conditional_lags[0] / (values.sum() - values[cell_id])
        expected_g.append(
            (
                cell_id,
                g,
                (conditional_lags[0] - conditional_lags.mean())
                / conditional_lags.std(),
            )
        )
    assert_same_rows(
        local.local_g_star(neighbourhoods).select("cell_id", "g_star", "z"),
        expected_g_star,
    )
    assert_same_rows(
        local.local_g(neighbourhoods).select("cell_id", "g", "z"), expected_g
    )


def test_weight_sums_of_directed_graph(spark, asymmetric):
    values, w = asymmetric
    expected = [
        (w.sum(), ((w + w.T) ** 2).sum() / 2, ((w + w.T).sum(axis=0) ** 2).sum())
    ]
    with_self_loops_df = make_edges_df(spark, w + np.eye(len(w)))
    assert_same_rows(weight_sums(with_self_loops_df).select("s0", "s1", "s2"), expected)
    assert_same_rows(
        moran(make_graph(spark, values, w)).select("s0", "s1", "s2"), expected
    )


def test_moran_and_geary_are_invariant_to_large_offset(spark, asymmetric):
    values, weights = asymmetric
    row = global_statistics(make_graph(spark, 1e9 - 3 * values, weights)).first()
    assert (row.moran_i, row.geary_c) == pytest.approx(
        compute_dense_statistics(values, weights)[:2]
    )


@pytest.mark.parametrize(
    ("values", "weights", "defined"),
    [
        ([0.1] * 9, rook_contiguity_matrix(3), ["general_g"]),
        ([1, 2, 3, 4], np.zeros((4, 4)), []),
        ([5], np.zeros((1, 1)), []),
        ([-1, 2, 3], 1 - np.eye(3), ["moran_i", "geary_c"]),
        ([0.3, 1, 4, 4, 11], 0.7 * (1 - np.eye(5)), list(STATISTICAL_TESTS)),
        ([0, 0, 0, 7], rook_contiguity_matrix(2), ["moran_i", "geary_c"]),
    ],
    ids=[
        "constant",
        "no edges",
        "one cell",
        "three cells",
        "complete graph",
        "one peak on a ring",
    ],
)
def test_z_is_null_for_degenerate_permutation_distribution(
    spark, values, weights, defined
):
    neighbourhoods = make_graph(spark, values, weights)
    rows = {
        name: stat_fn(neighbourhoods).first()
        for name, stat_fn in STATISTICAL_TESTS.items()
    }
    assert [name for name, row in rows.items() if row[name] is not None] == defined
    assert all(row.variance in (0, None) and row.z is None for row in rows.values())


def test_local_g_handles_isolated_and_fully_connected_cells(spark):
    weights = np.zeros((4, 4))
    weights[0, 1:] = 1
    neighbourhoods = make_graph(spark, [1, 2, 3, 6], weights)
    g = {row.cell_id: (row.g, row.z) for row in local.local_g(neighbourhoods).collect()}
    g_star = {
        row.cell_id: (row.g_star, row.z)
        for row in local.local_g_star(neighbourhoods).collect()
    }
    assert (g[0], g[3], g_star[0]) == ((1, None), (0, None), (1, None))
    assert g_star[3] == pytest.approx((0.5, 3 / pstdev([1, 2, 3, 6])))


@pytest.mark.parametrize(
    "others", [[0, 1, 0, 2, 0, 0, 1, 0], [3] * 8], ids=["varied", "constant"]
)
def test_local_g_is_numerically_stable_with_extreme_outlier(spark, others):
    neighbourhoods = make_graph(spark, [3e11, *others], rook_contiguity_matrix(3))
    z = local.local_g(neighbourhoods).where("cell_id = 0").first().z
    lag_stddev = pstdev(others) * math.sqrt(2 * 6 / 7)
    centred_lag = others[0] + others[2] - 2 * fmean(others)
    assert z == (pytest.approx(centred_lag / lag_stddev) if lag_stddev else None)


def test_null_valued_cells_and_their_edges_are_dropped(spark, asymmetric):
    values, weights = asymmetric
    row = global_statistics(make_graph(spark, [*values[:-1], None], weights)).first()
    expected = compute_dense_statistics(values[:-1], weights[:-1, :-1])
    assert (row.n, row.moran_i, row.geary_c, row.general_g) == pytest.approx(
        (6, *expected)
    )


def test_geometric_weights_match_equivalent_edge_lists(spark):
    boxes = make_lattice(4, 3) + make_lattice(2, 1) * 2 + [(9.0, 10.0, 9.0, 10.0)]
    grid = grid_of(spark, boxes, [index * index % 7 for index in range(len(boxes))])
    edges_df = cell_neighbours(grid).selectExpr("src", "dst", "1D AS weight")
    standardised_edges_df = with_row_weights(edges_df).selectExpr(
        "src", "dst", "row_weight AS weight"
    )
    yearly_grid = grid.repeated("year", [1, 2])
    yearly_grid = yearly_grid.with_cells(
        yearly_grid.cells.selectExpr("*", "pow(value, year) AS powered")
    )
    measures = Measures(["value", "powered"], by=["year"])

    def filter_by_weighting(neighbourhoods, weighting):
        return (
            neighbourhoods.rows().where(f"weighting = '{weighting}'").drop("weighting")
        )

    contiguity = (
        by_contiguity(yearly_grid, measures)
        .with_row_standardised("binary", "row")
        .checkpointed()
    )
    binary_rows = collect_rows(filter_by_weighting(contiguity, "binary"))
    assert_same_rows(
        filter_by_weighting(
            along_edges(yearly_grid.cells, edges_df, measures), "supplied"
        ),
        binary_rows,
    )
    assert_same_rows(
        filter_by_weighting(by_hops(yearly_grid, 2, measures), "1"), binary_rows
    )
    expected_df = filter_by_weighting(
        along_edges(yearly_grid.cells, standardised_edges_df, measures), "supplied"
    )
    ignored_cols = ("mutual_sum", "mutual_squares")
    assert_same_rows(
        filter_by_weighting(contiguity, "row").drop(*ignored_cols),
        expected_df.drop(*ignored_cols),
    )


def test_general_g_variance_is_numerically_stable_on_large_near_uniform_grid(spark):
    """Large, near-equal doubles cause catastrophic cancellation in the textbook formula."""
    side = 300
    cells_df = make_grid(spark, Extent(0, side, 0, side), side, side)
    grid = Grid.measure(cells_df.selectExpr("*", "1000000 + cell_id % 7 AS value"))
    neighbourhoods = by_contiguity(grid).checkpointed()
    n, s0, s1, s2 = map(
        int, moran(neighbourhoods).select("n", "s0", "s1", "s2").first()
    )
    m1, m2, m3, m4 = (
        sum((1000000 + k % 7) ** power for k in range(n)) for power in (1, 2, 3, 4)
    )
    second_moment = Fraction(
        ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0**2) * m2**2
        - ((n * n - n) * s1 - 2 * n * s2 + 6 * s0**2) * m4
        - (2 * n * s1 - (n + 3) * s2 + 6 * s0**2) * m1**2 * m2
        + (4 * (n - 1) * s1 - 2 * (n + 1) * s2 + 8 * s0**2) * m1 * m3
        + (s1 - s2 + s0**2) * m1**4,
        (m1**2 - m2) ** 2 * math.perm(n, 4),
    )
    exact_variance = second_moment - Fraction(s0, n * (n - 1)) ** 2
    assert general_g(neighbourhoods).first().variance == pytest.approx(
        float(exact_variance), rel=1e-7, abs=0
    )


@pytest.mark.parametrize("offset", [0, 9 * 10**17])
def test_legacy_moran_on_linear_gradient(spark, offset):
    grid = grid_of(
        spark, make_lattice(3, 3, 0.0266048, 0.0818376), range(offset + 1, offset + 10)
    )
    near, far = sorted(legacy_moran(grid, [(0, 5), (50, 60)]).collect())
    assert (near.n, near.s0, near.kept_pairs, near.mean_count) == (
        9,
        40,
        12,
        float(offset + 5),
    )
    assert near.moran_i == pytest.approx(0.029032, abs=1e-6)
    assert (far.n, far.s0, far.kept_pairs, far.mean_count, far.moran_i) == (
        9,
        40,
        0,
        None,
        None,
    )


@pytest.mark.parametrize("hub_neighbours", [9, 1000])
def test_sums_by_hops_match_shortest_paths(spark, as_on_a_cluster, hub_neighbours):
    hub_boxes = [(1.5, 5.5, 0.5, 2.5), (4.5, 9.5, 1.5, 3.5), (13.5, 16.5, 0.5, 3.5)]
    boxes = [
        *make_lattice(30, 4),
        *hub_boxes,
        hub_boxes[0],
        *make_lattice(1, 2),
        (50.0, 51.0, 0.0, 1.0),
    ]
    values = np.array([int(min_x * 7 + min_y) % 5 for min_x, _, min_y, _ in boxes])
    mins = np.array(boxes)[:, ::2]
    maxs = np.array(boxes)[:, 1::2]
    adjacency = ((mins[:, None] <= maxs) & (maxs[:, None] >= mins)).all(axis=2)
    expected = []
    visited = np.eye(len(boxes), dtype=bool)
    for hops in "1234":
        frontier = (visited @ adjacency) & ~visited
        visited |= frontier
        sums = (
            frontier.sum(axis=1),
            frontier @ values,
            (frontier * (values[:, None] - values) ** 2).sum(axis=1),
        )
        expected += [
            (hops, cell_id, *map(int, row)) for cell_id, row in enumerate(zip(*sums))
        ]
    neighbourhoods = by_hops(
        grid_of(spark, boxes, values.tolist()), 4, hub_neighbours=hub_neighbours
    )
    columns = ("weighting", "cell_id", "neighbour_count", "lag", "squared_gaps")
    assert_same_rows(neighbourhoods.rows().select(*columns), expected)


def test_hops_through_hub_cell_do_not_enumerate_pairs(spark):
    """The hub cell overlaps every other cell, putting 384 million pairs within two hops."""
    boxes = [*make_lattice(140, 140), (0.0, 140.0, 0.0, 140.0)]
    neighbourhoods = by_hops(grid_of(spark, boxes, [1] * len(boxes)), 3)
    num_adjacent_pairs = 418**2 - 140**2 + 2 * 140**2
    assert_same_rows(
        global_statistics(neighbourhoods).select("weighting", "pair_count"),
        [
            ("1", num_adjacent_pairs),
            ("2", len(boxes) * 140**2 - num_adjacent_pairs),
            ("3", 0),
        ],
    )


def test_p_values_retain_precision_in_extreme_tails(spark):
    z_scores_df = spark.range(-3700, 3700).selectExpr("id / 100 AS z")
    for z, p_value in collect_rows(with_p_values(z_scores_df)):
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0
        )
