from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridstats.operators.permutations import (
    keyed_permutations,
    local_permutation_test,
    moran_permutation_test,
)
from tests.job_properties import ks_statistic
from tests.support import grid_of, make_lattice, collect_rows

BOXES = [*make_lattice(5, 1), (0.0, 1.0, 0.0, 1.0), (8.0, 9.0, 0.0, 1.0)]
NEIGHBOR_PAIRS = np.array([(0, 1), (1, 2), (2, 3), (3, 4), (5, 0), (5, 1)])
COUNTS = [9, 4, 0, 0, 1, 9, 2]


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 3000), st.integers(0, 2**32))
def test_every_draw_is_a_permutation(size, seed):
    permuted = keyed_permutations(size, 3, seed)(np.arange(size)).T
    assert (np.sort(permuted) == np.arange(size)).all()


def test_permutations_are_approximately_uniform():
    num_draws = 24_000
    permuted = keyed_permutations(4, num_draws, seed=1)(np.arange(4)).T
    frequencies = np.array(list(Counter(map(tuple, permuted)).values()))
    chi_squared_critical_value = 49.7  # Significance level of 0.001.
    assert len(frequencies) == 24
    assert ((frequencies - 1000) ** 2 / 1000).sum() < chi_squared_critical_value


def test_adjacent_indices_in_large_range_are_permuted_independently():
    size, num_draws = 10**11, 20_000
    permuted = keyed_permutations(size, num_draws, seed=2)(np.array([0, 1, size - 1])).T
    assert ks_statistic(permuted[:, 0] / size, np.linspace(0, 1, num_draws)) < 0.015
    assert np.abs(np.corrcoef(permuted.T) - np.eye(3)).max() < 0.03


def test_moran_draws_match_exact_permutation_distribution(spark):
    rows = sorted(collect_rows(moran_permutation_test(grid_of(spark, BOXES, COUNTS))))
    deviations = np.array(list(permutations(COUNTS))) - np.mean(COUNTS)
    exact = (
        deviations[:, NEIGHBOR_PAIRS[:, 0]] * deviations[:, NEIGHBOR_PAIRS[:, 1]]
    ).mean(axis=1) / np.var(COUNTS)
    _, simulated, observed, p_values = np.array(rows).T
    assert observed == pytest.approx(exact[0])
    assert ks_statistic(simulated, exact) <= 0.06
    assert p_values == pytest.approx((1 + (simulated >= exact[0] - 1e-12).sum()) / 1000)


def test_local_p_values_approximate_exact_probabilities(spark):
    result_df = local_permutation_test(grid_of(spark, BOXES, COUNTS))
    for cell_id, num_neighbors, neighbor_sum, p_value in collect_rows(result_df):
        other_counts = COUNTS[:cell_id] + COUNTS[cell_id + 1 :]
        exact_p_value = np.mean(
            [
                sum(sample) >= neighbor_sum
                for sample in combinations(other_counts, num_neighbors)
            ]
        )
        assert p_value == (
            pytest.approx(exact_p_value, abs=0.06) if num_neighbors else None
        )


@pytest.mark.parametrize("test", [moran_permutation_test, local_permutation_test])
def test_results_do_not_depend_on_partitioning(spark, request, test):
    grid = grid_of(
        spark, make_lattice(30, 30), [index * index % 11 for index in range(900)]
    )
    baseline = sorted(collect_rows(test(grid, draws=50)))
    request.getfixturevalue("as_on_a_cluster")
    assert (
        sorted(collect_rows(test(grid.with_cells(grid.cells.repartition(5)), draws=50)))
        == baseline
    )


def test_constant_counts_produce_no_draws(spark):
    assert (
        moran_permutation_test(grid_of(spark, make_lattice(2, 2), [3] * 4)).count() == 0
    )
