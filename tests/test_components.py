from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from gridstats.operators.components import connected_components
from tests.support import collect_rows, make_df


def collect_components(spark, edges, num_partitions, edges_per_task):
    edges_df = make_df(spark, "src BIGINT, dst BIGINT", edges).repartition(
        num_partitions
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df, edges_per_task)):
        nodes_by_component[component].append(node)
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.mark.parametrize(("partitions", "edges_per_task"), [(1, 10**6), (5, 1500)])
def test_handles_long_chains_star_graph_and_isolated_nodes(
    spark, partitions, edges_per_task
):
    shuffled_ids = random.Random(1).sample(range(3000), 3000)
    ascending_ids = list(range(10_000, 13_000))
    star_ids = list(range(-2000, 0))
    int64_bounds = [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(shuffled_ids),
        *pairwise(ascending_ids),
        *((-1000, node) for node in star_ids),
        *[tuple(int64_bounds)] * 3,
        (77_777, 77_777),
    ]
    expected = sorted(
        [sorted(shuffled_ids), ascending_ids, star_ids, int64_bounds, [77_777]]
    )
    assert collect_components(spark, edges, partitions, edges_per_task) == expected


def test_empty_graph_has_no_components(spark):
    assert collect_components(spark, [], 2, 10) == []
