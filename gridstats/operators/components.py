"""Connected components by iterative graph contraction.

Each task computes the local components of its own edges. Nodes shared between tasks link those
components into a smaller graph, which is contracted recursively. Leaders are chosen at random, so
the graph shrinks by a constant factor per pass regardless of path lengths or id order
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridstats.operators.joins import join_group_totals, lookup_join, apply_join_hint
from gridstats.operators.relational import explode_records_expr, summarise
from gridstats.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

EDGES_PER_TASK = 2_000_000

Batches = Iterator[pa.RecordBatch]


def _make_contraction_task(
    seed: int, edges_per_chunk: int
) -> Callable[[Batches], Batches]:
    """Build a task that maps each node to a `leader`, in chunks of about `edges_per_chunk` edges.

    `opens` flags the first output row of each chunk; a single chunk needs no further contraction.
    The task is a closure, so executors do not need this package installed.
    """

    def contract_chunk(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            batch[column].to_numpy() for column in ("src", "dst") for batch in buffer
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        rank = np.random.default_rng([seed, len(nodes)]).permutation(len(nodes))
        src, dst = np.split(rank[node_indices], 2)
        parent = np.arange(len(nodes))
        while (is_unmerged := src != dst).any():
            src, dst = src[is_unmerged], dst[is_unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            src, dst = parent[src], parent[dst]
        ranked_nodes = nodes[np.argsort(rank)]
        is_chunk_start = np.arange(len(nodes)) == 0
        return pa.record_batch(
            [ranked_nodes, ranked_nodes[parent], is_chunk_start],
            ["node", "leader", "opens"],
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            if edge_count >= edges_per_chunk:
                yield contract_chunk(buffer)
                buffer, edge_count = [], 0
            buffer.append(batch)
            edge_count += batch.num_rows
        if edge_count:
            yield contract_chunk(buffer)

    return contract_partition


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges `src, dst` with an arbitrary `component` id.

    Node ids must be non-null BIGINTs. Add a self-loop to include an isolated node in the result.
    """
    edges = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    return _label_components(edges, edges_per_task, depth=0)


def _label_components(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    # Checkpoint before any reads, because a recomputed task could choose different leaders.
    local_components, metrics = checkpoint_with_metrics(
        edges.mapInArrow(
            _make_contraction_task(depth, 2 * edges_per_task),
            "node BIGINT, leader BIGINT, opens BOOLEAN",
        ),
        "count_if(opens) AS chunks",
    )
    if metrics["chunks"] <= 1:
        return local_components.selectExpr("node", "leader AS component")
    labels = summarise(local_components, ["node"], "min(leader) AS component")
    leader_edges, edge_count = checkpoint_with_count(
        _build_leader_edges(local_components, labels)
    )
    if edge_count == 0:
        return labels
    leader_edges = leader_edges.repartitionByRange(
        math.ceil(edge_count / edges_per_task), "src", "dst"
    )
    leader_labels = _label_components(leader_edges, edges_per_task, depth + 1).toDF(
        "component", "top"
    )
    return lookup_join(
        labels, apply_join_hint(leader_labels, edge_count), ["component"], "left"
    ).selectExpr("node", "coalesce(top, component) AS component")


def _build_leader_edges(local_components: DataFrame, labels: DataFrame) -> DataFrame:
    """Build edges in both directions between the leaders of local components that share a node."""
    edge_records = [
        {"src": "leader", "dst": "component"},
        {"src": "component", "dst": "leader"},
    ]
    shared_nodes = lookup_join(local_components, labels, ["node"]).where(
        "leader <> component"
    )
    return shared_nodes.selectExpr(explode_records_expr(edge_records)).distinct()


def with_component_totals(
    nodes: DataFrame, key: str, edges: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Return the rows of `nodes` that appear in `edges`, with per-component SQL aggregates."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    labelled_nodes = checkpoint(nodes.join(labels, key))
    component_totals = summarise(labelled_nodes, ["component"], *agg_exprs)
    return join_group_totals(labelled_nodes, component_totals, ["component"]).drop(
        "component"
    )
