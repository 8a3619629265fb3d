"""Find near-duplicate embeddings within spherical k-means cells (Abbas et al. 2023).

Identical vectors are deduplicated first. Each distinct vector is then assigned to several nearest
cells to catch pairs across cell boundaries; a pair is counted only in its first shared cell. Tasks
multiply blocks of vectors and emit link counts and a spanning forest instead of individual pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import (
    Batches,
    bounded_sample,
    column,
    map_batches,
    salted_left_join,
    materialise,
)
from gridstats.llm.linking import UnionFind, compare_in_blocks, find_component_min_ids
from gridstats.llm.ragged import Ragged, concat_ranges
from gridstats.workspace import checkpoint

CELL_ROWS = 4096
BLOCK_ROWS = 4096
TILE_ROWS = 512
SAMPLE_ROWS_PER_CELL = 64
KMEANS_PASSES = 8

_IS_VALID_EMBEDDING = """coalesce(
    label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf')), false)"""


def normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Pad or truncate vectors to `dim` elements and return them as L2-normalised float64 rows."""
    ragged = Ragged.from_lists(vectors)
    lengths = np.minimum(ragged.lengths, dim)
    matrix = np.zeros((len(ragged), dim))
    matrix[np.arange(dim) < lengths[:, None]] = ragged.values[
        concat_ranges(ragged.offsets[:-1], lengths)
    ]
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    for order in (np.inf, 2):
        norms = np.linalg.norm(matrix, order, axis=1, keepdims=True)
        np.divide(matrix, norms, out=matrix, where=norms > 0)
    return matrix


def nearest_cells(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, sorted by index."""
    tiles = np.split(
        points.astype(np.float32), range(TILE_ROWS, len(points), TILE_ROWS)
    )
    top_k = (np.argpartition(tile @ centroids.T, -k, axis=1)[:, -k:] for tile in tiles)
    return np.vstack([np.sort(tile, axis=1) for tile in top_k]).astype(np.int32)


def spherical_kmeans(points: np.ndarray, num_cells: int, seed: int) -> np.ndarray:
    """Fit unit-norm centroids to unit-norm points (Dhillon and Modha 2001)."""
    initial_indices = np.random.default_rng(seed).permutation(len(points))[:num_cells]
    centroids = points[initial_indices].astype(np.float32)
    for _ in range(KMEANS_PASSES):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, nearest_cells(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _assign_cells(
    nodes_df: DataFrame, cell_rows: int, probes: int, max_sample_values: int, seed: int
) -> DataFrame:
    count, dim = nodes_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    target_cells = max(1, math.ceil(count * probes / cell_rows))
    sample_rows = max(
        1, min(target_cells * SAMPLE_ROWS_PER_CELL, max_sample_values // dim)
    )
    sample = (
        bounded_sample(nodes_df, "content", sample_rows, seed)
        .select("vector")
        .toArrow()
    )
    points = (
        normalise_vectors(sample["vector"].combine_chunks(), dim)
        if count
        else np.ones((1, 1))
    )
    centroids = spherical_kmeans(
        points, min(target_cells, math.ceil(len(points) / 4)), seed
    )
    probes = min(probes, len(centroids))

    def assign_partition(batches: Batches) -> Batches:
        for batch in batches:
            cells = nearest_cells(
                normalise_vectors(batch["vector"], dim), centroids, probes
            )
            cell_lists = Ragged(
                cells.ravel(), np.arange(len(cells) + 1) * probes
            ).to_lists()
            yield batch.append_column("cells", cell_lists)

    return map_batches(
        nodes_df,
        assign_partition,
        nodes_df.withColumn("cells", F.lit(None).cast("array<int>")).schema,
    )


def _compare_block(rows: pa.Table, second: int | None, threshold: float) -> pa.Table:
    """Return each linked node with its link count in this block and its union-find root."""
    num_rows = rows.num_rows
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    points = normalise_vectors(
        rows["vector"].combine_chunks(), rows["width"][0].as_py()
    )
    cells = Ragged.from_lists(rows["cells"].combine_chunks()).values.reshape(
        num_rows, -1
    )
    previous_cells = np.where(cells < rows["cell"][0].as_py(), cells, -1)[:, :-1]
    link_counts = np.zeros(num_rows, np.int64)
    forest = UnionFind(num_rows)
    left_end = num_rows if second is None else second
    for left_start in range(0, left_end, TILE_ROWS):
        tile = points[left_start : min(left_start + TILE_ROWS, left_end)]
        for right_start in range(
            left_start if second is None else second, num_rows, TILE_ROWS
        ):
            src, dst = np.nonzero(
                tile @ points[right_start : right_start + TILE_ROWS].T >= threshold
            )
            src, dst = src + left_start, dst + right_start
            is_new_pair = src < dst
            for cell in previous_cells.T:
                is_new_pair &= (cell[src, None] != cells[dst]).all(axis=1)
            src, dst = src[is_new_pair], dst[is_new_pair]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            forest.link(src, dst)
    linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[linked],
            "links": link_counts[linked],
            "root": nodes[forest.roots[linked]],
        }
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    probes: int = 4,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
    max_sample_values: int = 8_000_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `n_links`, `component_id` and `kept` per vector.

    Two vectors are linked if they share one of their `probes` nearest cells, have the same
    dimension and the same non-null value of `within` (if given), and their double-precision cosine
    similarity is at least `threshold`. `component_id` is the minimum key in the connected
    component, and the row with that key is marked as kept.

    Centroids are fitted on a sample of at most `max_sample_values` vector elements; every vector is
    then assigned and compared. Skewed cells are compared exhaustively across multiple tasks.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Duplicate rows are preserved and linked to each other. A row with a null key is linked
    as usual but kept only if every key in its component is null. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or probes < 1:
        raise ValueError("the threshold must be a cosine, and probes at least 1")
    vectors_df = embeddings.select(
        column(key).alias("id"),
        (column(within) if within else F.lit(0)).alias("label"),
        column(vector).alias("vector"),
    ).selectExpr(
        "*",
        f"if({_IS_VALID_EMBEDDING}, unhex(md5(to_json(struct(label, vector)))), NULL) AS content",
    )
    vectors_df = materialise(vectors_df, "vectors")
    nodes_df = materialise(
        vectors_df.where("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    candidates_df = nodes_df.select("content", "node", "label", "vector", "copies")
    assigned_df = materialise(
        _assign_cells(candidates_df, cell_rows, probes, max_sample_values, seed),
        "cells",
    )
    links_df = checkpoint(
        compare_in_blocks(
            assigned_df.selectExpr(
                "* EXCEPT (content)", "size(vector) width", "explode(cells) cell"
            ),
            ["label", "width", "cell"],
            "node",
            block_rows,
            partial(_compare_block, threshold=threshold),
            "node BIGINT, links BIGINT, root BIGINT",
        )
    )
    edges_df = links_df.where("node <> root").selectExpr("node AS src", "root AS dst")
    components_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_component_min_ids(nodes_df, edges_df), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(smallest, first_id) AS smallest",
        )
    )
    return salted_left_join(
        vectors_df.select("id", "content"), components_df, "content", "id"
    ).select(
        F.col("id").alias(key),
        F.expr("coalesce(links, 0) AS n_links"),
        F.expr("coalesce(smallest, id) AS component_id"),
        F.expr("id <=> coalesce(smallest, id) AS kept"),
    )
