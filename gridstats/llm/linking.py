"""Blockwise pairwise comparison within buckets, and clustering of the resulting duplicate pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import salted_left_join
from gridstats.operators.components import connected_components
from gridstats.operators.joins import lookup_join, apply_join_hint
from gridstats.workspace import checkpoint, checkpoint_with_count


class UnionFind:
    """Vectorised union-find over `range(size)` that processes edges in batches."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        roots = self.roots
        while (is_disjoint := roots[src] != roots[dst]).any():
            src = roots[src[is_disjoint]]
            dst = roots[dst[is_disjoint]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
        self.roots = roots


def compare_in_blocks(
    df: DataFrame,
    bucket_cols: Sequence[str],
    key_col: str,
    rows_per_block: int,
    compare: Callable[[pa.Table, int | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Cover each pair of rows with equal non-null `bucket_cols` in exactly one `compare` call.

    Buckets larger than `rows_per_block` are hash-partitioned by `key_col` into blocks of about that
    size, with one call per pair of blocks. `compare` receives the rows and the start index of the
    second block, or None when a single block is to be compared with itself.
    """
    large_buckets_df, n_large_buckets = checkpoint_with_count(
        df.groupBy(*bucket_cols)
        .agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("_blocks"))
        .where("_blocks > 1")
    )
    block_pairs_df = (
        lookup_join(
            df,
            apply_join_hint(large_buckets_df, n_large_buckets),
            list(bucket_cols),
            "left",
        )
        .withColumn("_blocks", F.expr("coalesce(_blocks, 1)"))
        .withColumn("_own", F.expr(f"int(pmod(xxhash64({key_col}, 'block'), _blocks))"))
        .withColumn("_other", F.expr("explode(sequence(0, _blocks - 1))"))
        .selectExpr(
            *df.columns,
            "least(_own, _other) AS _low",
            "greatest(_own, _other) AS _high",
            "_own > _other AS _second",
        )
    )

    def compare_block_pair(group: pa.Table) -> pa.Table:
        if group["_low"][0] == group["_high"][0]:
            return compare(group, None)
        return compare(
            group.sort_by("_second"), group.num_rows - pc.sum(group["_second"]).as_py()
        )

    return block_pairs_df.groupBy(*bucket_cols, "_low", "_high").applyInArrow(
        compare_block_pair, schema
    )


def find_component_min_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (src, dst) to its component's minimum `first_id`, `smallest`."""
    components_df = checkpoint(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    return salted_left_join(components_df, min_ids_df, "component", "node").select(
        "node", "smallest"
    )
