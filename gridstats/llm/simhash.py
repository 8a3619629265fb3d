"""Near-duplicate detection using SimHash (Charikar 2002) and exact, tiled Hamming distance search.

Fingerprints are deduplicated, then bucketed into cells so that any two within the Hamming radius
share a cell (Manku, Jain and Das Sarma 2007), which keeps the cost near linear. Each cell is sorted
by popcount and split into tiles. Tile pairs are compared using XOR and popcount, and are pruned if
their popcounts already differ by more than the radius. There are no false negatives, and tasks
emit a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import column, map_texts, salted_left_join
from gridstats.llm.linking import UnionFind, compare_in_blocks, find_component_min_ids
from gridstats.llm.ragged import NOT_WHITESPACE, Ragged, concat_ranges
from gridstats.workspace import checkpoint, checkpoint_with_count

HASH_SEED = 42
TARGET_CELL_ROWS = 1024
BLOCK_ROWS = 16_384
TILE_ROWS = 256


def compute_fingerprints(texts: Ragged, shingle_size: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the strict bitwise majority of its XXH64 shingle hashes."""
    words = texts.lower().words(NOT_WHITESPACE)
    spaced = words.spelling.with_last(ord(" "))
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    indices = concat_ranges(words.offsets[:-1], counts)
    starts = spaced.offsets[indices]
    ends = spaced.offsets[indices + np.repeat(widths, counts)] - 1
    shingles = map(
        spaced.values.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(ends)
    )

    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def with_fingerprints(
    documents: DataFrame,
    shingle_size: int = 3,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the 64-bit SimHash as a BIGINT `fingerprint` column, replacing any existing one.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    `shingle_size` words forms one shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        documents,
        text,
        lambda texts: [compute_fingerprints(texts, shingle_size)],
        "fingerprint BIGINT",
        keep,
    )


def cell_masks(radius: int, num_cells: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within `radius` match under at least one.

    The 64 bits are split into `radius + k` bands, of which at least `k` must match exactly. `k` is
    the smallest number of bands, capped at three, with enough bits to address `num_cells` cells.
    """
    candidates = (k for k in (1, 2) if 64 * k // (radius + k) >= math.log2(num_cells))
    num_matching_bands = min(next(candidates, 3), 64 - radius)
    num_bands = radius + num_matching_bands
    bands = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = [sum(subset) for subset in combinations(bands, num_matching_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def iter_candidate_tile_pairs(
    popcounts: np.ndarray, second: int | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of tile pairs whose popcount ranges are at most `radius` apart."""

    def build_tiles(start: int, end: int) -> list[tuple[np.ndarray, int, int]]:
        order = start + np.argsort(popcounts[start:end], kind="stable")
        tiles = (
            order[offset : offset + TILE_ROWS]
            for offset in range(0, len(order), TILE_ROWS)
        )
        return [
            (tile, int(popcounts[tile[0]]), int(popcounts[tile[-1]])) for tile in tiles
        ]

    right_tiles = build_tiles(second or 0, len(popcounts))
    left_tiles = right_tiles if second is None else build_tiles(0, second)
    for tile_index, (left, left_min, left_max) in enumerate(left_tiles):
        for right, right_min, right_max in right_tiles[
            tile_index if second is None else 0 :
        ]:
            if right_min - left_max <= radius and left_min - right_max <= radius:
                yield left, right


def _find_spanning_edges(rows: pa.Table, second: int | None, radius: int) -> pa.Table:
    nodes = rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    forest = UnionFind(len(nodes))
    for left, right in iter_candidate_tile_pairs(
        np.bitwise_count(bits), second, radius
    ):
        matches = np.flatnonzero(
            np.bitwise_count(bits[left, None] ^ bits[right]) <= radius
        )
        forest.link(left[matches // len(right)], right[matches % len(right)])
    non_root = forest.roots != np.arange(len(nodes))
    return pa.table({"src": nodes[non_root], "dst": nodes[forest.roots[non_root]]})


def group_fingerprints(
    df: DataFrame, radius: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add `component_id`, the minimum id in the connected component, to `id, fingerprint` rows."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    df = checkpoint(df.selectExpr("id", "fingerprint AS node"))
    nodes, node_count = checkpoint_with_count(
        df.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    num_cells = node_count // TARGET_CELL_ROWS + 1
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in cell_masks(radius, num_cells))
    )
    bucketed_nodes = nodes.select("node", F.explode(masks).alias("mask")).selectExpr(
        "mask", f"pmod(xxhash64(node & mask), {num_cells}) AS cell", "node"
    )
    edges = compare_in_blocks(
        bucketed_nodes,
        ["mask", "cell"],
        "node",
        block_rows,
        partial(_find_spanning_edges, radius=radius),
        "src BIGINT, dst BIGINT",
    )
    components = nodes.join(
        find_component_min_ids(nodes, edges), "node", "left"
    ).selectExpr("node", "coalesce(smallest, first_id) AS component_id")
    return salted_left_join(df, components, "node", "id").selectExpr(
        "id", "node AS fingerprint", "component_id"
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `fingerprint` and `component_id` per document.

    Documents are connected if their fingerprints (see `with_fingerprints`) differ in at most
    `radius` bits, so all texts without words fall in one cluster. `component_id` is the minimum key
    in the connected component, and is null only if all its keys are null. Duplicate rows are
    preserved and other columns are ignored.
    """
    texts = documents.select(column(key).alias("id"), column(text).alias("text"))
    fingerprints = with_fingerprints(texts, shingle_size, keep=["id"])
    return group_fingerprints(fingerprints, radius).withColumnRenamed("id", key)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each `cluster_by_simhash` cluster, with all columns.

    If several rows in a cluster share that key, or all its keys are null, only one is kept.
    """
    identity = F.struct(
        column(key).alias("key"), F.xxhash64(column(text)).alias("digest")
    )
    sort_key = F.struct(
        column(key).isNull().alias("unnamed"), identity.alias("identity")
    )
    texts = documents.select(sort_key.alias("id"), column(text).alias("text"))
    clusters = group_fingerprints(
        with_fingerprints(texts, shingle_size, keep=["id"]), radius
    )
    min_ids = clusters.where("id = component_id").selectExpr("id.identity AS identity")
    # A hash join avoids sorting the texts; only duplicate keys need a further deduplication pass.
    min_ids = checkpoint(min_ids.groupBy("identity").count())
    keyed = documents.select(identity.alias("identity"), F.struct("*").alias("row"))
    unique = keyed.join(
        min_ids.where("count = 1").hint("shuffle_hash"), "identity", "left_semi"
    )
    if (duplicate_ids := min_ids.where("count > 1")).isEmpty():
        return unique.select("row.*")
    deduplicated = keyed.join(duplicate_ids, "identity", "left_semi").dropDuplicates(
        ["identity"]
    )
    return unique.unionByName(deduplicated).select("row.*")
