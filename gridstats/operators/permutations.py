"""Permutation tests on cell counts that avoid a Spark shuffle per draw.

Each draw is a keyed pseudo-random permutation of positions 0 to n-1, which any task can evaluate
at any position. The histogram of the counts maps a position in sorted order to its count, so each
task can independently compute the count that a draw assigns to a cell.

The histogram is always small: k distinct counts require at least k(k-1)/2 points, so 10^12 points
produce fewer than 1.5 million entries. Tasks are closures, so executors do not need this package
installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.functions.numbers import double
from gridstats.operators.grid import Grid, assign_spatial_order
from gridstats.operators.joins import get_shuffle_partitions
from gridstats.operators.neighbours import join_nearby_rectangles
from gridstats.operators.relational import create_empty_df, summarise
from gridstats.operators.weights import by_contiguity
from gridstats.workspace import checkpoint_with_metrics

DEFAULT_DRAWS = 999
DEFAULT_SEED = 1950
FEISTEL_ROUNDS = 6
MIN_FEISTEL_SIDE = 16
KEY_SPACE = 1 << 16

# Positions are permuted in blocks that fit in the CPU cache.
BLOCK_SIZE = 16
PAIRS_PER_CHUNK = 2048
PAIRS_PER_SUM = 64

PATCH_SIDE = 16
MIN_CELLS_PER_TASK = 1024
BATCHES_PER_GROUP = 32

Batches = Iterator[pa.RecordBatch]
ArrayFunction = Callable[[np.ndarray], np.ndarray]


class Histogram(NamedTuple):
    """Distinct `counts` in ascending order, with the number of `cells` that have each count."""

    counts: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame) -> Histogram:
        if not isinstance(counted.schema["value"].dataType, IntegralType):
            raise ValueError("a permutation test needs whole-number counts in `value`")
        frequencies = (
            summarise(counted, ["value"], "count(*) AS cells")
            .toArrow()
            .sort_by("value")
        )
        return cls(
            frequencies["value"].to_numpy().astype(np.float64),
            frequencies["cells"].to_numpy(),
        )

    @property
    def size(self) -> int:
        return int(self.cells.sum())

    def lookup(self, spark: SparkSession) -> ArrayFunction:
        """Broadcast the histogram and return a function mapping sorted positions to cell counts."""
        broadcast = spark.sparkContext.broadcast((self.counts, np.cumsum(self.cells)))

        def lookup_counts(positions: np.ndarray) -> np.ndarray:
            counts, end_offsets = broadcast.value
            return counts[np.searchsorted(end_offsets, positions, "right")]

        return lookup_counts


def keyed_permutations(size: int, draws: int, seed: int) -> ArrayFunction:
    """Return a function that evaluates independent permutations of `range(size)` at given positions.

    Its output has shape (positions, draws). It applies a Feistel network to a square domain of at
    least `size` values, cycle-walking until the result is in range (Black and Rogaway, 2002).
    """
    side = max(math.isqrt(max(size - 1, 0)) + 1, MIN_FEISTEL_SIDE)
    rng = np.random.default_rng(seed)
    # Each key selects a slice of the random table to use as the round function.
    random_table = rng.integers(side, size=KEY_SPACE + side, dtype=np.uint32)
    keys = rng.integers(KEY_SPACE, size=(FEISTEL_ROUNDS, draws))

    def apply_feistel(values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        high, low = (half.astype(np.uint32) for half in np.divmod(values, side))
        for key in round_keys:
            mixed = high + random_table.take(low + key)
            # Unsigned subtraction wraps around, so this is `mixed % side` without a division.
            high, low = low, np.minimum(mixed, mixed - side)
        return high.astype(np.int64) * side + low

    def permute(positions: np.ndarray) -> np.ndarray:
        result = apply_feistel(positions[:, None], keys)
        rows, columns = np.nonzero(result >= size)
        while len(rows):
            result[rows, columns] = apply_feistel(
                result[rows, columns], keys[:, columns]
            )
            out_of_range = result[rows, columns] >= size
            rows = rows[out_of_range]
            columns = columns[out_of_range]
        return result

    return permute


def _make_pair_sums_task(
    lookup_counts: ArrayFunction, num_cells: int, draws: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build a task that sums vi * vj and vi + vj per draw over its `_build_run_pairs` rows."""
    permute = keyed_permutations(num_cells, draws, seed)

    def sum_permuted_counts(
        run_starts: np.ndarray, run_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the sum and sum of squares of permuted counts as two (runs, draws) matrices."""
        sums = np.zeros((2, len(run_starts), draws))
        end_offsets = np.cumsum(run_sizes)
        for start in range(0, end_offsets[-1], BLOCK_SIZE):
            offsets = np.arange(start, min(start + BLOCK_SIZE, end_offsets[-1]))
            run_ids = np.searchsorted(end_offsets, offsets, "right")
            counts = lookup_counts(
                permute(offsets + (run_starts + run_sizes - end_offsets)[run_ids])
            )
            membership = 1.0 * (
                np.arange(run_ids[0], run_ids[-1] + 1)[:, None] == run_ids
            )
            sums[:, run_ids[0] : run_ids[-1] + 1] += (
                membership @ counts,
                membership @ counts**2,
            )
        return sums

    def compute_pair_sums(pairs: pa.RecordBatch) -> np.ndarray:
        first_a, size_a, first_b, size_b = (
            column.to_numpy() for column in pairs.columns
        )
        run_starts, unique_indices, run_ids = np.unique(
            [first_a, first_b], return_index=True, return_inverse=True
        )
        run_sums, sum_squares = sum_permuted_counts(
            run_starts, np.append(size_a, size_b)[unique_indices]
        )
        is_self_pair = first_a == first_b
        (a, b), self_run_ids = (
            run_ids[:, ~is_self_pair],
            run_ids[0, is_self_pair & (size_a > 1)],
        )
        products = (run_sums[self_run_ids] ** 2 - sum_squares[self_run_ids]).sum(
            axis=0
        ) / 2
        for start in range(0, len(a), PAIRS_PER_SUM):
            chunk = slice(start, start + PAIRS_PER_SUM)
            products += np.einsum("pd,pd->d", run_sums[a[chunk]], run_sums[b[chunk]])
        degrees = np.bincount(
            run_ids.ravel(), np.append(size_b - is_self_pair, size_a * ~is_self_pair)
        )
        return np.array([products, degrees @ run_sums])

    def process_partition(batches: Batches) -> Batches:
        # Pairs are sorted spatially, so each chunk references only a few cells.
        totals = np.zeros((2, draws))
        for batch in batches:
            for start in range(0, batch.num_rows, PAIRS_PER_CHUNK):
                totals += compute_pair_sums(batch.slice(start, PAIRS_PER_CHUNK))
        draw_ids = np.arange(1, draws + 1, dtype=np.int32)
        yield pa.record_batch([draw_ids, *totals], ["draw", "products", "ends"])

    return process_partition


def _build_run_pairs(counted: Grid, radius: float) -> DataFrame:
    """Return unordered pairs of neighbouring runs, including self-pairs, with their observed sums.

    A run is the consecutive positions of cells that share a rectangle. Most runs hold one cell.
    """
    runs = summarise(
        assign_spatial_order(counted, PATCH_SIDE).cells,
        BOUNDS,
        "min(cell_no) AS first",
        "count(*) AS size",
        "sum(double(value)) AS total",
        "sum(pow(value, 2)) AS squares",
    )
    is_self_pair = "a.first = b.first"
    pairs = join_nearby_rectangles(counted.with_cells(runs), runs, radius).where(
        "a.first <= b.first"
    )
    return pairs.selectExpr(
        *(
            "a.first AS first_a",
            "a.size AS size_a",
            "b.first AS first_b",
            "b.size AS size_b",
        ),
        f"IF({is_self_pair}, a.size * (a.size - 1D) / 2, double(a.size) * b.size) AS pairs",
        f"IF({is_self_pair}, (a.total * a.total - a.squares) / 2, a.total * b.total) AS products",
        f"IF({is_self_pair}, (a.size - 1) * a.total, b.size * a.total + a.size * b.total) AS ends",
    )


def _moran_i(
    histogram: Histogram, num_pairs: float, product_sum: str, endpoint_sum: str
) -> str:
    """Build a SQL expression for Moran's I from sum(vi * vj) and sum(vi + vj) over unordered pairs.

    The draw-dependent term is an integer, so ties with the observed statistic are exact.
    """
    num_cells = histogram.size
    total = float(histogram.counts @ histogram.cells)
    sum_squares = (histogram.counts - total / num_cells) ** 2 @ histogram.cells
    draw_term = f"({num_cells} * {product_sum} - {double(total)} * {endpoint_sum})"
    return f"(({draw_term} + {double(num_pairs * total * total / num_cells)}) / {double(num_pairs * sum_squares)})"


def moran_permutation_test(
    counted: Grid,
    draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Test Moran's I of the counts in `value` against `draws` permutations across all cells.

    Returns one row per `draw` with its `simulated_i`. The observed `moran_i` and the one-sided
    `p_value` are repeated on every row. The result is empty if I is undefined.
    """
    spark = counted.cells.sparkSession
    histogram = Histogram.of(counted.cells)
    pairs, observed = checkpoint_with_metrics(
        _build_run_pairs(counted, radius),
        *(f"sum({name}) AS {name}" for name in ("pairs", "products", "ends")),
    )
    if len(histogram.counts) < 2 or not observed["pairs"]:
        return create_empty_df(
            spark, "draw INT, simulated_i DOUBLE, moran_i DOUBLE, p_value DOUBLE"
        )

    num_partitions = min(
        math.ceil(histogram.size / MIN_CELLS_PER_TASK), get_shuffle_partitions(spark)
    )
    pair_sums_task = _make_pair_sums_task(
        histogram.lookup(spark), histogram.size, draws, seed
    )
    partial_sums = (
        pairs.select("first_a", "size_a", "first_b", "size_b")
        .repartitionById(
            num_partitions,
            F.expr(f"int(first_a * {num_partitions}L DIV {histogram.size}L)"),
        )
        .sortWithinPartitions("first_a")
        .mapInArrow(pair_sums_task, "draw INT, products DOUBLE, ends DOUBLE")
    )
    simulated_i = _moran_i(histogram, observed["pairs"], "sum(products)", "sum(ends)")
    moran_i = _moran_i(
        histogram,
        observed["pairs"],
        double(observed["products"]),
        double(observed["ends"]),
    )
    simulations, metrics = checkpoint_with_metrics(
        summarise(
            partial_sums,
            ["draw"],
            f"{simulated_i} AS simulated_i",
            f"{moran_i} AS moran_i",
        ),
        "count_if(simulated_i >= moran_i) AS hits",
    )
    return simulations.selectExpr(
        "*", f"{double((1 + metrics['hits']) / (draws + 1))} AS p_value"
    )


def _make_conditional_hits_task(
    lookup_counts: ArrayFunction, num_cells: int, draws: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build a task that counts, per cell, draws whose neighbour sum is at least the observed sum.

    Each draw permutes the other n-1 cells, and a cell with W neighbours takes the first W. Only the
    excluded count differs between cells, so those with the same W and count share simulated sums.
    """
    permute = keyed_permutations(num_cells - 1, draws, seed)

    def add_sampled_counts(
        sums: dict[float, np.ndarray], positions: np.ndarray
    ) -> None:
        """Add each draw's counts at `positions` to `sums`, excluding one cell with the key's count."""
        permuted = permute(positions)
        counts = lookup_counts(permuted)
        next_counts = lookup_counts(permuted + 1)
        for excluded_count, total in sums.items():
            total += np.where(counts < excluded_count, counts, next_counts).sum(axis=0)

    def process_partition(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_GROUP)):
            degrees, cell_counts, observed_sums = (
                batch[name].to_numpy()
                for name in ("neighbour_count", "value", "neighbour_sum")
            )
            hits = np.zeros(batch.num_rows, dtype=np.int64)
            sums = {count: np.zeros(draws) for count in np.unique(cell_counts)}
            for prev_degree, degree in pairwise([0, *np.unique(degrees)]):
                sums = {
                    count: sums[count]
                    for count in np.unique(cell_counts[degrees >= degree])
                }
                for start in range(prev_degree, degree, BLOCK_SIZE):
                    add_sampled_counts(
                        sums, np.arange(start, min(start + BLOCK_SIZE, degree))
                    )
                degree_indices = np.flatnonzero(degrees == degree)
                for count in np.unique(cell_counts[degree_indices]):
                    indices = degree_indices[cell_counts[degree_indices] == count]
                    hits[indices] = draws - np.searchsorted(
                        np.sort(sums[count]), observed_sums[indices]
                    )
            yield batch.append_column("hits", pa.array(hits))

    return process_partition


def local_permutation_test(
    counted: Grid,
    draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Run an upper-tail conditional permutation test on each cell's `neighbour_sum`.

    `p_value` is null for cells without neighbours.
    """
    histogram = Histogram.of(counted.cells)
    lookup_counts = histogram.lookup(counted.cells.sparkSession)
    hits_task = _make_conditional_hits_task(lookup_counts, histogram.size, draws, seed)
    cells = by_contiguity(counted, radius=radius).rows()
    cells = cells.selectExpr(
        "cell_id", "value", "neighbour_count", "bigint(lag) AS neighbour_sum"
    )
    return cells.mapInArrow(
        hits_task, f"{cells.schema.toDDL()}, hits BIGINT"
    ).selectExpr(
        "* EXCEPT (value, hits)",
        f"IF(neighbour_count > 0, (1 + hits) / {draws + 1}, NULL) AS p_value",
    )
