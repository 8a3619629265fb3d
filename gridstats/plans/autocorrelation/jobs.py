"""Global spatial autocorrelation of incident counts.

Unless a job states otherwise, all valid cells are included, cell bounds are half-open (lower
inclusive, upper exclusive), and cells at most `radius` degrees apart are neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import BOUNDS, RING_LIMITS_KM, SEARCH_RADIUS
from gridstats.functions.numbers import double
from gridstats.functions.times import month_start
from gridstats.operators import global_statistics as statistics
from gridstats.operators import permutations
from gridstats.operators.containment import counted_grid
from gridstats.operators.grid import Grid
from gridstats.operators.hops import by_hops
from gridstats.operators.lattices import lattice_moran
from gridstats.operators.local_statistics import (
    IS_HOT,
    local_g_star,
    local_g_statistics,
)
from gridstats.operators.matrices import matrix_to_cell_edges
from gridstats.operators.neighbourhoods import Measures, Neighbourhoods
from gridstats.operators.relational import (
    create_empty_df,
    summarise,
    union_all,
    with_summary,
)
from gridstats.operators.tiling import make_grid
from gridstats.operators.weights import (
    along_edges,
    by_contiguity,
    by_distance,
    by_rings,
)
from gridstats.plans.common import (
    AREA_GRID,
    MONTH_INDEX_EXPR,
    open_card_database,
    load_category_points,
    get_category_table_name,
    load_incident_counts,
    load_incident_points,
    load_grid,
    build_monthly_neighbourhoods,
    open_output_table,
    open_file_backed_tables,
)
from gridstats.sources.service import ServiceSources
from gridstats.sources.tables import CATEGORY_TABLES, Tables, open_tables

BAND_KM = 5.0
# Midpoints closer than this are treated as co-located and get an inverse-distance weight of zero.
COLOCATION_TOLERANCE_KM = 0.001


def accident_moran(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute global Moran's I of the cell counts as a single-row measure of clustering."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return statistics.global_statistics(neighbourhoods).selectExpr(
        "n", "pair_count AS s0", "mean AS mean_count", "moran_i", "expected_i"
    )


def moran_significance(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Moran's I with its variance, z-score and the underlying weight sums and kurtosis."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return statistics.moran(neighbourhoods).selectExpr(
        "n",
        "pair_count AS s0",
        "s1",
        "s2",
        "kurtosis",
        "moran_i",
        "expected_i",
        "variance",
        "z",
    )


def accident_geary(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Geary's C (dissimilarity of neighbouring counts) with its variance and z-score."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return statistics.geary(neighbourhoods).selectExpr(
        "n", "pair_count AS s0", "geary_c", "expected_c", "variance", "z"
    )


def accident_general_g(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Getis-Ord General G (clustering of high counts) with its variance and z-score."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return statistics.general_g(neighbourhoods).selectExpr(
        "n", "pair_count AS s0", "general_g", "expected_g", "variance", "z"
    )


def source_cluster_analysis(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Gi and Gi* per cell from a card database, an address file and a grid file.

    Each row also includes the global Moran's I, Geary's C and Getis-Ord G. Pass the three inputs
    as `ServiceSources`; tables in a directory are first exported to those formats.
    """
    file_tables = open_file_backed_tables(spark, data_dir, AREA_GRID)
    with open_card_database(
        spark, file_tables, "cards", get_category_table_name(category)
    ) as database:
        grid_counts = load_incident_counts(
            spark, ServiceSources(spark, database, others=file_tables), category
        )
    neighbourhoods = by_contiguity(
        grid_counts, Measures(carry=BOUNDS), radius
    ).checkpointed()
    local_stats = local_g_statistics(neighbourhoods).selectExpr(
        *BOUNDS, "bigint(value) point_count", "g", "g_star", "z"
    )
    global_stats = statistics.global_statistics(neighbourhoods).select(
        "moran_i", "geary_c", "general_g"
    )
    return with_summary(local_stats, global_stats)


def moran_permutation_test(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    draws: int = permutations.DEFAULT_DRAWS,
    seed: int = permutations.DEFAULT_SEED,
) -> DataFrame:
    """Run a permutation test for Moran's I, which does not assume normally distributed counts."""
    grid_counts = load_incident_counts(spark, data_dir, category)
    return permutations.moran_permutation_test(grid_counts, draws, seed)


def moran_by_ring(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Compute a Moran's I correlogram for distance bands of 0-5, 5-10 and 10-20 km."""
    neighbourhoods = by_rings(
        load_incident_counts(spark, data_dir, category), RING_LIMITS_KM
    )
    return statistics.global_statistics(neighbourhoods).selectExpr(
        "int(weighting) AS ring_km", "n", "pair_count AS s0", "moran_i", "expected_i"
    )


def moran_by_neighbour_order(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    max_hops: int = 5,
) -> DataFrame:
    """Compute Moran's I at each exact hop distance in the neighbour graph, up to `max_hops`."""
    neighbourhoods = by_hops(load_incident_counts(spark, data_dir, category), max_hops)
    return statistics.global_statistics(neighbourhoods).selectExpr(
        "int(weighting) AS hops", "pair_count AS s0", "moran_i"
    )


def moran_by_weighting(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    max_km: float = BAND_KM,
) -> DataFrame:
    """Compute Moran's I for binary, row-standardised, distance-band and inverse-distance weights."""
    grid_counts = load_incident_counts(spark, data_dir, category)
    weight_exprs = {
        "band": "1",
        "inverse": f"IF({{km}} > {double(COLOCATION_TOLERANCE_KM)}, 1 / {{km}}, 0)",
    }
    weighting_schemes = (
        by_contiguity(grid_counts).with_row_standardised("binary", "row"),
        by_distance(grid_counts, max_km, weight_exprs),
    )
    return union_all(map(statistics.global_statistics, weighting_schemes)).select(
        "weighting", "pair_count", "s0", "moran_i"
    )


def moran_by_resolution(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    min_depth: int = 3,
    max_depth: int = 7,
) -> DataFrame:
    """Compute Moran's I on square lattices over the grid extent (default: 8-128 cells per degree)."""
    tables = open_tables(spark, data_dir)
    extent = load_grid(tables).extent
    if extent is None:
        return create_empty_df(
            spark,
            "per_degree INT, n BIGINT, s0 BIGINT, point_count BIGINT, moran_i DOUBLE",
        )
    depths = range(min_depth, max_depth + 1)
    return lattice_moran(
        load_incident_points(tables, category), extent, depths
    ).selectExpr(
        "shiftleft(1, depth) AS per_degree", "n", "s0", "point_count", "moran_i"
    )


def regular_grid_moran(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    side: int = 100,
) -> DataFrame:
    """Compute Moran's I on a regular `side` x `side` tiling of the grid extent.

    Each point is counted once. Compare with `moran_significance` to check whether a result is
    caused by gaps and overlaps in the source grid.
    """
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    if grid.extent:
        grid = Grid.measure(make_grid(spark, grid.extent, side, side))
    grid_counts = counted_grid(
        load_incident_points(tables, category), grid, boundary="tiling"
    )
    return statistics.moran(by_contiguity(grid_counts, radius=0)).selectExpr(
        "n", "pair_count AS s0", "moran_i", "expected_i", "z"
    )


def monthly_moran(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Compute Moran's I for each calendar month that has incidents on the grid."""
    neighbourhoods = build_monthly_neighbourhoods(spark, data_dir, category)
    return (
        statistics.global_statistics(neighbourhoods)
        .where("total > 0")
        .selectExpr(
            f"{month_start(MONTH_INDEX_EXPR)} AS month_start",
            "bigint(total) AS point_count",
            "moran_i",
        )
    )


def _build_category_neighbourhoods(
    spark: SparkSession, data_dir: Tables
) -> Neighbourhoods:
    """Build neighbourhoods with one measure per category, scanning cards and cell pairs once."""
    tables = open_tables(spark, data_dir)
    points = load_category_points(tables, CATEGORY_TABLES)
    categories = sorted(CATEGORY_TABLES)
    grid_counts = counted_grid(
        points, load_grid(tables), {name: name for name in categories}
    )
    return by_contiguity(grid_counts, Measures(categories))


def category_cross_moran(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute bivariate Moran's I to measure spatial association between incident categories."""
    return statistics.cross_moran(
        _build_category_neighbourhoods(spark, data_dir)
    ).selectExpr(
        "measure_a AS category_a", "measure_b AS category_b", "cross_i", "same_cell_r"
    )


def category_cluster_report(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Compute Moran's I, Geary's C, Getis-Ord G and the number of hot cells for each category.

    Writes the summary to `category_summary` and the per-cell scores to `category_map`. Rerunning
    with the same `out_dir` overwrites both.
    """
    neighbourhoods = _build_category_neighbourhoods(spark, data_dir).checkpointed()
    cell_scores = open_output_table(spark, out_dir, "category_map").replace(
        local_g_star(neighbourhoods).selectExpr(
            "measure AS category", "cell_id", "bigint(value) AS point_count", "z"
        )
    )
    hot_cell_counts = summarise(
        cell_scores, ["category"], f"count_if({IS_HOT}) AS hot_cells"
    )
    global_stats = statistics.global_statistics(neighbourhoods).selectExpr(
        "measure AS category",
        "bigint(total) AS point_count",
        "moran_i",
        "geary_c",
        "general_g",
    )
    summary = global_stats.join(hot_cell_counts, "category", "left").fillna(
        0, ["hot_cells"]
    )
    return open_output_table(spark, out_dir, "category_summary").replace(summary)


def _build_supplied_neighbourhoods(
    spark: SparkSession, data_dir: Tables, category: str
) -> Neighbourhoods:
    edges = matrix_to_cell_edges(open_tables(spark, data_dir)["adjacency_rows"])
    return along_edges(load_incident_counts(spark, data_dir, category).cells, edges)


def supplied_weight_statistics(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Compute Moran's I, Geary's C and Getis-Ord G using directed weights from `adjacency_rows`."""
    neighbourhoods = _build_supplied_neighbourhoods(spark, data_dir, category)
    return statistics.global_statistics(neighbourhoods).selectExpr(
        "n", "pair_count AS edge_count", "s0", "moran_i", "geary_c", "general_g"
    )


def supplied_weight_significance(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Compute Moran's I, its variance and z-score using directed weights from `adjacency_rows`."""
    neighbourhoods = _build_supplied_neighbourhoods(spark, data_dir, category)
    return statistics.moran(neighbourhoods).select(
        "n", "s0", "s1", "s2", "moran_i", "variance", "z"
    )
