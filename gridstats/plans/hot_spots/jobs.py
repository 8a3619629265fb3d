"""Hot-spot analysis jobs. A cell is hot if its Gi* z-score is at least 1.96."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.functions.times import month_start
from gridstats.operators import local_statistics, permutations
from gridstats.operators.components import with_component_totals
from gridstats.operators.containment import (
    counted_grid,
    aggregate_by_rectangle,
    points_in_cells,
    join_counts_to_cells,
)
from gridstats.operators.false_discovery import with_p_values, with_q_values
from gridstats.operators.grid import Grid
from gridstats.operators.incidents import count_listings
from gridstats.operators.joins import lookup_join, apply_join_hint
from gridstats.operators.local_statistics import (
    IS_HOT,
    SPOT_LABEL_EXPR,
    local_g,
    local_g_star,
)
from gridstats.operators.neighbourhoods import Measures
from gridstats.operators.neighbours import build_connectivity_edges
from gridstats.operators.relational import summarise
from gridstats.operators.time_series import mann_kendall, summarise_runs
from gridstats.operators.weights import by_contiguity
from gridstats.plans.common import (
    AREA_GRID,
    CITY_GRID,
    MONTH_INDEX_EXPR,
    load_category_points,
    load_incident_counts,
    load_incident_points,
    load_grid,
    build_monthly_neighbourhoods,
)
from gridstats.sources.tables import Tables, open_tables
from gridstats.workspace import checkpoint, checkpoint_with_count

POINT_COUNT = "bigint(value) AS point_count"


def accident_hot_spots(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Gi* and its z-score per cell to identify hot and cold spots."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return local_g_star(neighbourhoods).selectExpr(
        "cell_id", POINT_COUNT, "neighbour_count", "g_star", "z"
    )


def accident_local_g(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute Gi (incident concentration around a cell, excluding the cell) and its z-score."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return local_g(neighbourhoods).selectExpr(
        "cell_id", POINT_COUNT, "neighbour_count", "g", "z"
    )


def local_moran(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute local Moran's I per cell to distinguish clusters from spatial outliers."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return local_statistics.local_moran(neighbourhoods).selectExpr(
        "cell_id", POINT_COUNT, "neighbour_mean", "local_i", "quadrant"
    )


def local_geary(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Compute local Geary's C, which is high where counts change abruptly, e.g. at town edges."""
    neighbourhoods = by_contiguity(
        load_incident_counts(spark, data_dir, category, grid), radius=radius
    )
    return local_statistics.local_geary(neighbourhoods).selectExpr(
        "cell_id", POINT_COUNT, "neighbour_count", "local_c"
    )


def hot_spot_permutation_test(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    draws: int = permutations.DEFAULT_DRAWS,
    seed: int = permutations.DEFAULT_SEED,
) -> DataFrame:
    """Compute hot-spot p-values per cell by permutation, since skewed counts distort z-scores."""
    grid_counts = load_incident_counts(spark, data_dir, category)
    return permutations.local_permutation_test(grid_counts, draws, seed)


def hot_spot_false_discovery(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
) -> DataFrame:
    """Compute p-values and q-values for non-null Gi* z-scores to correct for multiple testing."""
    scores = local_g_star(
        by_contiguity(load_incident_counts(spark, data_dir, category, grid))
    )
    p_values = with_p_values(scores.where("z IS NOT NULL").select("cell_id", "z"))
    return with_q_values(p_values, "cell_id")


def sufferer_share_hot_spots(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute Gi* on each cell's share of cards that involve injured people.

    Cells without cards have an undefined share and are excluded, even as neighbours.
    """
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    points = load_category_points(tables, ["sufferer"], keep_unlisted=True)
    matches = points_in_cells(points, grid.outlines())
    shares = summarise(
        matches.select(*BOUNDS, "id", "sufferer").distinct(),
        BOUNDS,
        "count(*) AS card_count",
        "count(sufferer) / count(*) AS value",
    )
    grid_shares = grid.with_cells(checkpoint(lookup_join(grid.cells, shares, BOUNDS)))
    return local_g_star(
        by_contiguity(grid_shares, Measures(carry=["card_count"]))
    ).selectExpr(
        "cell_id", "card_count", "value AS share", "z", f"{SPOT_LABEL_EXPR} AS spot"
    )


def city_crime_hot_spots_by_hours(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "crime",
    grid: str = CITY_GRID,
    hours: int = 6,
) -> DataFrame:
    """Compute Gi* z-scores on the city grid for each time-of-day bucket."""
    tables = open_tables(spark, data_dir)
    points = load_incident_points(
        tables, category, [f"hour(datetime) DIV {hours} * {hours} AS start"]
    )
    measures = {
        str(start): f"IF(start = {start}, weight, 0)" for start in range(0, 24, hours)
    }
    grid_counts = counted_grid(points, load_grid(tables, grid), measures)
    return local_g_star(
        by_contiguity(grid_counts, Measures(list(measures)))
    ).selectExpr("int(measure) AS start_hour", "cell_id", POINT_COUNT, "z")


def hot_spot_persistence(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Return the count, date range and longest run of hot months for each cell that has any."""
    hot_cells = local_g_star(
        build_monthly_neighbourhoods(spark, data_dir, category)
    ).where(IS_HOT)
    runs = summarise_runs(
        hot_cells.selectExpr("cell_id", f"{MONTH_INDEX_EXPR} AS month"),
        "cell_id",
        "month",
    )
    return runs.selectExpr(
        "cell_id",
        "periods AS hot_months",
        f"{month_start('first')} AS first_hot",
        f"{month_start('last')} AS last_hot",
        "longest_run",
    )


def hot_spot_trends(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Run a Mann-Kendall trend test on the monthly z-scores of each cell that was ever hot."""
    scores = local_g_star(
        build_monthly_neighbourhoods(spark, data_dir, category)
    ).where("z IS NOT NULL")
    ever_hot_expr = f"bool_or({IS_HOT}) OVER (PARTITION BY cell_id) AS ever_hot"
    monthly_scores = scores.selectExpr(
        "cell_id", f"{MONTH_INDEX_EXPR} AS month", "z", ever_hot_expr
    )
    return mann_kendall(
        monthly_scores.where("ever_hot"), "cell_id", "month", "z"
    ).selectExpr("cell_id", "periods AS months", "trend_score", "trend_z")


def _select_hot_cells(grid_counts: Grid) -> DataFrame:
    hot_cells = local_g_star(by_contiguity(grid_counts, Measures(carry=BOUNDS))).where(
        IS_HOT
    )
    return hot_cells.selectExpr("cell_id", *BOUNDS, POINT_COUNT, "z")


def hot_spot_regions(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Group hot cells into connected components, each identified by its minimum `cell_id`."""
    grid_counts = load_incident_counts(spark, data_dir, category)
    hot_grid = grid_counts.with_cells(checkpoint(_select_hot_cells(grid_counts)))
    return with_component_totals(
        hot_grid.cells.select("cell_id", "point_count"),
        "cell_id",
        build_connectivity_edges(hot_grid),
        "min(cell_id) AS region_id",
        "count(*) AS region_cells",
        "sum(point_count) AS region_points",
    ).drop("point_count")


def hot_spot_cards(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Return the cards in each hot cell, with the number of injured people per card."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    counts_by_card = checkpoint(
        aggregate_by_rectangle(load_incident_points(tables, category), grid, by=["id"])
    )
    counts = join_counts_to_cells(
        grid, summarise(counts_by_card, BOUNDS, "sum(value) AS value"), ["value"]
    )
    hot_cells = apply_join_hint(
        *checkpoint_with_count(_select_hot_cells(grid.with_cells(checkpoint(counts))))
    )
    sufferer_counts = count_listings({"sufferer_count": tables["card_sufferers"]})
    matched_cards = counts_by_card.join(hot_cells, list(BOUNDS)).join(
        tables["cards"], "id"
    )
    return matched_cards.join(sufferer_counts, "id", "left").selectExpr(
        *("cell_id", "id", "z", "datetime", "addresstext"),
        "coalesce(sufferer_count, 0) AS sufferer_count",
    )
