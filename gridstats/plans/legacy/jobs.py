"""Batch jobs that compute the legacy index from an address file, a grid file and card tables.

`gridstats.operators.legacy_index` explains how it differs from Moran's I. For new work, use
`accident_moran`.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import RING_LIMITS_KM, SEARCH_RADIUS
from gridstats.functions.numbers import double
from gridstats.operators import incidents
from gridstats.operators.containment import counted_grid, points_in_cells
from gridstats.operators.grid import Grid, assign_cell_ids, make_rectangles
from gridstats.operators.legacy_index import (
    BOUNDARY,
    MAX_KM,
    add_deviation_products,
    legacy_moran,
)
from gridstats.operators.neighbours import (
    join_endpoint_values,
    cell_neighbours,
    circle_neighbours,
)
from gridstats.plans.common import (
    AREA_GRID,
    CARD_DETAIL_COLUMNS,
    CITY_GRID,
    load_category_members,
    load_incident_points,
    load_grid,
    filter_and_log_points,
    open_file_backed_tables,
)
from gridstats.sources.service import grid_bounds
from gridstats.sources.tables import Tables, TableSource, open_tables
from gridstats.workspace import checkpoint


def run_legacy_job(
    tables: TableSource,
    *,
    category: str = "accident",
    grid: str = AREA_GRID,
    rule: str = "gap",
    radius: float = SEARCH_RADIUS,
    max_km: float = MAX_KM,
    show_rows: int = 0,
) -> DataFrame:
    """Load the inputs and compute the legacy index using the "gap" or "circle" neighbour `rule`.

    Logs the joined row count and the point count. If `show_rows` is set, prints that many rows
    from each stage.
    """
    cell_grid = Grid.measure(make_rectangles(grid_bounds(tables, grid)))
    cards = tables["cards"].select("id", *CARD_DETAIL_COLUMNS)
    category_cards = incidents.join_category(
        cards, load_category_members(tables, category)
    )
    joined = incidents.join_geocodes(
        incidents.with_coordinates(tables["geocodes"]), category_cards
    )
    locations = filter_and_log_points(incidents.aggregate_by_location(joined))
    grid_counts = counted_grid(locations, cell_grid, boundary=BOUNDARY)
    if show_rows:
        _show_stages(joined, grid_counts, rule, radius, show_rows)
    return legacy_moran(grid_counts, [(0, max_km)], radius, rule).drop("max_km")


def _show_stages(
    joined: DataFrame, grid_counts: Grid, rule: str, radius: float, num_rows: int
) -> None:
    grid_with_ids = grid_counts.with_cells(assign_cell_ids(grid_counts.cells))
    stages = {
        "Cards with coordinates": joined,
        "Cells with counts": grid_with_ids.cells,
        "Points in cells": points_in_cells(joined, grid_with_ids, BOUNDARY),
    }
    if rule == "circle":
        stages["Neighbours by circle"] = circle_neighbours(grid_with_ids.cells, radius)
    else:
        stages["Neighbours and distances"] = cell_neighbours(grid_with_ids, radius)
    for title, stage in stages.items():
        print(title)
        stage.show(num_rows)


def accident_moran_as_written(
    spark: SparkSession, data_dir: Tables, *, show_rows: int = 0
) -> DataFrame:
    """Compute the legacy index for accidents on the area grid from address and grid files."""
    return run_legacy_job(
        open_file_backed_tables(spark, data_dir, AREA_GRID), show_rows=show_rows
    )


def crime_moran_as_written(
    spark: SparkSession, data_dir: Tables, *, show_rows: int = 0
) -> DataFrame:
    """Compute the legacy index for crimes on the city grid, which is read from a grid file."""
    tables = open_file_backed_tables(spark, data_dir, CITY_GRID, addresses=False)
    return run_legacy_job(tables, category="crime", grid=CITY_GRID, show_rows=show_rows)


def circle_moran_as_written(
    spark: SparkSession, data_dir: Tables, *, show_rows: int = 0
) -> DataFrame:
    """Compute the legacy index for accidents, finding neighbours by search-circle intersection."""
    return run_legacy_job(
        open_tables(spark, data_dir), rule="circle", show_rows=show_rows
    )


def _load_interior_counts(spark: SparkSession, data_dir: Tables, category: str) -> Grid:
    tables = open_tables(spark, data_dir)
    return counted_grid(
        load_incident_points(tables, category), load_grid(tables), boundary=BOUNDARY
    )


def ring_moran_as_written(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Compute the legacy index for neighbours 0-5, 5-10 and 10-20 km apart (bounds inclusive)."""
    distance_bands = list(pairwise([0, *RING_LIMITS_KM]))
    return legacy_moran(
        _load_interior_counts(spark, data_dir, category), distance_bands
    ).selectExpr(
        "int(max_km) AS ring_km", "n", "s0", "kept_pairs", "mean_count", "moran_i"
    )


def legacy_pair_terms(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    max_km: float = MAX_KM,
) -> DataFrame:
    """Return the legacy index terms for each cell pair, to trace a result back to its cells."""
    grid_counts = _load_interior_counts(spark, data_dir, category)
    edges = cell_neighbours(grid_counts).where(f"written_km <= {double(max_km)}")
    nonzero_pairs = join_endpoint_values(
        edges.select("src", "dst", "written_km"), grid_counts.cells.where("value > 0")
    )
    nonzero_pairs = nonzero_pairs.select(
        "src", "dst", "written_km", "src_value", "dst_value"
    )
    return add_deviation_products(checkpoint(nonzero_pairs))
