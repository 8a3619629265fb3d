"""Neighbour graph jobs. Each pair of cells is a directed edge from `src` to `dst`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import RING_LIMITS_KM, SEARCH_RADIUS
from gridstats.functions.numbers import subtract_with_tolerance
from gridstats.operators import neighbours
from gridstats.operators.grid import assign_cell_ids, make_rectangles
from gridstats.operators.relational import (
    create_literal_df,
    explode_records_expr,
    summarise,
    union_all,
)
from gridstats.operators.weights import by_rings
from gridstats.plans.common import (
    AREA_GRID,
    load_incident_counts,
    load_grid,
    open_output_table,
)
from gridstats.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)


def cell_numbering(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID
) -> DataFrame:
    """Number cells consecutively by position, regardless of input order or partitioning."""
    cells = make_rectangles(open_tables(spark, data_dir)[grid])
    return assign_cell_ids(cells, "cell_no", tie_break=["cell_id"]).select(
        "cell_id", "cell_no"
    )


def cell_neighbours(
    spark: SparkSession,
    data_dir: Tables,
    *,
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write cell pairs within `radius` degrees, with their distances, to `cell_neighbours`."""
    edges = neighbours.cell_neighbours(
        load_grid(open_tables(spark, data_dir), grid), radius
    )
    stored_edges = open_output_table(spark, out_dir, "cell_neighbours").replace(
        edges.select("src", "dst", "gap", "distance_km", "written_km")
    )
    log.info("neighbour pairs: %d", stored_edges.count())
    return stored_edges


def neighbour_outlines(
    spark: SparkSession,
    data_dir: Tables,
    *,
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Return neighbour pairs with both geometries as well-known text (WKT), for GIS tools."""
    edges = neighbours.cell_neighbours(
        load_grid(open_tables(spark, data_dir), grid), radius
    )
    return edges.select("src", "src_wkt", "dst", "dst_wkt")


def neighbour_distance_summary(
    spark: SparkSession,
    data_dir: Tables,
    *,
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Summarise neighbour distances by midpoint and legacy centre, to help choose a threshold."""
    edges = neighbours.neighbour_distances(
        load_grid(open_tables(spark, data_dir), grid), radius
    )
    distance_cols = {"'midpoint'": "distance_km", "'legacy'": "written_km"}
    distances = edges.selectExpr(
        "pairs",
        explode_records_expr(
            {"centre": centre, "km": km} for centre, km in distance_cols.items()
        ),
    )
    defaults = create_literal_df(
        spark, ({"centre": centre, "pairs": "0L"} for centre in distance_cols)
    )
    mean, mean_square = (
        f"try_divide(sum(pairs * pow(km, {k})), sum(pairs))" for k in (1, 2)
    )
    return summarise(
        union_all([distances, defaults]),
        ["centre"],
        "sum(pairs) AS edge_count",
        f"{mean} AS mean_km",
        f"sqrt({subtract_with_tolerance(mean_square, f'pow({mean}, 2)')}) AS deviation_km",
    )


def circle_neighbours(
    spark: SparkSession,
    data_dir: Tables,
    *,
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Find the cells that intersect each cell's circumcircle, enlarged to at least `radius`."""
    cells = make_rectangles(open_tables(spark, data_dir)[grid])
    return neighbours.circle_neighbours(cells, radius)


def distance_band_weights(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID, max_km: float = 5.0
) -> DataFrame:
    """Compute binary and row-standardised weights for cells whose midpoints are within `max_km`."""
    cells = load_grid(open_tables(spark, data_dir), grid)
    return neighbours.with_row_weights(neighbours.distance_band_weights(cells, max_km))


def great_circle_band_weights(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID, max_km: float = 5.0
) -> DataFrame:
    """Return cell pairs within `max_km` by great-circle distance, plus their planar distance."""
    return neighbours.great_circle_band(
        load_grid(open_tables(spark, data_dir), grid), max_km
    )


def nearest_cell_weights(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID, count: int = 8
) -> DataFrame:
    """Assign weight 1 to each cell's `count` nearest cells, so isolated cells have neighbours."""
    edges = neighbours.find_nearest_cells(
        load_grid(open_tables(spark, data_dir), grid), count
    )
    return edges.selectExpr("*", "1D AS weight")


def distance_ring_totals(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Count the other cells and their incidents 0-5, 5-10 and 10-20 km from each cell."""
    neighbourhoods = by_rings(
        load_incident_counts(spark, data_dir, category), RING_LIMITS_KM
    )
    return neighbourhoods.rows().selectExpr(
        "cell_id",
        "int(weighting) AS ring_km",
        "neighbour_count AS cell_count",
        "bigint(lag) AS point_count",
    )
