"""Input and output helpers shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from gridstats.operators.containment import (
    counted_grid,
    counted_grid_per_period,
    points_in_cells,
)
from gridstats.operators.grid import RAW_BOUNDS, Grid, make_rectangles
from gridstats.operators.incidents import (
    parse_geocodes,
    join_geocodes,
    count_listings,
    build_weighted_points,
)
from gridstats.operators.neighbourhoods import Measures, Neighbourhoods
from gridstats.operators.weights import by_contiguity
from gridstats.sources.csv_files import (
    STANDARD_DIALECT,
    write_cells_csv,
    write_points_csv,
)
from gridstats.sources.database import Database, embedded_database
from gridstats.sources.service import ServiceSources, database_of
from gridstats.sources.stored_table import StoredTable
from gridstats.sources.tables import CATEGORY_TABLES, Tables, TableSource, open_tables
from gridstats.workspace import checkpoint_with_metrics, create_scratch_dir

log = logging.getLogger(__name__)

# Default city name used to filter addresses for the daily time series.
CITY = "Казань"

AREA_GRID = "grid_cells"
CITY_GRID = "city_cells"
CARD_DETAIL_COLUMNS = ("createddatetime", "addresstext", "applicantlocation")
MONTH_INDEX_EXPR = "(year * 12 + int(measure) - 1)"


def load_grid(tables: TableSource, name: str = AREA_GRID) -> Grid:
    """Load the valid rectangles from a grid table."""
    return Grid.measure(make_rectangles(tables[name]))


def get_category_table_name(category: str) -> str:
    if category not in CATEGORY_TABLES:
        raise ValueError(
            f"category must be one of {list(CATEGORY_TABLES)}, got {category!r}"
        )
    return CATEGORY_TABLES[category]


def load_category_members(tables: TableSource, category: str) -> DataFrame:
    return tables[get_category_table_name(category)]


def load_all_categories(tables: TableSource) -> dict[str, DataFrame]:
    return {category: tables[table] for category, table in CATEGORY_TABLES.items()}


def load_incident_points(
    tables: TableSource, category: str = "accident", card_columns: Sequence[str] = ()
) -> DataFrame:
    """Load a category's points (`id, x, y`), with each card's category row count as `weight`."""
    cards = tables["cards"].selectExpr("id", *card_columns)
    members = load_category_members(tables, category)
    return build_weighted_points(cards, tables["geocodes"], {"weight": members})


def load_category_points(
    tables: TableSource, categories: Iterable[str], keep_unlisted: bool = False
) -> DataFrame:
    """Load points (`id, x, y`) with a weight column named after each category."""
    members = {
        category: load_category_members(tables, category) for category in categories
    }
    return build_weighted_points(
        tables["cards"].select("id"), tables["geocodes"], members, keep_unlisted
    )


def filter_and_log_points(joined: DataFrame) -> DataFrame:
    """Drop rows with a null coordinate and log the weighted row counts before and after."""
    joined, metrics = checkpoint_with_metrics(
        joined,
        "coalesce(sum(weight), 0) AS joined",
        "coalesce(sum(IF(x + y IS NULL, 0, weight)), 0) AS points",
    )
    log.info("joined rows: %(joined)d, points: %(points)d", metrics)
    return joined.where("x + y IS NOT NULL")


def join_cards_to_cells(
    tables: TableSource, grid: Grid, category: str, boundary: str
) -> DataFrame:
    """Join each cell to the points it contains, including card details and `weight`."""
    card_weights = count_listings({"weight": load_category_members(tables, category)})
    points = join_geocodes(parse_geocodes(tables["geocodes"]), card_weights)
    # Join card details last to keep the large text columns out of the spatial join.
    details = tables["cards"].select("id", *CARD_DETAIL_COLUMNS)
    return join_geocodes(points_in_cells(points, grid, boundary), details)


def load_incident_counts(
    spark: SparkSession,
    data_dir: Tables,
    category: str = "accident",
    grid: str = AREA_GRID,
) -> Grid:
    """Load a grid with the category's incident count per cell in `value`."""
    tables = open_tables(spark, data_dir)
    return counted_grid(load_incident_points(tables, category), load_grid(tables, grid))


def build_monthly_neighbourhoods(
    spark: SparkSession, data_dir: Tables, category: str
) -> Neighbourhoods:
    """Build neighbourhoods for each calendar month, indexed by `MONTH_INDEX_EXPR`.

    Each year's months are represented as twelve measures so they share one pass over cell pairs.
    """
    tables = open_tables(spark, data_dir)
    date_exprs = ["year(datetime) AS year", "month(datetime) AS month"]
    points = load_incident_points(tables, category, date_exprs)
    month_measures = {
        str(month): f"IF(month = {month}, weight, 0)" for month in range(1, 13)
    }
    grid_counts = counted_grid_per_period(
        points, load_grid(tables), "year", month_measures
    )
    return by_contiguity(grid_counts, Measures(list(month_measures), by=["year"]))


def open_file_backed_tables(
    spark: SparkSession, data_dir: Tables, grid: str, addresses: bool = True
) -> TableSource:
    """Export a grid and, optionally, the geocodes to CSV and return a source that reads them.

    A `ServiceSources` that already has an address or grid path is returned unchanged.
    """
    tables = open_tables(spark, data_dir)
    if isinstance(tables, ServiceSources) and (
        tables.address_path or tables.grid_paths
    ):
        return tables
    scratch_dir = create_scratch_dir(spark, "files")
    address_path = f"{scratch_dir}/addresses" if addresses else None
    if address_path:
        write_points_csv(tables["geocodes"], address_path)
    write_cells_csv(tables[grid], f"{scratch_dir}/grid", RAW_BOUNDS)
    grid_paths = {grid: f"{scratch_dir}/grid"}
    return ServiceSources(
        spark, None, address_path, grid_paths, STANDARD_DIALECT, tables
    )


def open_card_database(
    spark: SparkSession, data_dir: Tables, *table_names: str
) -> AbstractContextManager[Database]:
    """Use the caller's database for reads only, or fall back to an embedded copy of the tables."""
    tables = open_tables(spark, data_dir)
    if database := database_of(tables):
        return nullcontext(database)
    return embedded_database(spark, **{name: tables[name] for name in table_names})


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path to `name` under `out_dir`, defaulting to a scratch directory."""
    return f"{out_dir or create_scratch_dir(spark, 'output')}/{name}"


def open_output_table(
    spark: SparkSession, out_dir: str | None, name: str
) -> StoredTable:
    return StoredTable(spark, resolve_output_path(spark, out_dir, name))
