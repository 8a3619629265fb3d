"""Data quality checks on cards, coordinates and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import POINT, SEARCH_RADIUS, Box
from gridstats.functions.numbers import text
from gridstats.operators import incidents, legacy_index
from gridstats.operators.components import with_component_totals
from gridstats.operators.containment import covering_cells
from gridstats.operators.grid import make_rectangles, spatial_extent
from gridstats.operators.joins import lookup_join
from gridstats.operators.neighbours import (
    build_connectivity_edges,
    find_overlapping_cells,
)
from gridstats.operators.relational import explode_records_expr, summarise, union_all
from gridstats.plans.common import (
    AREA_GRID,
    CITY_GRID,
    load_all_categories,
    load_incident_points,
    load_grid,
)
from gridstats.sources.tables import CATEGORY_TABLES, Tables, open_tables
from gridstats.workspace import checkpoint


def spatial_extents(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the size and bounding box of the accident points and both grids, to check coverage."""
    tables = open_tables(spark, data_dir)
    extents = {
        "accident_points": spatial_extent(
            load_incident_points(tables), Box.at(POINT), "weight"
        ),
        **{
            grid: spatial_extent(make_rectangles(tables[grid]))
            for grid in (AREA_GRID, CITY_GRID)
        },
    }
    return union_all(
        extent.selectExpr(f"{text(name)} AS dataset", "*")
        for name, extent in extents.items()
    )


def stage_row_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count rows per category at each stage from listing to cell, to show row loss and join fan-out.

    Counts are derived from weights, so the duplicated rows are never materialised.
    """
    tables = open_tables(spark, data_dir)
    categories = load_all_categories(tables)
    listings = incidents.count_listings(categories)
    listed_cards = checkpoint(tables["cards"].select("id").join(listings, "id"))
    geocoded_cards = incidents.join_geocodes(
        incidents.with_coordinates(tables["geocodes"]), listed_cards
    )
    locations = checkpoint(
        incidents.aggregate_by_location(geocoded_cards, list(categories))
    )
    points = locations.where("x IS NOT NULL AND y IS NOT NULL")
    matched_points = summarise(
        covering_cells(points, load_grid(tables), legacy_index.BOUNDARY),
        [*POINT, *categories],
        "sum(copies) AS cells",
    )

    def unpivot_categories(df: DataFrame, *count_exprs: str) -> DataFrame:
        unpivot_expr = explode_records_expr(
            {"category": text(name), "weight": name} for name in CATEGORY_TABLES
        )
        return df.selectExpr("*", unpivot_expr).selectExpr("category", *count_exprs)

    stage_counts = union_all(
        [
            *(
                category_df.selectExpr(
                    f"{text(name)} AS category", "count(*) AS listed_rows"
                )
                for name, category_df in categories.items()
            ),
            unpivot_categories(listed_cards, "weight AS card_rows"),
            unpivot_categories(locations, "weight AS geocoded_rows"),
            unpivot_categories(points, "weight AS point_rows"),
            unpivot_categories(
                matched_points,
                "weight * cells AS cell_matches",
                "weight AS matched_points",
            ),
        ]
    )
    total_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in stage_counts.columns[1:]
    )
    return summarise(stage_counts, ["category"], *total_exprs).selectExpr(
        "* EXCEPT (matched_points)", "point_rows - matched_points AS unmatched_points"
    )


def card_location_audit(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID
) -> DataFrame:
    """Report whether each card can be matched to a grid cell and, if not, why.

    `status` is 'no_geocode', 'unreadable', 'conflicting', 'in_grid', 'swapped' or 'outside'.
    """
    tables = open_tables(spark, data_dir)
    geocodes = incidents.with_coordinates(tables["geocodes"].where("id IS NOT NULL"))
    locations = checkpoint(
        summarise(geocodes, ["id", *POINT], "count(*) AS geocode_rows")
    )
    axis_orders = [
        {"x": "x", "y": "y", "swapped": False},
        {"x": "y", "y": "x", "swapped": True},
    ]
    candidates = locations.where("x + y IS NOT NULL").selectExpr(
        "id", explode_records_expr(axis_orders)
    )
    audit_records = union_all(
        [
            tables["cards"].selectExpr("id", "true AS is_card"),
            locations.selectExpr(
                "id", "geocode_rows", "x + y IS NOT NULL AS is_location"
            ),
            covering_cells(candidates, load_grid(tables, grid)).select("id", "swapped"),
        ]
    )
    summary_by_id = summarise(
        audit_records,
        ["id"],
        "bool_or(is_card) AS is_card",
        "coalesce(sum(geocode_rows), 0) AS geocode_rows",
        "count_if(is_location) AS location_count",
        "bool_and(swapped) AS only_swapped",
    )
    return summary_by_id.where("is_card").selectExpr(
        "id",
        "geocode_rows",
        "location_count",
        """CASE WHEN geocode_rows = 0 THEN 'no_geocode'
                WHEN location_count = 0 THEN 'unreadable'
                WHEN location_count > 1 THEN 'conflicting'
                WHEN NOT only_swapped THEN 'in_grid'
                WHEN only_swapped THEN 'swapped'
                ELSE 'outside' END AS status""",
    )


def stacked_locations(
    spark: SparkSession, data_dir: Tables, *, min_cards: int = 5
) -> DataFrame:
    """Find locations shared by at least `min_cards` cards.

    These may be artefacts, such as a geocoder's fallback coordinates, that appear as false hot spots.
    """
    tables = open_tables(spark, data_dir)
    locations = incidents.parse_geocodes(tables["geocodes"]).distinct()
    counts_by_address = summarise(
        lookup_join(locations, tables["cards"], ["id"]),
        [*POINT, "addresstext"],
        "count(*) AS card_count",
        "min(id) AS first_id",
    )
    return summarise(
        counts_by_address,
        POINT,
        "sum(card_count) AS card_count",
        "count(addresstext) AS address_count",
        "min(first_id) AS first_id",
    ).where(f"card_count >= {min_cards}")


def grid_overlap_audit(
    spark: SparkSession, data_dir: Tables, *, grid: str = AREA_GRID
) -> DataFrame:
    """Find pairs of overlapping cells, which cause incidents to be counted more than once."""
    return find_overlapping_cells(load_grid(open_tables(spark, data_dir), grid))


def grid_components(
    spark: SparkSession,
    data_dir: Tables,
    *,
    grid: str = AREA_GRID,
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Find connected components of the neighbour graph to identify islands and isolated cells."""
    edges = checkpoint(
        build_connectivity_edges(load_grid(open_tables(spark, data_dir), grid), radius)
    )
    cells = summarise(edges, ["src AS cell_id"], "sum(neighbours) AS neighbour_count")
    return with_component_totals(
        cells,
        "cell_id",
        edges,
        "min(cell_id) AS component_id",
        "count(*) AS component_cells",
    ).select("cell_id", "component_id", "component_cells", "neighbour_count")
