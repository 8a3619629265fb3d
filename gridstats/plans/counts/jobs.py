"""Incident counts per cell. A point in overlapping or duplicate cells is counted in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS, legacy_centre
from gridstats.functions.times import epoch_day
from gridstats.operators import containment, legacy_index
from gridstats.operators.incidents import (
    aggregate_by_location,
    parse_geocodes,
    join_geocodes,
)
from gridstats.operators.joins import lookup_join, repeat_rows
from gridstats.operators.local_statistics import smooth_counts
from gridstats.operators.ordering import preview
from gridstats.operators.relational import summarise, union_all
from gridstats.operators.time_series import HORIZON_DAYS, detect_surges
from gridstats.operators.weights import by_contiguity
from gridstats.plans.common import (
    CARD_DETAIL_COLUMNS,
    join_cards_to_cells,
    load_category_points,
    load_incident_counts,
    load_incident_points,
    load_grid,
    resolve_output_path,
    open_output_table,
)
from gridstats.sources.geojson import read_features, write_features
from gridstats.sources.tables import (
    CATEGORY_TABLES,
    Tables,
    open_tables,
    get_table_schema,
)
from gridstats.workspace import checkpoint

# A HyperLogLog sketch with 2^12 registers has a standard error of 1.6%.
SKETCH_BITS = 12


def cell_point_pairs(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Join each cell to the incidents strictly inside it, including the cell's legacy centre."""
    tables = open_tables(spark, data_dir)
    matches = join_cards_to_cells(
        tables, load_grid(tables), category, legacy_index.BOUNDARY
    )
    centre_exprs = [
        f"{expr} AS centre_{axis}" for axis, expr in legacy_centre()._asdict().items()
    ]
    return repeat_rows(
        matches.selectExpr(
            "cell_id", *centre_exprs, "x", "y", "id", *CARD_DETAIL_COLUMNS, "weight"
        )
    )


def accident_map_export(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    out_dir: str | None = None,
) -> DataFrame:
    """Export cells and the incidents strictly inside them as two new GeoJSON layers.

    Writes to the `cell_layer` and `<category>_layer` directories, then reads the features back and
    returns them with flattened coordinates.
    """
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    boundary = legacy_index.BOUNDARY
    cell_path, point_path = (
        resolve_output_path(spark, out_dir, f"{name}_layer")
        for name in ("cell", category)
    )
    measures = {"point_count": "weight"}
    counts = containment.cell_counts(
        load_incident_points(tables, category), grid, measures, boundary
    )
    write_features(counts, cell_path, "Polygon", ["cell_id", "point_count"])
    matches = repeat_rows(join_cards_to_cells(tables, grid, category, boundary))
    write_features(
        matches, point_path, "Point", ["cell_id", "id", *CARD_DETAIL_COLUMNS]
    )

    cells = read_features(
        spark, cell_path, "Polygon", "cell_id BIGINT, point_count BIGINT"
    )
    cells = cells.withColumn("coordinates", F.flatten(F.flatten("coordinates")))
    card_schema = get_table_schema("cards", ["id", *CARD_DETAIL_COLUMNS])
    points = read_features(spark, point_path, "Point", f"cell_id BIGINT, {card_schema}")
    layers = [
        cells.withColumn("layer", F.lit("cell")),
        points.withColumn("layer", F.lit(category)),
    ]
    return union_all(layers).select(
        "layer",
        "cell_id",
        "point_count",
        "id",
        *CARD_DETAIL_COLUMNS,
        "geometry_type",
        "coordinates",
    )


def cell_category_counts(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Count calls per cell, in total and by category, and write the result to `cell_counts`."""
    tables = open_tables(spark, data_dir)
    points = load_category_points(tables, CATEGORY_TABLES, keep_unlisted=True)
    measures = {
        "location_count": "1",
        **{f"{name}_count": name for name in CATEGORY_TABLES},
    }
    counts = containment.cell_counts(points, load_grid(tables), measures)
    return open_output_table(spark, out_dir, "cell_counts").replace(
        counts.select("cell_id", *measures)
    )


def boundary_rule_counts(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Count incidents per cell under each of the four rules for points on a cell boundary."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    measures = {
        f"{rule}_count": f"IF({containment.contains_point(grid, rule)}, weight, 0)"
        for rule in containment.BOUNDARY_RULES
    }
    locations = aggregate_by_location(load_incident_points(tables, category))
    matches = containment.points_in_cells(locations, grid.outlines(), "closed")
    totals = summarise(
        matches, BOUNDS, *(f"sum({expr}) {name}" for name, expr in measures.items())
    )
    return containment.join_counts_to_cells(grid, totals, list(measures)).select(
        "cell_id", *measures
    )


def accidents_near_cells(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Count the points and distinct cards inside or within `radius` degrees of each cell."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    matches = containment.points_near_cells(
        load_incident_points(tables, category), grid.outlines(), radius
    )
    return containment.point_and_card_counts(matches, grid).selectExpr(
        "cell_id", "point_count AS near_points", "card_count AS near_cards"
    )


def busiest_cells(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    count: int = 25,
) -> DataFrame:
    """Return the top cells by incident count, with distinct card counts and share of the total."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    matches = containment.points_in_cells(
        load_incident_points(tables, category), grid.outlines()
    )
    counts = checkpoint(containment.point_and_card_counts(matches, grid).drop(*BOUNDS))
    total = counts.agg(F.sum("point_count")).scalar()
    top_cells = preview(counts, count, ["-point_count", "cell_id"])
    return top_cells.withColumn("share", F.try_divide("point_count", total))


def smoothed_cell_counts(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Return each cell's raw count and a spatially smoothed estimate that reduces random noise."""
    neighbourhoods = by_contiguity(load_incident_counts(spark, data_dir, category))
    return smooth_counts(neighbourhoods).selectExpr(
        "cell_id", "bigint(value) AS point_count", "smoothed AS smoothed_count"
    )


def cell_daily_surges(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Find days when a cell's count is at least three and over three times its trailing mean.

    The first `days` days of data are excluded because their lookback window is incomplete.
    """
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    day_expr = epoch_day("datetime")
    points = load_incident_points(tables, category, [f"{day_expr} AS day"]).where(
        "day IS NOT NULL"
    )
    daily_counts = containment.aggregate_by_rectangle(
        points, grid, {"point_count": "weight"}, by=["day"]
    )
    first_report_day = tables["cards"].selectExpr(f"min({day_expr}) + {days}").scalar()
    surges = detect_surges(daily_counts, BOUNDS, days).where(
        F.col("day") >= first_report_day
    )
    return surges.join(grid.cells, list(BOUNDS)).selectExpr(
        "cell_id",
        "date_from_unix_date(day) AS incident_day",
        "point_count",
        "prior_count",
    )


def approx_cell_addresses(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate distinct addresses per cell, to distinguish one busy address from a busy area."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    # Hash addresses to reduce shuffle size and because the sketch would skip empty strings.
    cards = tables["cards"].selectExpr(
        "id", "IF(addresstext IS NULL, NULL, xxhash64(addresstext)) AS address"
    )
    points = join_geocodes(parse_geocodes(tables["geocodes"]), cards)
    totals = summarise(
        containment.points_in_cells(points, grid.outlines()),
        BOUNDS,
        "count(*) AS point_count",
        f"hll_sketch_estimate(hll_sketch_agg(address, {SKETCH_BITS})) AS address_estimate",
    )
    return lookup_join(grid.cells, totals, BOUNDS).drop(*BOUNDS)
