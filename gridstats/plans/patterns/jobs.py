"""Point pattern analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import RING_LIMITS_KM, SEARCH_RADIUS
from gridstats.operators import density, tiling
from gridstats.operators.centres import fit_kmeans
from gridstats.operators.containment import points_in_cells
from gridstats.operators.grid import Extent
from gridstats.operators.incidents import aggregate_by_location
from gridstats.operators.lattices import estimate_close_pair_counts
from gridstats.operators.point_statistics import kernel_density, nearest_neighbour_test
from gridstats.plans.common import CITY_GRID, load_incident_points, load_grid
from gridstats.sources.tables import Tables, open_tables


def accident_density_clusters(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    radius: float = density.CLUSTER_RADIUS,
    min_points: int = density.MIN_POINTS,
) -> DataFrame:
    """Find density-based clusters of any shape, labelling locations as core, border or noise."""
    locations = aggregate_by_location(
        load_incident_points(open_tables(spark, data_dir), category)
    )
    return density.density_clusters(locations, radius, min_points)


def accident_heat_map(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    bandwidth: float = SEARCH_RADIUS,
    per_degree: int = 512,
    min_density: float = 0.001,
) -> DataFrame:
    """Estimate kernel density, in incidents per square kilometre, at the nodes of a fine raster."""
    locations = aggregate_by_location(
        load_incident_points(open_tables(spark, data_dir), category)
    )
    nodes = kernel_density(locations, bandwidth, per_degree)
    return nodes.where(nodes.density >= min_density)


def accident_nearest_neighbours(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Test nearest-neighbour distances within the grid's extent against spatial randomness."""
    tables = open_tables(spark, data_dir)
    locations = aggregate_by_location(load_incident_points(tables, category))
    if not (extent := load_grid(tables).extent):
        locations = locations.limit(0)
        extent = Extent(0, 0, 0, 0)
    return nearest_neighbour_test(locations, extent).withColumnRenamed(
        "weight", "point_count"
    )


def adaptive_cells(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    capacity: int = 50,
    max_depth: int = 12,
) -> DataFrame:
    """Build a quadtree grid with smaller squares where incidents are dense."""
    points = load_incident_points(open_tables(spark, data_dir), category)
    return tiling.build_quadtree_squares(points, capacity, max_depth)


def balanced_tiles(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident", side: int = 10
) -> DataFrame:
    """Build up to `side` by `side` tiles with roughly equal incident counts."""
    locations = aggregate_by_location(
        load_incident_points(open_tables(spark, data_dir), category)
    )
    return tiling.balanced_tiles(locations, side, side)


def approx_close_pair_counts(
    spark: SparkSession, data_dir: Tables, *, category: str = "accident"
) -> DataFrame:
    """Estimate the number of incident pairs within 5, 10 and 20 km of each other."""
    points = load_incident_points(open_tables(spark, data_dir), category)
    return estimate_close_pair_counts(points, RING_LIMITS_KM)


def city_accident_centres(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    count: int = 12,
) -> DataFrame:
    """Fit k-means centres to the city's incidents, as candidate standby locations."""
    tables = open_tables(spark, data_dir)
    locations = aggregate_by_location(load_incident_points(tables, category))
    city_locations = points_in_cells(locations, load_grid(tables, CITY_GRID).outlines())
    return fit_kmeans(city_locations.select("x", "y", "weight").distinct(), count)
