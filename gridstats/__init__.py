"""Spatial autocorrelation of geolocated incidents on Apache Spark."""

from gridstats.operators.containment import cell_counts, counted_grid, points_in_cells
from gridstats.operators.global_statistics import cross_moran, geary, general_g, moran
from gridstats.operators.grid import Extent, Grid, make_rectangles
from gridstats.operators.hops import by_hops
from gridstats.operators.incidents import make_points
from gridstats.operators.local_statistics import (
    local_g,
    local_g_star,
    local_geary,
    local_moran,
)
from gridstats.operators.neighbourhoods import Measures
from gridstats.operators.neighbours import cell_neighbours
from gridstats.operators.tiling import make_grid
from gridstats.operators.weights import (
    along_edges,
    by_contiguity,
    by_distance,
    by_rings,
)
from gridstats.session import build_session

__version__ = "0.2.0"

__all__ = [
    "Extent",
    "Grid",
    "Measures",
    "along_edges",
    "build_session",
    "by_contiguity",
    "by_distance",
    "by_hops",
    "by_rings",
    "cell_counts",
    "cell_neighbours",
    "counted_grid",
    "cross_moran",
    "geary",
    "general_g",
    "local_g",
    "local_g_star",
    "local_geary",
    "local_moran",
    "make_grid",
    "make_points",
    "make_rectangles",
    "moran",
    "points_in_cells",
]
