"""Validation, size statistics and ID assignment for tables of rectangular cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridstats.functions.geometry import (
    BOUNDS,
    Box,
    bounding_box_aggs,
    legacy_centre,
    midpoint,
)
from gridstats.functions.numbers import as_double, coordinate, double, is_coordinate
from gridstats.operators.ordering import add_row_numbers
from gridstats.operators.relational import summarise
from gridstats.workspace import checkpoint_with_metrics

CELL_SCHEMA = "cell_id BIGINT, min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, max_y DOUBLE"
RAW_BOUNDS = Box("minx", "maxx", "miny", "maxy")
HAS_AREA = "min_x < max_x AND min_y < max_y"

# A cell's size class is its width and height, each rounded up to a power of two. The two exponents
# are encoded as a single integer.
POWERS = range(-30, 30)


def _power_index(length_expr: str) -> str:
    return f"greatest(int(ceil(log2({length_expr}))) + {-POWERS[0]}, 0)"


SIZE_CODE = f"({_power_index('max_x - min_x')} * {len(POWERS)} + {_power_index('max_y - min_y')})"


class Extent(NamedTuple):
    min_x: float
    max_x: float
    min_y: float
    max_y: float

    @property
    def diagonal(self) -> float:
        return math.hypot(self.max_x - self.min_x, self.max_y - self.min_y)


class SizeClass(NamedTuple):
    x_power: int
    y_power: int
    cells: int

    @classmethod
    def decode(cls, code: int, cell_count: int) -> SizeClass:
        return cls(*(POWERS[index] for index in divmod(code, len(POWERS))), cell_count)

    @property
    def code(self) -> int:
        return POWERS.index(self.x_power) * len(POWERS) + POWERS.index(self.y_power)

    @property
    def width(self) -> float:
        return 2.0**self.x_power

    @property
    def height(self) -> float:
        return 2.0**self.y_power


@dataclass(frozen=True)
class Grid:
    """Cells (`cell_id` and four bounds) with the statistics used to plan spatial joins.

    Cells may differ in size, overlap, be duplicated or leave gaps.
    """

    cells: DataFrame
    size_classes: tuple[SizeClass, ...]
    extent: Extent | None

    @classmethod
    def measure(cls, cells: DataFrame) -> Grid:
        """Checkpoint valid rectangles, computing their extent and size classes in the same pass."""
        # The sketch can track every size class, so its counts are exact.
        cells, metrics = checkpoint_with_metrics(
            cells,
            f"approx_top_k({SIZE_CODE}, {len(POWERS) ** 2}) AS classes",
            *bounding_box_aggs(),
        )
        if not metrics["classes"]:
            return cls(cells, (), None)
        extent = Extent(*(metrics[bound] for bound in BOUNDS))
        if not all(abs(bound) <= 2 ** POWERS[-2] for bound in extent):
            raise ValueError(f"the cells span an impossible extent, {extent}")
        by_frequency = sorted(
            metrics["classes"], key=lambda entry: (-entry[1], entry[0])
        )
        return cls(
            cells, tuple(SizeClass.decode(*entry) for entry in by_frequency), extent
        )

    @property
    def max_cells(self) -> int:
        """The cell count at the time the grid statistics were computed."""
        return sum(size_class.cells for size_class in self.size_classes)

    @property
    def usual_size(self) -> SizeClass:
        return self.size_classes[0] if self.size_classes else SizeClass(0, 0, 0)

    def with_cells(self, cells: DataFrame) -> Grid:
        """Return a grid of the same cells or a subset, with new columns, reusing the statistics.

        Spatial joins read `cells` more than once, so checkpoint costly or non-deterministic input.
        """
        return replace(self, cells=cells)

    def repeated(self, column: str, values: Sequence[int]) -> Grid:
        """Replicate every cell once per item in `values`, storing the item in a new `column`."""
        explode_expr = f"explode(CAST(array({', '.join(map(str, values))}) AS ARRAY<INT>)) AS {column}"
        sizes = tuple(
            size._replace(cells=size.cells * len(values)) for size in self.size_classes
        )
        return Grid(self.cells.selectExpr("*", explode_expr), sizes, self.extent)

    def outlines(self) -> Grid:
        """Return the distinct rectangles, so that duplicate cells do not cause join fan-out."""
        return self.with_cells(self.cells.select(*BOUNDS).distinct())


def make_rectangles(df: DataFrame, raw_bounds: Box = RAW_BOUNDS) -> DataFrame:
    """Replace the four raw bound columns with numeric ones, dropping invalid rectangles."""
    return (
        df.where(" AND ".join(map(is_coordinate, raw_bounds)))
        .selectExpr(
            f"* EXCEPT ({', '.join(raw_bounds)})",
            *Box(*map(as_double, raw_bounds)).as_columns(),
        )
        .where(HAS_AREA)
    )


def validate_rectangles(df: DataFrame, raw_bounds: Box = RAW_BOUNDS) -> DataFrame:
    """Add numeric bounds and a `status` of 'ok', 'unreadable' or 'bad_shape' to every row."""
    return df.selectExpr(
        "*", *Box(*map(coordinate, raw_bounds)).as_columns()
    ).selectExpr(
        "*",
        f"""CASE WHEN {" + ".join(BOUNDS)} IS NULL THEN 'unreadable'
                 WHEN {HAS_AREA} THEN 'ok' ELSE 'bad_shape' END AS status""",
    )


def with_cell_centres(cells: DataFrame) -> DataFrame:
    """Add the midpoint `centre_x, centre_y` and the legacy centre `written_x, written_y`."""
    centre, legacy = midpoint(), legacy_centre()
    return cells.selectExpr(
        "*",
        *(f"{centre.x} AS centre_x", f"{centre.y} AS centre_y"),
        *(f"{legacy.x} AS written_x", f"{legacy.y} AS written_y"),
    )


def assign_cell_ids(
    cells: DataFrame, id_col: str = "cell_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Assign zero-based IDs ordered by bounds, regardless of input partitioning or row order."""
    return add_row_numbers(
        cells, ["min_x", "min_y", "max_x", "max_y", *tie_break], id_col
    )


def assign_spatial_order(grid: Grid, rows_per_strip: int) -> Grid:
    """Add `cell_no`, numbering cells along horizontal strips to preserve spatial locality.

    Duplicate rectangles get consecutive numbers.
    """
    strip_expr = f"floor(min_y / {double(rows_per_strip * grid.usual_size.height)})"
    return grid.with_cells(
        add_row_numbers(grid.cells, [strip_expr, *BOUNDS, "cell_id"], "cell_no")
    )


def spatial_extent(
    df: DataFrame, box: Box = BOUNDS, weight_expr: str = "1"
) -> DataFrame:
    """Return one row with `row_count` and the bounding box. Bounds are null for empty input."""
    return summarise(
        df, [], f"coalesce(sum({weight_expr}), 0) AS row_count", *bounding_box_aggs(box)
    )
