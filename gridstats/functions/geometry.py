"""Distance, centroid and well-known text (WKT) expressions for points and axis-aligned rectangles.

Geometry is stored in plain DOUBLE columns. `Point` and `Box` hold SQL expressions, not values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from gridstats.functions.numbers import double

# The planar length of one degree, the mean radius of the Earth, the default neighbour search
# radius in degrees, and the upper bounds of the default distance bands.
KM_PER_DEGREE = 111.139
EARTH_RADIUS_KM = 6371.0088
SEARCH_RADIUS = 0.01
RING_LIMITS_KM = (5, 10, 20)

# Added to a radius so that floating-point error does not exclude points exactly that far apart.
DISTANCE_TOLERANCE = 1e-12


class Point(NamedTuple):
    x: str = "x"
    y: str = "y"

    @classmethod
    def of(cls, qualifier: str) -> Point:
        """Reference the `x` and `y` columns of a table alias or struct."""
        return cls(*(f"{qualifier}.{name}" for name in cls._fields))


class Box(NamedTuple):
    min_x: str = "min_x"
    max_x: str = "max_x"
    min_y: str = "min_y"
    max_y: str = "max_y"

    @classmethod
    def of(cls, qualifier: str) -> Box:
        """Reference the four bounding box columns of a table alias or struct."""
        return cls(*(f"{qualifier}.{name}" for name in cls._fields))

    @classmethod
    def at(cls, point: Point) -> Box:
        return cls(point.x, point.x, point.y, point.y)

    def grown(self, margin: str) -> Box:
        return Box(*(f"({bound} {sign} {margin})" for bound, sign in zip(self, "-+-+")))

    def as_columns(self) -> list[str]:
        return [f"{bound} AS {name}" for name, bound in self._asdict().items()]


POINT = Point()
BOUNDS = Box()


def _vector_length(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def midpoint(box: Box = BOUNDS) -> Point:
    return Point(
        f"(({box.min_x} + {box.max_x}) / 2)", f"(({box.min_y} + {box.max_y}) / 2)"
    )


def legacy_centre(box: Box = BOUNDS) -> Point:
    """Return the centre as defined by the legacy index: `max - min/2 + min`.

    This point lies outside the cell and inflates every distance by 50% on a regular grid.
    """
    return Point(
        f"({box.max_x} - {box.min_x} / 2 + {box.min_x})",
        f"({box.max_y} - {box.min_y} / 2 + {box.min_y})",
    )


def diagonal(box: Box = BOUNDS) -> str:
    return _vector_length(f"{box.max_x} - {box.min_x}", f"{box.max_y} - {box.min_y}")


def distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance in degrees."""
    return _vector_length(f"{a.x} - {b.x}", f"{a.y} - {b.y}")


def box_distance(a: Box, b: Box) -> str:
    """Return the minimum distance between two rectangles, or 0 if they touch or overlap."""
    return _vector_length(
        f"greatest({a.min_x} - {b.max_x}, {b.min_x} - {a.max_x}, 0D)",
        f"greatest({a.min_y} - {b.max_y}, {b.min_y} - {a.max_y}, 0D)",
    )


def max_distance_to_box(point: Point, box: Box) -> str:
    """Return the distance from a point to the farthest corner of a rectangle."""
    return _vector_length(
        f"greatest({point.x} - {box.min_x}, {box.max_x} - {point.x})",
        f"greatest({point.y} - {box.min_y}, {box.max_y} - {point.y})",
    )


def planar_km(a: Point, b: Point) -> str:
    """Return the planar distance in km, using the same length per degree on both axes."""
    return f"({double(KM_PER_DEGREE)} * {distance(a, b)})"


def great_circle_km(a: Point, b: Point) -> str:
    """Return the haversine distance in km, with longitude in `x` and latitude in `y`."""
    haversine = (
        f"pow(sin(radians({a.y} - {b.y}) / 2), 2)"
        f" + cos(radians({a.y})) * cos(radians({b.y})) * pow(sin(radians({a.x} - {b.x}) / 2), 2)"
    )
    return f"({double(2 * EARTH_RADIUS_KM)} * asin(sqrt(IF({haversine} > 1, 1D, {haversine}))))"


def distance_band(km: str, limits_km: Sequence[float] = RING_LIMITS_KM) -> str:
    """Return the inclusive upper bound of the band containing `km`, or null if out of range."""
    cases = (
        f"WHEN {km} <= {double(limit)} THEN {double(limit)}"
        for limit in sorted(limits_km)
    )
    return f"CASE {' '.join(cases)} END"


def unit_vector(point: Point = POINT) -> tuple[str, str, str]:
    """Convert a point to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    longitude = f"radians({point.x})"
    latitude = f"radians({point.y})"
    return (
        f"cos({latitude}) * cos({longitude})",
        f"cos({latitude}) * sin({longitude})",
        f"sin({latitude})",
    )


def bounding_box_aggs(box: Box = BOUNDS) -> list[str]:
    """Return aggregate expressions for the bounding box of all `box` values."""
    return Box(
        *(f"{name[:3]}({bound})" for name, bound in box._asdict().items())
    ).as_columns()


def _format_vertices(*points: Point) -> str:
    return ", ', ', ".join(
        f"string({point.x}), ' ', string({point.y})" for point in points
    )


def point_wkt(point: Point = POINT) -> str:
    return f"concat('POINT (', {_format_vertices(point)}, ')')"


def exterior_ring(box: Box = BOUNDS) -> list[Point]:
    """Return the closed, counter-clockwise exterior ring, starting at the lower-left corner."""
    xs = (box.min_x, box.max_x, box.max_x, box.min_x, box.min_x)
    ys = (box.min_y, box.min_y, box.max_y, box.max_y, box.min_y)
    return list(map(Point, xs, ys))


def box_wkt(box: Box = BOUNDS) -> str:
    return f"concat('POLYGON ((', {_format_vertices(*exterior_ring(box))}, '))')"
