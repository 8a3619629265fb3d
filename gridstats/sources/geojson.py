"""Read and write map layers as directories of newline-delimited GeoJSON Features (RFC 7946)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import BOUNDS, POINT, exterior_ring

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
_CORNERS = ", ".join(
    f"array({corner.x}, {corner.y})" for corner in exterior_ring(BOUNDS)
)
# Geometry type -> (SQL type of its coordinates, SQL expression that builds them).
_COORDINATES = {
    "Point": ("ARRAY<DOUBLE>", f"array({POINT.x}, {POINT.y})"),
    "Polygon": ("ARRAY<ARRAY<ARRAY<DOUBLE>>>", f"array(array({_CORNERS}))"),
}


def write_features(
    df: DataFrame, path: str, geometry_type: str, properties: Sequence[str]
) -> None:
    """Write a new layer of Points built from `x, y`, or Polygons built from the bounds columns."""
    _, coordinates_expr = _COORDINATES[geometry_type]
    features = df.selectExpr(
        "'Feature' AS type",
        f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates_expr}) AS geometry",
        f"struct({', '.join(properties)}) AS properties",
    )
    features.write.options(**_JSON_OPTIONS).json(path)


def read_features(
    spark: SparkSession, path: str, geometry_type: str, properties: str
) -> DataFrame:
    """Read the columns in the `properties` DDL, plus `geometry_type` and nested `coordinates`."""
    coordinates_type, _ = _COORDINATES[geometry_type]
    geometry_schema = f"STRUCT<type: STRING, coordinates: {coordinates_type}>"
    reader = spark.read.schema(
        f"geometry {geometry_schema}, properties STRUCT<{properties}>"
    )
    features = reader.options(**_JSON_OPTIONS).json(path, mode="FAILFAST")
    return features.selectExpr(
        "properties.*", "geometry.type geometry_type", "geometry.coordinates"
    )
