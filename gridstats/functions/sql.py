"""Geometry constructors for Spark SQL.

A geometry is a struct of its bounding box and its well-known text (WKT). The functions are SQL
UDFs, so Catalyst inlines them and they run entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import BOUNDS, POINT, Box, box_wkt, point_wkt
from gridstats.functions.numbers import coordinate

GEOMETRY_TYPE = (
    "STRUCT<min_x: DOUBLE, min_y: DOUBLE, max_x: DOUBLE, max_y: DOUBLE, wkt: STRING>"
)


def _geometry_struct(box: Box, wkt: str, is_valid: str = "true") -> str:
    is_finite = " AND ".join(
        f"abs({bound}) < double('Infinity')" for bound in dict.fromkeys(box)
    )
    return f"""CASE WHEN {is_finite} AND {is_valid} THEN named_struct(
        'min_x', {box.min_x}, 'min_y', {box.min_y}, 'max_x', {box.max_x}, 'max_y', {box.max_y},
        'wkt', {wkt}) END"""


SQL_FUNCTION_DEFINITIONS = {
    "parse_coordinate(raw STRING) RETURNS DOUBLE": coordinate("raw"),
    f"ST_Point(x DOUBLE, y DOUBLE) RETURNS {GEOMETRY_TYPE}": _geometry_struct(
        Box.at(POINT), point_wkt()
    ),
    "ST_PolygonFromEnvelope(min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE)"
    f" RETURNS {GEOMETRY_TYPE}": _geometry_struct(
        BOUNDS, box_wkt(), "min_x < max_x AND min_y < max_y"
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL functions for this session. Each returns null for invalid input."""
    for signature, body in SQL_FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_temp_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query against the given tables, with the geometry functions registered."""
    register_sql_functions(spark)
    register_temp_views(**tables)
    return spark.sql(query)
