from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from gridstats.functions import geometry, numbers, times
from gridstats.functions.geometry import Box, Point
from gridstats.functions.sql import run_sql
from gridstats.session import changed_settings
from tests.support import collect_rows, make_df

VALID_NUMBERS = {
    "1": 1.0,
    " -.5 ": -0.5,
    "+7.": 7.0,
    "3.4E+01": 34.0,
    "9999.99": 9999.99,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [
    *(None, "", " ", ".", "-", "e5", "1e", "1 2", "34,5", "NaN", "Infinity", "-inf"),
    *(
        "1d",
        "2f",
        "0x1p3",
        "1\n",
        "\t1",
        " 1",
        "١٢",
        "10000",
        "-1e4",
        "1e999",
        "9" * 5000,
    ),
]


def evaluate(spark, expression, schema, values):
    result_df = make_df(spark, schema, [(value,) for value in values]).selectExpr(
        expression
    )
    return [value for (value,) in collect_rows(result_df)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coordinate_parses_only_plain_decimal_strings(spark, ansi):
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark,
            numbers.coordinate("raw"),
            "raw STRING",
            [*VALID_NUMBERS, *INVALID_NUMBERS],
        )
    assert parsed == [*VALID_NUMBERS.values(), *[None] * len(INVALID_NUMBERS)]


def test_coordinate_normalizes_negative_zero(spark):
    [zero] = evaluate(spark, numbers.coordinate("raw"), "raw STRING", ["-0.0"])
    assert math.copysign(1, zero) == 1


def test_coordinate_accepts_numeric_columns(spark):
    values = [34.123456789012345, 1e-7, math.nan, math.inf]
    parsed = evaluate(spark, numbers.coordinate("raw"), "raw DOUBLE", values)
    assert parsed == [*values[:2], None, None]


def test_parse_integer_accepts_only_int64_values(spark):
    raw = ["+7", str(-(2**63)), str(2**63), "1.0", "1e3", "№5", "", None]
    parsed = evaluate(spark, numbers.parse_integer("raw"), "raw STRING", raw)
    assert parsed == [7, -(2**63), *[None] * 6]


def test_sql_literals_round_trip(spark):
    unescaped_text = "it's a \\ \"test\" \\'"
    row = spark.sql(
        f"SELECT {numbers.text(unescaped_text)}, 0 - {numbers.double(-1e-300)}"
    ).first()
    assert tuple(row) == (unescaped_text, 1e-300)


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago", "Europe/Berlin"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    berlin_dst_gap = (2024, 3, 31, 2, 30)
    santiago_dst_start_day = (2024, 9, 8, 12)
    timestamps = [
        datetime(*berlin_dst_gap),
        datetime(*santiago_dst_start_day),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.min,
        datetime.max,
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = make_df(
            spark, "at TIMESTAMP_NTZ", [(ts,) for ts in timestamps]
        ).selectExpr(
            times.truncate_to_day("at"),
            times.wall_clock_micros("at"),
            times.month_start(times.month_number("at")),
        )
        assert collect_rows(result_df) == [
            (
                datetime(ts.year, ts.month, ts.day),
                (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
                date(ts.year, ts.month, 1),
            )
            for ts in timestamps
        ]


def test_distances(spark):
    unit_box = Box("0D", "1D", "0D", "1D")
    origin = Point("0D", "0D")
    expected = {
        geometry.box_distance(unit_box, Box("4D", "9D", "5D", "6D")): 5,
        geometry.box_distance(unit_box, Box("1D", "2D", "-3D", "3D")): 0,
        geometry.max_distance_to_box(Point("-2D", "4D"), unit_box): 5,
        geometry.planar_km(origin, Point("3D", "4D")): 555.695,
        geometry.great_circle_km(origin, Point("180D", "0D")): math.pi * 6371.0088,
        geometry.legacy_centre(Box("2D", "4D", "0D", "1D")).x: 5,
    }
    row = spark.range(1).selectExpr(*expected).first()
    assert list(row) == pytest.approx(list(expected.values()))


def test_sql_constructors_return_null_for_invalid_input(spark):
    query = """SELECT ST_Point(parse_coordinate(raw), 2).wkt,
                      ST_PolygonFromEnvelope(try_cast(raw AS DOUBLE), 2, 3, 4).wkt
               FROM corners"""
    corners_df = make_df(
        spark, "raw STRING", [("1.5",), ("3",), ("NaN",), ("-Infinity",), (None,)]
    )
    assert collect_rows(run_sql(spark, query, corners=corners_df)) == [
        ("POINT (1.5 2.0)", "POLYGON ((1.5 2.0, 3.0 2.0, 3.0 4.0, 1.5 4.0, 1.5 2.0))"),
        ("POINT (3.0 2.0)", None),
        *[(None, None)] * 3,
    ]
