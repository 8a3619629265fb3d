"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridstats.operators.grid import CELL_SCHEMA, Grid
from gridstats.sources.tables import COLUMN_TYPES

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def _to_arrow_table(rows: Iterable[Sequence], dtypes: Mapping[str, str]) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in dtypes.items()])
    return pa.Table.from_pylist(
        [dict(zip(dtypes, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    dtypes = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(_to_arrow_table(rows, dtypes), schema)


def grid_of(spark: SparkSession, boxes: Sequence[Sequence[float]], values=None) -> Grid:
    """Build a grid of `(min_x, max_x, min_y, max_y)` boxes with IDs from 0 and optional values."""
    rows = [(cell_id, *box) for cell_id, box in enumerate(boxes)]
    if values is None:
        return Grid.measure(make_df(spark, CELL_SCHEMA, rows))
    dtype = "DOUBLE" if any(isinstance(value, float) for value in values) else "BIGINT"
    rows = [(*row, value) for row, value in zip(rows, values, strict=True)]
    return Grid.measure(make_df(spark, f"{CELL_SCHEMA}, value {dtype}", rows))


def make_lattice(
    num_cols: int, num_rows: int, width: float = 1.0, height: float = 1.0
) -> list[tuple]:
    return [
        (ix * width, (ix + 1) * width, iy * height, (iy + 1) * height)
        for ix in range(num_cols)
        for iy in range(num_rows)
    ]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, dtypes in COLUMN_TYPES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), dtypes), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in COLUMN_TYPES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        exact_first = sorted(
            value, key=lambda item: item is None or isinstance(item, float)
        )
        return (2, [_sort_key(item) for item in exact_first])
    if value is None or value != value:
        return (0, value is None)
    return (1, "" if isinstance(value, int | float) else type(value).__name__, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        if math.isnan(actual):
            return math.isnan(expected)
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that results are equal as multisets, comparing doubles with a relative `tolerance`."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
