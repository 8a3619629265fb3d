"""The call service's tables and their schemas."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

_MEMBER_COLUMN_TYPES = {"cardid": "BIGINT"}
_CELL_COLUMN_TYPES = {
    "cell_id": "BIGINT",
    **dict.fromkeys(("minx", "maxx", "miny", "maxy"), "STRING"),
}

COLUMN_TYPES = {
    "cards": {
        "id": "BIGINT",
        "addresstext": "STRING",
        "createddatetime": "TIMESTAMP_NTZ",
        "applicantlocation": "STRING",
        "datetime": "TIMESTAMP_NTZ",
        "addresscode": "STRING",
    },
    "card_accidents": _MEMBER_COLUMN_TYPES,
    "card_criminals": _MEMBER_COLUMN_TYPES,
    "card_sufferers": _MEMBER_COLUMN_TYPES,
    "geocodes": {
        "id": "BIGINT",
        "address": "STRING",
        "translated_address": "STRING",
        "longitude": "STRING",
        "latitude": "STRING",
    },
    "geocode_lines": {"file_id": "BIGINT", "line_no": "BIGINT", "line_text": "STRING"},
    "grid_cells": _CELL_COLUMN_TYPES,
    "city_cells": _CELL_COLUMN_TYPES,
    "adjacency_rows": {
        "matrix_id": "BIGINT",
        "row_no": "BIGINT",
        "cell_id": "BIGINT",
        "entries": "ARRAY<DOUBLE>",
    },
    "matrix_columns": {
        "matrix_id": "BIGINT",
        "col_no": "BIGINT",
        "entries": "ARRAY<DOUBLE>",
    },
}

# Maps each incident category to the table that lists its card ids.
CATEGORY_TABLES = {
    "accident": "card_accidents",
    "crime": "card_criminals",
    "sufferer": "card_sufferers",
}


def get_table_schema(table: str, columns: Sequence[str] | None = None) -> str:
    """Return a table's DDL schema, optionally restricted to `columns` in the given order."""
    column_types = (
        _CELL_COLUMN_TYPES if table.endswith("_cells") else COLUMN_TYPES.get(table)
    )
    if column_types is None:
        raise ValueError(f"unknown table {table!r}; a grid's name must end in '_cells'")
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)


class TableSource(Protocol):
    """Interface for looking up the source tables by name."""

    def __getitem__(self, name: str) -> DataFrame: ...


Tables = str | TableSource


def open_tables(spark: SparkSession, source: Tables) -> TableSource:
    """Wrap a directory path in `ParquetTables`, or return an existing `TableSource` unchanged."""
    return (
        ParquetTables(spark, str(source))
        if isinstance(source, str | PathLike)
        else source
    )


class ParquetTables:
    """Table source backed by a directory with one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_table_schema(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )
