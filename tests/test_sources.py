"""Tests for file and database sources. All addresses, malformed lines and passwords are fake."""

from __future__ import annotations

import math
import random
import struct
from dataclasses import replace

import pytest
from gridstats.sources.matrix_files import read_matrix_rows, write_matrix_rows
from gridstats.sources.tables import get_table_schema
from tests.support import collect_rows, make_df


def test_matrix_values_round_trip_exactly(spark, tmp_path):
    random_doubles = list(struct.unpack("5000d", random.Random(8).randbytes(40_000)))
    special_values = [0.0, -0.0, 5e-324, math.inf, -math.inf, math.nan, None]
    rows = [
        (-1, *row)
        for row in enumerate([random_doubles, special_values, [], [None], [None] * 2])
    ]
    schema = get_table_schema("adjacency_rows", ["matrix_id", "row_no", "entries"])
    write_matrix_rows(make_df(spark, schema, rows), str(tmp_path / "rows"))
    assert repr(
        sorted(collect_rows(read_matrix_rows(spark, str(tmp_path / "rows"))))
    ) == repr(rows)
