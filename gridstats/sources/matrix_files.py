"""Read and write dense matrices as text, one `matrix_id,row_no,value,value,...` line per row.

Values round-trip exactly, including NaN and infinities. Nulls are written as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_matrix_rows(df: DataFrame, path: str) -> None:
    """Write `matrix_id, row_no, entries` to a new directory of text files."""
    fields = "concat(array(string(matrix_id), string(row_no)), CAST(entries AS ARRAY<STRING>))"
    df.selectExpr(f"array_join({fields}, ',', '')").write.text(path)


def read_matrix_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read `matrix_id, row_no, entries` from text files."""
    lines = spark.read.text(path).selectExpr("split(value, ',') AS fields")
    return lines.selectExpr(
        "bigint(fields[0]) AS matrix_id",
        "bigint(fields[1]) AS row_no",
        "try_cast(slice(fields, 3, size(fields)) AS ARRAY<DOUBLE>) AS entries",
    )
