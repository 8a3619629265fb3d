"""Relational DataFrame helpers that accept SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def summarise(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by `keys` and compute `aggregates`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records_expr(records: Iterable[Mapping[str, object]]) -> str:
    """Build a SQL expression that explodes each input row into one row per record.

    Each record maps column names to SQL expressions.
    """
    structs = (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from SQL literals, such as report labels that appear even without data."""
    return spark.range(1, numPartitions=1).selectExpr(explode_records_expr(records))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL `schema`."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Eagerly collect the single-row `summary` and append its values to `df` as literal columns."""
    [summary_row] = summary.collect()
    literals = (
        F.lit(summary_row[f.name]).cast(f.dataType).alias(f.name)
        for f in summary.schema
    )
    return df.select("*", *literals)
