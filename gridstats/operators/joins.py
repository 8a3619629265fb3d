"""Equi-joins with broadcast size checks and skew handling."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from gridstats.workspace import checkpoint_with_count, checkpoint_with_metrics

BYTES_PER_FIELD = 8
BYTES_PER_LABEL = 128
BYTES_PER_ROW_HEADER = 16

# A skewed key is divided into splits, each a quarter of the average partition size.
SPLITS_PER_PARTITION = 4
# The maximum and default capacity, respectively, of Spark's `approx_top_k` sketch.
MAX_SKETCH_KEYS = 1_000_000
MIN_SKETCH_KEYS = 10_000
REPEATS_PER_CHUNK = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _estimate_type_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return BYTES_PER_ROW_HEADER + sum(
            _estimate_type_bytes(field.dataType) for field in data_type
        )
    return BYTES_PER_LABEL if isinstance(data_type, StringType) else BYTES_PER_FIELD


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether `max_rows` rows of `df` fit within the session's broadcast threshold.

    Columns must be fixed-width types, short library-generated labels, or structs of these.
    """
    return max_rows * _estimate_type_bytes(df.schema) <= get_broadcast_threshold(
        df.sparkSession
    )


def apply_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if `max_rows` rows of `df` fit, or a sort-merge join otherwise.

    Spark's own size estimate would ignore the rows that `explode` adds.
    """
    return df.hint("broadcast" if fits_broadcast(df, max_rows) else "merge")


def _frequent_keys_expr(spark: SparkSession, key: str) -> str:
    """Return a SQL aggregate listing all keys larger than one split, and possibly smaller ones."""
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    sketch_size = min(max(8 * num_splits, MIN_SKETCH_KEYS), MAX_SKETCH_KEYS)
    return f"approx_top_k({key}, {min(num_splits, sketch_size)}, {sketch_size})"


def _compute_salt_factors(
    spark: SparkSession, key_counts: Sequence[tuple], row_count: int
) -> dict[int, int]:
    split_size = max(
        row_count / get_shuffle_partitions(spark) / SPLITS_PER_PARTITION, 1
    )
    skewed_counts = (
        (key, count)
        for key, count in key_counts
        if key is not None and count > split_size
    )
    return {key: math.ceil(count / split_size) for key, count in skewed_counts}


def find_skewed_keys(df: DataFrame, key: str) -> list[int]:
    """Return the values of a BIGINT `key` that are frequent enough to cause straggler tasks."""
    spark = df.sparkSession
    return sorted(
        _compute_salt_factors(
            spark, *df.selectExpr(_frequent_keys_expr(spark, key), "count(*)").first()
        )
    )


def prepare_salting(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Checkpoint `df` and compute a salt factor for each skewed value of the BIGINT `keys`.

    Adds a `_lot` column that keeps each row's salt stable across task retries.
    """
    spark = df.sparkSession
    df, metrics = checkpoint_with_metrics(
        df.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS _lot"),
        "count(*) AS row_count",
        *(
            f"{_frequent_keys_expr(spark, key)} AS busiest_{index}"
            for index, key in enumerate(keys)
        ),
    )
    key_counts = [
        entry for index in range(len(keys)) for entry in metrics[f"busiest_{index}"]
    ]
    return df, _compute_salt_factors(spark, key_counts, metrics["row_count"])


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, salt_factors: Mapping[int, int]
) -> DataFrame:
    """Sort-merge join the output of `prepare_salting`, replicating `other_df` on skewed keys only."""
    num_salts = "1"
    if salt_factors:
        map_entries = ", ".join(
            f"{value}L, {factor}" for value, factor in salt_factors.items()
        )
        skewed_keys = ", ".join(f"{value}L" for value in salt_factors)
        num_salts = f"IF({key} IN ({skewed_keys}), map({map_entries})[{key}], 1)"
    skewed_df = skewed_df.selectExpr(
        "* EXCEPT (_lot)", f"int(pmod(_lot, {num_salts})) AS _salt"
    )
    other_df = other_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return skewed_df.join(other_df.hint("merge"), [key, "_salt"]).drop("_salt")


def repeat_rows(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Replicate each row `weight_col` (> 0) times, spread over all tasks, and drop that column."""
    offsets_expr = (
        f"explode(sequence(0L, {weight_col} - 1, {REPEATS_PER_CHUNK})) AS _first"
    )
    chunks = df.selectExpr("*", offsets_expr).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    chunk_size = f"int(least({weight_col} - _first, {REPEATS_PER_CHUNK}))"
    replicated_df = chunks.selectExpr(
        "*", f"explode(array_repeat(0, {chunk_size})) AS _copy"
    )
    return replicated_df.drop(weight_col, "_first", "_copy")


def force_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, hiding any existing partitioning by `key` from the query planner.

    Adaptive execution splits a skewed join key only if both inputs come directly from a shuffle and
    the downstream operator does not rely on the join's partitioning.
    """
    return df.withColumn(key, F.expr(f"greatest({key}, {key})"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join in which adaptive execution can split skewed keys of `df`."""
    return force_shuffle(df, join_keys[0]).join(
        force_shuffle(lookup_df, join_keys[0]), list(join_keys), how
    )


def join_group_totals(
    df: DataFrame, totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's `totals`, where the join keys may have low cardinality.

    The groups are counted first, since a shuffle on so few keys would leave most tasks idle.
    """
    return lookup_join(df, apply_join_hint(*checkpoint_with_count(totals)), join_keys)
