"""Row numbers and running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.operators.relational import summarise
from gridstats.workspace import checkpoint

# SQL templates that combine a partition's running aggregate with that of all preceding partitions.
COMBINE_TEMPLATES = {
    "sum": "{0} + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number in ascending order of the SQL expressions in `order`.

    Rows are range-partitioned and numbered in parallel. Only each partition's size and first row
    id are collected to the driver.
    """
    sort_keys = [F.expr(key) for key in order]
    partitioned = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = summarise(
        partitioned, ["_slice"], "min(_row) AS first", "count(*) AS size"
    ).collect()
    partition_stats.sort()
    starts = accumulate((row["size"] for row in partition_stats), initial=0)
    offsets = {
        row["_slice"]: start - row["first"]
        for row, start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        "* EXCEPT (_slice, _row)",
        f"_row + array({offsets_sql})[_slice] AS {output_column}",
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates per group of non-null `keys`, scaling to groups of any size.

    `totals` maps each new column to a function ("sum", "min" or "max") and its argument. Large
    groups are range-partitioned by `order`, and each partition starts from the totals of the
    preceding ones.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    partition_aggs = []
    preceding_aggs = []
    running_aggs = []
    for name, (function, argument) in totals.items():
        partition_aggs.append(f"{function}({argument}) AS _{name}")
        preceding_aggs.append(
            f"{function}(_{name}) OVER ({preceding_window}) AS _{name}"
        )
        local_agg = f"{function}({argument}) OVER ({local_window})"
        running_aggs.append(
            f"{COMBINE_TEMPLATES[function].format(local_agg, f'_{name}')} AS {name}"
        )
    preceding_totals = summarise(
        partitioned, partition_keys, *partition_aggs
    ).selectExpr(*partition_keys, *preceding_aggs)
    return partitioned.join(preceding_totals, partition_keys).selectExpr(
        *df.columns, *running_aggs
    )


def preview(df: DataFrame, limit: int, order: Sequence[str]) -> DataFrame:
    """Return the first `limit` rows in ascending order of the SQL expressions in `order`.

    `place` holds the one-based row number.
    """
    top_rows = df.orderBy(*map(F.expr, order)).limit(limit)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order)}) AS place", "*"
    )
