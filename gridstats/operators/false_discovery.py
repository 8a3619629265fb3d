"""P-values and false discovery rate (FDR) correction for multiple testing across cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridstats.functions.numbers import erfc
from gridstats.operators.ordering import add_row_numbers, add_running_totals
from gridstats.workspace import checkpoint_with_count


def with_p_values(df: DataFrame) -> DataFrame:
    """Add the two-sided normal `p_value` for the non-null z-score column `z`."""
    scaled_df = df.selectExpr("*", "abs(z) / sqrt(2) AS _scaled")
    return scaled_df.selectExpr("* EXCEPT (_scaled)", f"{erfc('_scaled')} AS p_value")


def with_q_values(df: DataFrame, key: str) -> DataFrame:
    """Add the `q_value` for each `p_value` (Benjamini and Hochberg, 1995). `key` must be unique.

    Selecting rows with a q-value at or below a threshold controls the FDR at that threshold.
    """
    df, test_count = checkpoint_with_count(df)
    ranked_df = add_row_numbers(df, ["-p_value", key], "weaker")
    running_min = {
        "q_value": ("min", f"p_value * {test_count} / ({test_count} - weaker)")
    }
    return add_running_totals(ranked_df, [], ["weaker"], running_min).drop("weaker")
