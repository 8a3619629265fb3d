"""Time series of counts: surge detection, consecutive runs and holdout forecasts.

Days and months are represented as integers. Window functions run on daily or monthly aggregates,
so window size is bounded by the date range rather than the number of incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.operators.relational import (
    create_empty_df,
    explode_records_expr,
    summarise,
    union_all,
)
from gridstats.workspace import checkpoint, checkpoint_with_metrics

HORIZON_DAYS = 28
MAX_PERSISTENCE = 0.95


def detect_surges(
    daily_counts: DataFrame,
    keys: Sequence[str],
    lookback_days: int = HORIZON_DAYS,
    factor: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Return rows whose `point_count` is at least `min_count` and over `factor` times its trailing mean.

    Adds `prior_count`, the total over the `lookback_days` before `day`. Missing days count as 0.
    """
    trailing_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY day"
        f" RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    )
    return daily_counts.selectExpr(
        "*", f"coalesce(sum(point_count) OVER ({trailing_window}), 0) AS prior_count"
    ).where(
        f"point_count >= {min_count} AND {lookback_days} * point_count > {factor} * prior_count"
    )


def summarise_runs(df: DataFrame, key: str, period: str) -> DataFrame:
    """Return each key's number of `periods`, its `first` and `last` period, and its `longest_run`."""
    run_id_expr = (
        f"{period} - row_number() OVER (PARTITION BY {key} ORDER BY {period}) AS run"
    )
    runs = summarise(
        df.selectExpr(key, period, run_id_expr),
        [key, "run"],
        "count(*) AS length",
        f"min({period}) AS first",
        f"max({period}) AS last",
    )
    return summarise(
        runs,
        [key],
        "int(sum(length)) AS periods",
        "min(first) AS first",
        "max(last) AS last",
        "int(max(length)) AS longest_run",
    )


def mann_kendall(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Test the non-null `value` for a monotonic trend over `period`, per `key` (Mann, 1945).

    `trend_score` is the number of increasing pairs minus the number of decreasing pairs. `trend_z`
    is corrected for ties and is null if all values are equal.
    """
    ordered_values = f"sort_array(collect_list(struct({period}, {value}))).{value} AS v"
    sign_sum = "aggregate(slice(v, 1, i), 0L, (net, earlier) -> net + int(signum(now - earlier)))"
    # Each of t tied values contributes 1/t of the standard tie correction t(t - 1)(2t + 5).
    tie_count = "(size(v) - size(array_remove(v, now)))"
    scores = summarise(df, [key], ordered_values).selectExpr(
        key,
        "size(v) AS periods",
        f"aggregate(transform(v, (now, i) -> {sign_sum}), 0L, (a, b) -> a + b) AS trend_score",
        f"aggregate(v, 0D, (tied, now) -> tied + ({tie_count} - 1D) * (2 * {tie_count} + 5)) AS tied",
    )
    stddev = "sqrt((periods * (periods - 1D) * (2 * periods + 5) - tied) / 18)"
    z_score = f"try_divide(trend_score - signum(trend_score), {stddev})"
    return scores.selectExpr("* EXCEPT (tied)", f"{z_score} AS trend_z")


def poisson_median(rate: str) -> str:
    """Build a SQL expression for the approximate median of a Poisson distribution (Choi, 1994).

    The median is the prediction that minimises mean absolute error.
    """
    return f"IF({rate} > ln(2), double(floor({rate} + 1D / 3 + 0.02D / ({rate}))), 0D)"


def forecast_weekly_pattern(
    series: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the last `horizon` days of a `day, actual` series from the preceding days.

    The model is a mean per weekday plus a weekly level that follows an AR(1) process. Missing days
    count as 0. The result is empty if the series is shorter than two horizons.
    """
    spark = series.sparkSession
    series, day_range = checkpoint_with_metrics(
        series, "min(day) AS first", "max(day) AS last"
    )
    if (
        day_range["first"] is None
        or day_range["last"] - day_range["first"] + 1 < 2 * horizon
    ):
        return create_empty_df(spark, "day INT, actual BIGINT, forecast DOUBLE")
    train_end = day_range["last"] - horizon
    calendar = spark.range(day_range["first"], day_range["last"] + 1, numPartitions=1)
    daily_counts = summarise(
        union_all([series, calendar.selectExpr("int(id) AS day", "0L AS actual")]),
        ["day"],
        "sum(actual) AS actual",
    )
    weekday_mean = (
        f"avg(IF(day <= {train_end}, actual, NULL)) OVER (PARTITION BY pmod(day, 7))"
    )
    # Week 0 is the last training week; holdout weeks are numbered from 1.
    daily_counts = checkpoint(
        daily_counts.selectExpr(
            "*", f"{weekday_mean} AS usual", f"ceil((day - {train_end}) / 7) AS week"
        )
    )
    lag_records = [
        {"week": "week", "current": "actual - usual", "previous": "double(NULL)"},
        {"week": "week + 1", "current": "double(NULL)", "previous": "actual - usual"},
    ]
    weekly_residuals = summarise(
        daily_counts.where("week <= 0").selectExpr(explode_records_expr(lag_records)),
        ["week"],
        "avg(current) AS current",
        "avg(previous) AS previous",
    )
    slope = (
        "coalesce(try_divide(sum(current * previous), sum(previous * previous)), 0D)"
    )
    levels = summarise(
        weekly_residuals,
        [],
        f"least(greatest({slope}, 0D), {MAX_PERSISTENCE}D) AS persistence",
        "max(IF(week = 0, current, NULL)) AS level",
    ).selectExpr(
        f"transform(sequence(0, {horizon}), ahead -> level * pow(persistence, ahead))"
    )
    return (
        daily_counts.where("week > 0")
        .withColumn("levels", levels.scalar())
        .selectExpr(
            "day", "actual", "greatest(usual + levels[int(week)], 0D) AS forecast"
        )
    )
