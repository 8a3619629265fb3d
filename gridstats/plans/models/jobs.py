"""Forecasting and regression jobs. Forecasts include the holdout actuals for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import BOUNDS
from gridstats.functions.times import epoch_day
from gridstats.operators import incidents
from gridstats.operators.containment import counted_grid
from gridstats.operators.local_statistics import smooth_counts
from gridstats.operators.neighbourhoods import Measures
from gridstats.operators.regression import predict_holdout_risks, spatial_lag_regression
from gridstats.operators.relational import create_empty_df
from gridstats.operators.time_series import (
    HORIZON_DAYS,
    poisson_median,
    forecast_weekly_pattern,
)
from gridstats.operators.weights import by_contiguity
from gridstats.plans.common import (
    CITY,
    load_all_categories,
    load_category_points,
    load_incident_points,
    load_grid,
)
from gridstats.sources.tables import Tables, open_tables
from gridstats.workspace import checkpoint_with_metrics

# Resolutions of the risk model's two nested spatial features, in squares per degree.
DISTRICTS_PER_DEGREE = 4
SQUARES_PER_DEGREE = 32


def daily_sufferer_forecast(
    spark: SparkSession,
    data_dir: Tables,
    *,
    city: str = CITY,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast a city's daily count of cards with injuries, holding out the last `horizon` days."""
    tables = open_tables(spark, data_dir)
    daily_counts = incidents.count_daily_incidents(
        tables["cards"], tables["card_sufferers"], city
    )
    series = daily_counts.where("datetime IS NOT NULL").selectExpr(
        f"{epoch_day('datetime')} AS day", "bigint(count) AS actual"
    )
    return forecast_weekly_pattern(series, horizon).selectExpr(
        "date_from_unix_date(day) AS incident_day", "actual", "forecast"
    )


def cell_accident_forecast(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each cell's incident count for the last `horizon` days, training on earlier days.

    The forecast is the median of a Poisson distribution whose rate comes from the cell's spatially
    smoothed training count. Returns no rows if the training period is shorter than two horizons.
    """
    tables = open_tables(spark, data_dir)
    day_expr = epoch_day("datetime")
    first_day, last_day = (
        tables["cards"].selectExpr(f"min({day_expr})", f"max({day_expr})").first()
    )
    training_days = 0 if first_day is None else last_day - first_day + 1 - horizon
    if training_days < 2 * horizon:
        return create_empty_df(spark, "cell_id BIGINT, actual BIGINT, forecast DOUBLE")
    period_exprs = {
        "value": f"IF(day <= {last_day - horizon}, weight, 0)",
        "actual": f"IF(day > {last_day - horizon}, weight, 0)",
    }
    points = load_incident_points(tables, category, [f"{day_expr} AS day"])
    count_grid = counted_grid(points, load_grid(tables), period_exprs)
    smoothed = smooth_counts(by_contiguity(count_grid, Measures(carry=["actual"])))
    rate_expr = f"smoothed * {horizon} / {training_days}"
    return smoothed.selectExpr(
        "cell_id", "actual", f"{poisson_median(rate_expr)} AS forecast"
    )


def _square_id_expr(per_degree: int) -> str:
    """Return SQL for a hash id of the square containing `x, y`. Null locations share one id."""
    return f"coalesce(xxhash64(floor(x * {per_degree}), floor(y * {per_degree})), 0)"


def sufferer_risk_model(
    spark: SparkSession, data_dir: Tables, *, test_days: int = 60
) -> DataFrame:
    """Predict the injury probability of calls in the last `test_days`, training on earlier calls.

    The features are the card's accident and crime flags, the hour of the call and its location.
    """
    tables = open_tables(spark, data_dir)
    locations = incidents.deduplicate_locations(
        incidents.parse_geocodes(tables["geocodes"])
    )
    cards = (
        tables["cards"]
        .where("createddatetime IS NOT NULL")
        .join(incidents.count_listings(load_all_categories(tables)), "id", "left")
        .join(locations, "id", "left")
    )
    samples, day_bounds = checkpoint_with_metrics(
        cards.selectExpr(
            "id",
            "coalesce(sufferer > 0, false) AS label",
            f"{epoch_day('createddatetime')} AS day",
            "IF(accident > 0, 1, 0) + IF(crime > 0, 2, 0) AS kind",
            "hour(createddatetime) AS hour",
            f"{_square_id_expr(DISTRICTS_PER_DEGREE)} AS district",
            f"{_square_id_expr(SQUARES_PER_DEGREE)} AS square",
        ),
        "min(day) AS first",
        f"max(day) - {test_days} AS last_known",
    )
    if day_bounds["first"] is None or day_bounds["first"] > day_bounds["last_known"]:
        return create_empty_df(spark, "id BIGINT, has_sufferer BOOLEAN, risk DOUBLE")
    samples = samples.selectExpr(
        "*", f"day <= {day_bounds['last_known']} AS is_training"
    )
    scored = predict_holdout_risks(
        samples, "kind", common=["hour"], nested=["district", "square"]
    )
    return scored.selectExpr("id", "label AS has_sufferer", "risk")


def neighbour_lag_regression(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Regress log injury counts per cell on log accident counts and their spatial lag.

    `residual_i` measures the spatial autocorrelation of the residuals.
    """
    tables = open_tables(spark, data_dir)
    categories = ("accident", "sufferer")
    points = load_category_points(tables, categories)
    count_grid = counted_grid(
        points, load_grid(tables), {name: name for name in categories}
    )
    log_counts = count_grid.cells.selectExpr(
        "cell_id", *BOUNDS, "ln(1 + accident) AS own", "ln(1 + sufferer) AS response"
    )
    return spatial_lag_regression(count_grid.with_cells(log_counts))
