"""Incident cards with their categories and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import SEARCH_RADIUS
from gridstats.operators import incidents
from gridstats.operators.joins import repeat_rows
from gridstats.operators.knox import knox_test
from gridstats.operators.near_repeats import WINDOW_SECONDS, count_prior_events
from gridstats.plans.common import (
    CARD_DETAIL_COLUMNS,
    CITY,
    load_category_members,
    open_output_table,
    filter_and_log_points,
)
from gridstats.sources.tables import Tables, open_tables

SECONDS_PER_HOUR = 3600
KNOX_WINDOW_HOURS = (1, 24, 168)


def accident_points(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    out_dir: str | None = None,
) -> DataFrame:
    """Write one point per category row and valid geocode of each card to `<category>_points`."""
    tables = open_tables(spark, data_dir)
    category_cards = incidents.join_category(
        tables["cards"], load_category_members(tables, category)
    )
    joined = incidents.join_geocodes(
        incidents.with_coordinates(tables["geocodes"]), category_cards
    )
    points = filter_and_log_points(
        joined.select("id", "x", "y", *CARD_DETAIL_COLUMNS, "weight")
    )
    return open_output_table(spark, out_dir, f"{category}_points").replace(
        repeat_rows(points)
    )


def geocodes_with_cards(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Left join the raw geocodes to their card details."""
    tables = open_tables(spark, data_dir)
    return incidents.join_geocodes_left(tables["geocodes"], tables["cards"]).select(
        "id", "longitude", "latitude", "has_card", *CARD_DETAIL_COLUMNS
    )


def missing_location_fill(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each card's location, imputing missing geocodes from cards with the same address."""
    tables = open_tables(spark, data_dir)
    return incidents.fill_locations(tables["cards"], tables["geocodes"])


def daily_sufferer_counts(
    spark: SparkSession, data_dir: Tables, *, city: str = CITY
) -> DataFrame:
    """Return the daily count of cards in `city` that involve injured people."""
    tables = open_tables(spark, data_dir)
    return incidents.count_daily_incidents(
        tables["cards"], tables["card_sufferers"], city
    )


def sufferer_card_listing(
    spark: SparkSession, data_dir: Tables, *, city: str = CITY
) -> DataFrame:
    """List the cards counted by `daily_sufferer_counts` with their dates, ordered by `id`."""
    tables = open_tables(spark, data_dir)
    return incidents.list_incidents(
        tables["cards"], tables["card_sufferers"], city
    ).orderBy("id")


def _load_events(spark: SparkSession, data_dir: Tables, category: str) -> DataFrame:
    """Load a category's geocoded cards, deduplicated to one row per card."""
    tables = open_tables(spark, data_dir)
    cards = tables["cards"].select("id", "datetime")
    category_cards = incidents.semi_join_category(
        cards, load_category_members(tables, category)
    )
    points = incidents.join_geocodes(
        incidents.parse_geocodes(tables["geocodes"]), category_cards
    )
    return incidents.deduplicate_locations(points)


def near_repeat_accidents(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    radius: float = SEARCH_RADIUS,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count nearby cards in each card's lookback window to identify likely duplicate reports."""
    return count_prior_events(_load_events(spark, data_dir, category), radius, seconds)


def accident_knox_test(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    radius: float = SEARCH_RADIUS,
) -> DataFrame:
    """Run the Knox test for space-time clustering with one-hour, one-day and one-week windows."""
    window_seconds = [hours * SECONDS_PER_HOUR for hours in KNOX_WINDOW_HOURS]
    return knox_test(
        _load_events(spark, data_dir, category), window_seconds, radius
    ).selectExpr(
        f"int(seconds DIV {SECONDS_PER_HOUR}) AS window_hours", "* EXCEPT (seconds)"
    )
