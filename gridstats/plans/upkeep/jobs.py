"""Backfills that replay full tables through the incremental jobs, one batch or delivery at a time.

Each job returns its stored table. Like scheduled jobs, the streaming jobs stop after each delivery
and restart from their checkpoint. They require an `out_dir` that they have not written to before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.times import truncate_to_day, month_number, month_start
from gridstats.operators import incidents
from gridstats.operators.containment import aggregate_by_rectangle
from gridstats.operators.grid import Grid
from gridstats.plans.common import (
    CITY,
    load_category_members,
    load_grid,
    resolve_output_path,
    open_output_table,
)
from gridstats.sources.stored_table import StoredTable, key_range_part
from gridstats.sources.tables import Tables, TableSource, open_tables, get_table_schema
from gridstats.streaming import batches, bursts, counts
from gridstats.streaming.feeds import Feed, replay
from gridstats.streaming.geocoding import append_located_cards

NUM_DELIVERIES = 3


def _create_feed(tables: TableSource, table_name: str, *columns: str) -> Feed:
    return Feed.of(
        tables[table_name], get_table_schema(table_name, columns), NUM_DELIVERIES
    )


def _checkpoint_path(table_path: str) -> str:
    return f"{table_path}_progress"


def _store_by_id_range(df: DataFrame, table_name: str) -> StoredTable:
    table = open_output_table(df.sparkSession, None, table_name)
    table.replace(df, key_range_part("id"))
    return table


def _vacuum_and_read(table: StoredTable, *auxiliary_tables: StoredTable) -> DataFrame:
    """Delete the table versions superseded by this run, then read `table`."""
    for stored_table in (table, *auxiliary_tables):
        stored_table.clean_up()
    return table.read()


def _build_card_rectangle_lookup(
    tables: TableSource, category: str, grid: Grid
) -> StoredTable:
    """Precompute a category's weights per card id and rectangle, as a lookup for all batches."""
    listings = incidents.count_listings(
        {"weight": load_category_members(tables, category)}
    )
    points = incidents.join_geocodes(
        incidents.parse_geocodes(tables["geocodes"]), listings
    )
    totals = aggregate_by_rectangle(points, grid, {"weight": "weight"}, by=["id"])
    return _store_by_id_range(totals, "card_outlines")


def _split_cards_by_quarter(cards: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split cards into named batches by creation quarter, with filters Parquet can push down."""
    [quarter_numbers] = cards.selectExpr(
        f"collect_set({month_number('createddatetime')} DIV 3)"
    ).first()
    quarters = []
    for quarter in sorted(quarter_numbers):
        start, end = (
            truncate_to_day(month_start(str(3 * bound)))
            for bound in (quarter, quarter + 1)
        )
        quarter_cards = cards.where(
            f"createddatetime >= {start} AND createddatetime < {end}"
        )
        quarters.append((f"{quarter // 4}-Q{quarter % 4 + 1}", quarter_cards))
    return [*quarters, ("undated", cards.where("createddatetime IS NULL"))]


def geocode_corrections_merge(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Merge later corrections into the initial geocodes, keeping the latest location per card.

    Writes locations to `card_locations` and invalid lines to `card_locations_quarantine`. A rerun
    with the same `out_dir` picks up any new lines and files, regardless of their `line_no` or
    `file_id`.
    """
    tables = open_tables(spark, data_dir)
    locations = open_output_table(spark, out_dir, "card_locations")
    quarantine = open_output_table(spark, out_dir, "card_locations_quarantine")
    batches.store_initial_locations(locations, tables["geocodes"])
    lines = tables["geocode_lines"]
    min_id, max_id = lines.selectExpr(
        "coalesce(min(file_id), 0)", "coalesce(max(file_id), 0)"
    ).first()
    mid_id = (min_id + max_id) // 2
    for name, condition in (
        ("earlier files", f"<= {mid_id}"),
        ("later files", f"> {mid_id}"),
    ):
        batches.merge_deliveries(
            locations, quarantine, name, lines.where(f"file_id {condition}")
        )
    return _vacuum_and_read(locations, quarantine).select("id", "x", "y", "file_id")


def cell_day_counts_upsert(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert incident counts per cell and day into `cell_day_counts`, one batch per quarter.

    Cards without a creation time are processed last. A rerun with the same `out_dir` updates only
    the quarters whose counts have changed, and produces the same table as a fresh run.
    """
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    rectangle_lookup = _build_card_rectangle_lookup(tables, category, grid)
    quarters = _split_cards_by_quarter(tables["cards"])
    path = resolve_output_path(spark, out_dir, "cell_day_counts")
    stale_batches = set(StoredTable(spark, path).batch_names).difference(
        name for name, _ in quarters
    )
    quarters += [(name, tables["cards"].limit(0)) for name in sorted(stale_batches)]
    # Simulate a restart: the second run receives every batch and skips those already applied.
    for run_batches in (quarters[: len(quarters) // 2], quarters):
        table = StoredTable(spark, path)
        for name, cards in run_batches:
            batches.upsert_day_counts(table, name, cards, rectangle_lookup, grid)
        table.clean_up()
    return table.read()


def stream_cell_counts(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "accident",
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each cell's incident count and latest card creation time in `live_cell_counts`."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    card_feed = _create_feed(tables, "cards", "id", "createddatetime")
    table = open_output_table(spark, out_dir, "live_cell_counts")
    writer = counts.maintain_cell_counts(
        card_feed.stream,
        _build_card_rectangle_lookup(tables, category, grid),
        grid,
        table,
    )
    replay([card_feed], writer, _checkpoint_path(table.path))
    return _vacuum_and_read(table)


def stream_crime_hot_spots(
    spark: SparkSession,
    data_dir: Tables,
    *,
    category: str = "crime",
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the hot spot cells in `live_hot_spots`, based on all cards received so far."""
    tables = open_tables(spark, data_dir)
    grid = load_grid(tables)
    card_feed = _create_feed(tables, "cards", "id")
    table = open_output_table(spark, out_dir, "live_hot_spots")
    running_counts = StoredTable(spark, f"{table.path}_counts")
    rectangle_lookup = _build_card_rectangle_lookup(tables, category, grid)
    writer = counts.maintain_hot_spots(
        card_feed.stream, rectangle_lookup, grid, running_counts, table
    )
    replay([card_feed], writer, _checkpoint_path(table.path))
    return _vacuum_and_read(table, running_counts)


def stream_daily_sufferer_counts(
    spark: SparkSession,
    data_dir: Tables,
    *,
    city: str = CITY,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a city's daily card counts in `live_daily_counts` from streamed injury records."""
    tables = open_tables(spark, data_dir)
    city_cards = incidents.filter_address(tables["cards"], city).where(
        "datetime IS NOT NULL"
    )
    card_days = _store_by_id_range(
        city_cards.selectExpr("id", "date(datetime) AS incident_day"), "card_days"
    )
    injury_feed = _create_feed(tables, "card_sufferers", "cardid")
    table = open_output_table(spark, out_dir, "live_daily_counts")
    seen_cards = StoredTable(spark, f"{table.path}_cards")
    writer = counts.maintain_daily_counts(
        injury_feed.stream, card_days, seen_cards, table
    )
    replay([injury_feed], writer, _checkpoint_path(table.path))
    return _vacuum_and_read(table, seen_cards)


def stream_card_geocoding(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Join cards to geocodes in either arrival order and append the matches to `located_cards`."""
    tables = open_tables(spark, data_dir)
    card_feed = _create_feed(tables, "cards", "id", "createddatetime", "addresstext")
    geocode_feed = _create_feed(tables, "geocodes", "id", "longitude", "latitude")
    table = open_output_table(spark, out_dir, "located_cards")
    state_table = StoredTable(spark, f"{table.path}_waiting")
    writer = append_located_cards(
        card_feed.stream, geocode_feed.stream, state_table, table
    )
    replay([card_feed, geocode_feed], writer, _checkpoint_path(table.path))
    return _vacuum_and_read(table, state_table)


def stream_address_bursts(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionise calls by street (30-minute gap) into `call_runs` and return bursts of 3+ calls."""
    card_feed = _create_feed(
        open_tables(spark, data_dir), "cards", "id", "addresscode", "createddatetime"
    )
    table = open_output_table(spark, out_dir, "call_runs")
    replay(
        [card_feed],
        bursts.maintain_call_sessions(card_feed.stream, table),
        _checkpoint_path(table.path),
    )
    table.clean_up()
    return bursts.read_current_bursts(table)
