"""Batch updates of stored tables.

Updates are idempotent: reapplying a batch is a no-op unless its rows have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridstats.functions.geometry import BOUNDS
from gridstats.functions.times import month_number
from gridstats.operators.grid import Grid
from gridstats.operators.incidents import parse_geocodes, deduplicate_locations
from gridstats.operators.relational import summarise
from gridstats.sources.csv_files import parse_address_lines
from gridstats.sources.stored_table import StoredTable, key_range_part


def _get_latest_locations(rows: DataFrame) -> DataFrame:
    """Return each id's latest correction, or else its initial geocode with the lowest (x, y)."""
    latest = summarise(
        rows, ["id"], "max(struct(file_id, line_no, -x AS x, -y AS y)) AS best"
    )
    return latest.selectExpr(
        "id", "best.file_id", "best.line_no", "-best.x AS x", "-best.y AS y"
    )


def store_initial_locations(locations: StoredTable, geocodes: DataFrame) -> None:
    """Initialise the location table with one geocode per id, or insert missing ids if it exists."""
    initial_locations = deduplicate_locations(parse_geocodes(geocodes)).selectExpr(
        "*", "bigint(NULL) AS file_id", "bigint(NULL) AS line_no"
    )
    locations.merge(
        "first geocodes", initial_locations, _get_latest_locations, key_range_part("id")
    )


def merge_deliveries(
    locations: StoredTable, quarantine: StoredTable, batch_name: str, lines: DataFrame
) -> None:
    """Upsert valid geocoder lines and quarantine invalid ones with a rejection reason.

    The highest `(file_id, line_no)` is kept, so batch boundaries and order do not affect results.
    """
    parsed_df = parse_address_lines(lines.where("line_no > 0"))
    invalid_df = parsed_df.where("problem IS NOT NULL").drop("id", "x", "y")
    quarantine.merge(
        batch_name,
        invalid_df,
        lambda rows: rows.distinct(),
        key_range_part("file_id", 64),
    )
    valid_df = parsed_df.where("problem IS NULL").select(
        "id", "file_id", "line_no", "x", "y"
    )
    locations.merge(batch_name, valid_df, _get_latest_locations, key_range_part("id"))


def join_card_rectangles(cards: DataFrame, rectangle_lookup: StoredTable) -> DataFrame:
    """Join cards to the lookup on `id`, returning one row per card and rectangle with its `weight`.

    If `rectangle_lookup` is partitioned by id range, only the partitions for these cards are read.
    """
    return cards.join(rectangle_lookup.read_parts_of(cards), "id")


def upsert_day_counts(
    table: StoredTable,
    batch_name: str,
    cards: DataFrame,
    rectangle_lookup: StoredTable,
    grid: Grid,
) -> None:
    """Upsert `cell_id, incident_day, point_count` for a batch of cards, including late arrivals.

    `cards` must be the complete batch: it replaces any counts stored earlier for `batch_name`.
    """

    def sum_counts(rows: DataFrame) -> DataFrame:
        totals = summarise(
            rows, ["cell_id", "incident_day"], "sum(point_count) AS point_count"
        )
        return totals.where("point_count <> 0")

    def negate_counts(rows: DataFrame) -> DataFrame:
        return rows.withColumn("point_count", -rows.point_count)

    rectangle_counts = summarise(
        join_card_rectangles(cards.where("datetime IS NOT NULL"), rectangle_lookup),
        [*BOUNDS, "date(datetime) AS incident_day"],
        "sum(weight) AS point_count",
    )
    cell_counts = rectangle_counts.join(grid.cells, list(BOUNDS)).drop(*BOUNDS)
    table.revise(
        batch_name, cell_counts, negate_counts, sum_counts, month_number("incident_day")
    )
