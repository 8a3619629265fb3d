"""Running counts per cell and per day.

Each function returns a configured writer; the caller adds a trigger and a checkpoint location. No
watermark is set, because late records must always be counted. Totals are persisted in stored
tables, which apply each batch id exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridstats.functions.geometry import BOUNDS, SEARCH_RADIUS
from gridstats.operators.grid import Grid
from gridstats.operators.local_statistics import IS_HOT, local_g_star
from gridstats.operators.relational import summarise
from gridstats.operators.weights import by_contiguity
from gridstats.sources.stored_table import StoredTable, key_range_part
from gridstats.streaming.batches import join_card_rectangles
from gridstats.workspace import checkpoint


def _upsert_cell_counts(
    table: StoredTable,
    batch_id: int,
    cards: DataFrame,
    rectangle_lookup: StoredTable,
    grid: Grid,
) -> None:
    def merge_counts(df: DataFrame) -> DataFrame:
        agg_exprs = (
            "sum(point_count) AS point_count",
            "max(last_created) AS last_created",
        )
        return summarise(df, ["cell_id"], *agg_exprs)

    rectangle_counts = summarise(
        join_card_rectangles(cards, rectangle_lookup),
        BOUNDS,
        "sum(weight) AS point_count",
        "max(createddatetime) AS last_created",
    )
    updates = grid.cells.join(rectangle_counts, list(BOUNDS)).drop(*BOUNDS)
    table.merge(batch_id, updates, merge_counts, key_range_part("cell_id"))


def maintain_cell_counts(
    cards: DataFrame, rectangle_lookup: StoredTable, grid: Grid, table: StoredTable
) -> DataStreamWriter:
    """Maintain `cell_id, point_count, last_created` from a stream of `id, createddatetime`.

    `rectangle_lookup` holds the `weight` of each `id` per rectangle. A batch reads only the lookup
    partitions it needs, and rewrites only the partitions of `table` that change.
    """
    return cards.writeStream.foreachBatch(
        lambda batch_df, batch_id: _upsert_cell_counts(
            table, batch_id, batch_df, rectangle_lookup, grid
        )
    )


def maintain_hot_spots(
    cards: DataFrame,
    rectangle_lookup: StoredTable,
    grid: Grid,
    running_counts: StoredTable,
    table: StoredTable,
    radius: float = SEARCH_RADIUS,
) -> DataStreamWriter:
    """Maintain the hot spot table (`cell_id, point_count, z`) from a stream of card ids.

    Each batch shifts the mean and thus every z-score, so the table is rebuilt from `running_counts`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        undated_cards = batch_df.selectExpr(
            "id", "CAST(NULL AS TIMESTAMP_NTZ) AS createddatetime"
        )
        _upsert_cell_counts(
            running_counts, batch_id, undated_cards, rectangle_lookup, grid
        )
        values = running_counts.read().selectExpr("cell_id", "point_count AS value")
        cells = checkpoint(
            grid.cells.join(values, "cell_id", "left").fillna(0, ["value"])
        )
        hot_spots = local_g_star(
            by_contiguity(grid.with_cells(cells), radius=radius)
        ).where(IS_HOT)
        table.replace(
            hot_spots.selectExpr("cell_id", "bigint(value) AS point_count", "z")
        )

    return cards.writeStream.foreachBatch(process_batch)


def maintain_daily_counts(
    members: DataFrame,
    card_days: StoredTable,
    seen_cards: StoredTable,
    table: StoredTable,
) -> DataStreamWriter:
    """Maintain `incident_day, card_count` from a stream of `cardid`s, counting each card once.

    `card_days` maps each eligible `id` to its `incident_day`. For those ids only, `seen_cards`
    records the first batch they appeared in, so a retried batch identifies the same cards
    as new.
    """

    def keep_first_batch(df: DataFrame) -> DataFrame:
        return summarise(df, ["id", "incident_day"], "min(first_batch) AS first_batch")

    def sum_counts(df: DataFrame) -> DataFrame:
        return summarise(df, ["incident_day"], "sum(card_count) AS card_count")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids = checkpoint(batch_df.selectExpr("cardid AS id").distinct())
        matched_cards = card_days.read_parts_of(ids).join(ids, "id", "semi")
        matched_cards = matched_cards.selectExpr("*", f"{batch_id}L AS first_batch")
        seen_cards.merge(
            batch_id, matched_cards, keep_first_batch, key_range_part("id")
        )
        new_cards = seen_cards.read_parts_of(ids).where(f"first_batch = {batch_id}")
        updates = summarise(new_cards, ["incident_day"], "count(*) AS card_count")
        table.merge(batch_id, updates, sum_counts, "year(incident_day)")

    return members.writeStream.foreachBatch(process_batch)
