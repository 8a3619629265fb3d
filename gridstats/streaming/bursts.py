"""Sessionisation of calls by street, with exact results for late-arriving cards.

Spark's session windows would send all cards for a high-volume street to one task, and require a
watermark that drops late cards. Instead, cards are pre-aggregated to one span per street and time
bucket, so the time range bounds each street's row count. Spans then merge with the stored sessions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridstats.functions.times import (
    MICROS_PER_SECOND,
    month_number,
    window_start,
    wall_clock_micros,
)
from gridstats.operators.relational import summarise
from gridstats.sources.stored_table import StoredTable

MAX_GAP_SECONDS = 1800
MIN_BURST_CARDS = 3


def aggregate_slot_spans(cards: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Aggregate cards into one span per street and time bucket.

    Buckets are `max_gap_seconds` long, so all cards in a span belong to the same session.
    """
    bucket = window_start(
        wall_clock_micros("createddatetime"), max_gap_seconds * MICROS_PER_SECOND
    )
    return summarise(
        cards.where("createddatetime IS NOT NULL AND addresscode <> ''"),
        ["addresscode", f"{bucket} AS slot"],
        "min(createddatetime) AS first_created",
        "max(createddatetime) AS last_created",
        "count(*) AS card_count",
        "min(id) AS first_id",
    ).drop("slot")


def merge_spans(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each street's spans that overlap or are at most `max_gap_seconds` apart."""
    window_spec = "PARTITION BY addresscode ORDER BY first_created, first_id"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_max_end = f"max(last_created) OVER ({preceding_window})"
    sessionised = spans.selectExpr(
        "*",
        f"first_created > {previous_max_end} + INTERVAL {max_gap_seconds} SECONDS AS opens",
    ).selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS run")
    return summarise(
        sessionised,
        ["addresscode", "run"],
        "min(first_created) AS first_created",
        "max(last_created) AS last_created",
        "sum(card_count) AS card_count",
        "min(first_id) AS first_id",
    ).drop("run")


def maintain_call_sessions(
    cards: DataFrame, table: StoredTable, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataStreamWriter:
    """Maintain all call sessions from a stream of `id, addresscode, createddatetime`.

    Short sessions are stored too, since a late card can turn them into bursts. Sessions are
    partitioned by end month, and a batch rewrites only the partitions it could affect.
    """
    earliest_end = f"first_created - INTERVAL {max_gap_seconds} SECONDS"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            aggregate_slot_spans(batch_df, max_gap_seconds),
            partial(merge_spans, max_gap_seconds=max_gap_seconds),
            part=month_number("last_created"),
            from_part=month_number(earliest_end),
        )

    return cards.writeStream.foreachBatch(process_batch)


def read_current_bursts(
    table: StoredTable, min_cards: int = MIN_BURST_CARDS
) -> DataFrame:
    return table.read().where(f"card_count >= {min_cards}")
