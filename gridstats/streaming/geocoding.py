"""Join a stream of cards to a stream of their geocodes.

Spark's stream-stream join sends all rows for an id to one task and retains them indefinitely.
Instead, each micro-batch runs a batch join, so adaptive query execution can split skewed ids, and
a geocode is evicted from state as soon as it matches a card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridstats.functions.geometry import POINT
from gridstats.operators.incidents import parse_geocodes
from gridstats.operators.joins import lookup_join
from gridstats.operators.relational import union_all
from gridstats.sources.stored_table import StoredTable, key_range_part
from gridstats.workspace import checkpoint

_IS_CARD = "x IS NULL"


def _join_cards(rows: DataFrame, how: str) -> DataFrame:
    geocodes = rows.where(f"NOT {_IS_CARD}").select("id", *POINT)
    return lookup_join(geocodes, rows.where(_IS_CARD).drop(*POINT), ["id"], how)


def _select_retained_state(rows: DataFrame) -> DataFrame:
    return union_all([rows.where(_IS_CARD), _join_cards(rows, "anti")])


def append_located_cards(
    cards: DataFrame,
    geocodes: DataFrame,
    state_table: StoredTable,
    output_table: StoredTable,
) -> DataStreamWriter:
    """Append each match between a card and a valid geocode to `output_table` exactly once.

    Either side may arrive first and the other arbitrarily late, so `state_table` retains all cards
    and any unmatched geocodes. A batch reads and writes only the partitions for its id ranges.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        previous_state = (
            [state_table.read_parts_of(batch_df)] if state_table.version else []
        )
        matches = _join_cards(union_all([batch_df, *previous_state]), "inner")
        # Write the matches first, because the state update evicts their geocodes.
        output_table.merge(batch_id, matches, lambda rows: rows, key_range_part("id"))
        state_table.merge(
            batch_id, batch_df, _select_retained_state, key_range_part("id")
        )

    combined_stream = union_all(
        [cards.where("id IS NOT NULL"), parse_geocodes(geocodes)]
    )
    return combined_stream.writeStream.foreachBatch(process_batch)
