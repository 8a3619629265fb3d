"""Near-repeat analysis: count prior events that are close in both space and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridstats.functions.geometry import DISTANCE_TOLERANCE, SEARCH_RADIUS
from gridstats.functions.times import MICROS_PER_SECOND, wall_clock_micros
from gridstats.operators.disc_counts import (
    DENSE_BOX_THRESHOLD,
    POINTS_PER_TASK,
    count_in_discs,
)
from gridstats.operators.ordering import add_row_numbers
from gridstats.workspace import checkpoint

WINDOW_SECONDS = 3600


def sequence_events(events: DataFrame) -> DataFrame:
    """Return timestamped events as `id, x, y, time, turn`, numbering `turn` by time, then id."""
    timestamped = events.where("datetime IS NOT NULL").selectExpr(
        "id", "x", "y", f"{wall_clock_micros('datetime')} AS time"
    )
    return add_row_numbers(checkpoint(timestamped), ["time", "id"], "turn")


def count_prior_events_per_window(
    events: DataFrame,
    radius: float,
    windows: Sequence[int],
    crowd: int = DENSE_BOX_THRESHOLD,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return `turn, window_no, found, first_id` for events that have prior events nearby.

    `events` is the output of `sequence_events`. `windows` holds durations in seconds, and
    `window_no` is the zero-based index into it.
    """
    window_micros = ", ".join(f"{seconds * MICROS_PER_SECOND}L" for seconds in windows)
    events = events.selectExpr(
        "*", f"posexplode(array({window_micros})) AS (window_no, length)"
    )
    events = events.selectExpr(
        "*", "time - length AS since", "greatest(2 * length, 1) AS stride"
    )
    event_bucket, first_bucket = (
        f"{time} - pmod({time}, stride)" for time in ("time", "since")
    )
    points = events.selectExpr("*", f"{event_bucket} AS slot", "1L AS weight")
    probes = events.selectExpr(
        "* EXCEPT (id)",
        f"turn * {len(windows)} + window_no AS id",
        "turn AS before",
        f"explode(sequence({first_bucket}, {event_bucket}, stride)) AS slot",
    )
    search_radius = radius + DISTANCE_TOLERANCE
    join_keys = ["slot", "window_no"]
    return count_in_discs(
        probes, points, search_radius, join_keys, crowd, points_per_task
    ).selectExpr(
        f"id DIV {len(windows)} AS turn",
        f"id % {len(windows)} AS window_no",
        "found",
        "first_id",
    )


def count_prior_events(
    events: DataFrame,
    radius: float = SEARCH_RADIUS,
    window_seconds: int = WINDOW_SECONDS,
    crowd: int = DENSE_BOX_THRESHOLD,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Count the prior events within `radius` degrees and `window_seconds` of each event.

    Takes `id, x, y, datetime` and returns `id, forerunner_count, first_forerunner_id`. Timestamp
    ties are broken by ascending id. Events in dense areas are counted in bulk, not pairwise.
    """
    events = sequence_events(events)
    prior_counts = count_prior_events_per_window(
        events, radius, [window_seconds], crowd, points_per_task
    )
    return events.join(prior_counts, "turn", "left").selectExpr(
        "id",
        "coalesce(found, 0) AS forerunner_count",
        "first_id AS first_forerunner_id",
    )
