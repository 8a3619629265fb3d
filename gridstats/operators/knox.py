"""The Knox test (1964) for space-time clustering of events.

The statistic's mean and variance over all permutations of the times depend only on each event's
spatial and temporal neighbour counts (David and Barton, 1966). These are computed without
materialising the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridstats.functions.geometry import DISTANCE_TOLERANCE, POINT, SEARCH_RADIUS
from gridstats.functions.numbers import double
from gridstats.functions.times import MICROS_PER_SECOND
from gridstats.operators.disc_counts import count_in_discs
from gridstats.operators.near_repeats import (
    count_prior_events_per_window,
    sequence_events,
)
from gridstats.operators.ordering import add_running_totals
from gridstats.operators.relational import (
    create_literal_df,
    explode_records_expr,
    summarise,
    union_all,
)
from gridstats.workspace import checkpoint

_WEIGHTED_DEGREE = "CAST(weight AS DECIMAL(18, 0)) * partners"
_GRAPH_SUMS = (
    f"coalesce(sum({_WEIGHTED_DEGREE}), 0)",
    f"coalesce(sum({_WEIGHTED_DEGREE} * (partners - 1)), 0)",
)


class ProximityCounts(NamedTuple):
    """Counts of ordered close pairs, and ordered triples whose first event is close to the rest."""

    pairs: int = 0
    forks: int = 0

    @property
    def apart(self) -> int:
        """The number of ordered quadruples formed by two disjoint close pairs."""
        return self.pairs**2 - 2 * self.pairs - 4 * self.forks


def _count_spatial_proximity(events: DataFrame, radius: float) -> ProximityCounts:
    locations = checkpoint(
        summarise(events, POINT, "min(turn) AS id", "count(*) AS weight")
    )
    spatial_points = locations.selectExpr(
        "*", "0L AS time", "0L AS turn", "0L AS since", "1L AS before"
    )
    neighbour_counts = count_in_discs(
        spatial_points, spatial_points, radius + DISTANCE_TOLERANCE
    ).join(locations, "id")
    sums = summarise(
        neighbour_counts.selectExpr("weight", "found - 1 AS partners"), [], *_GRAPH_SUMS
    )
    return ProximityCounts(*map(int, sums.first()))


def _count_temporal_proximity(
    events: DataFrame, windows: Sequence[int]
) -> dict[int, ProximityCounts]:
    """Return counts by window index, differencing a running total at each window's bounds."""
    time_counts = checkpoint(summarise(events, ["time"], "count(*) AS weight"))
    window_bounds = (
        {
            "window_no": index,
            "sign": sign,
            "at": f"time + {sign * seconds * MICROS_PER_SECOND}L",
        }
        for index, seconds in enumerate(windows)
        for sign in (-1, 1)
    )
    event_times = time_counts.selectExpr("time AS at", "0 AS sign", "weight")
    timeline = union_all(
        [event_times, time_counts.selectExpr("*", explode_records_expr(window_bounds))]
    )
    running_aggs = {"passed": ("sum", "IF(sign = 0, weight, 0)")}
    boundary_totals = add_running_totals(
        timeline, [], ["at", "sign"], running_aggs
    ).where("sign <> 0")
    neighbour_counts = summarise(
        boundary_totals,
        ["window_no", "time", "weight"],
        "sum(sign * passed) - 1 partners",
    )
    sums = summarise(neighbour_counts, ["window_no"], *_GRAPH_SUMS).collect()
    return {index: ProximityCounts(*map(int, totals)) for index, *totals in sums}


def _compute_moments(
    n: int, spatial: ProximityCounts, temporal: ProximityCounts
) -> tuple[Fraction | None, Fraction | None]:
    """Return the close-pair count's exact mean and variance, each None if `n` is too small."""
    mean = (
        Fraction(spatial.pairs * temporal.pairs, 2 * math.perm(n, 2))
        if n >= 2
        else None
    )
    if n < 4:
        return mean, None
    triple_term = Fraction(spatial.forks * temporal.forks, math.perm(n, 3))
    disjoint_term = Fraction(spatial.apart * temporal.apart, 4 * math.perm(n, 4))
    return mean, mean + triple_term + disjoint_term - mean**2


def knox_test(
    events: DataFrame, windows: Sequence[int], radius: float = SEARCH_RADIUS
) -> DataFrame:
    """Run the Knox test on events (`id, x, y, datetime`), giving one row per window of `seconds`.

    Among unordered pairs of the `n` dated events, `space_pairs` lie within `radius` degrees,
    `time_pairs` within the window, and `close_pairs` within both. `expected_pairs`, `knox_ratio`,
    `variance` and `z` compare `close_pairs` with its distribution over all permutations of the
    times, and are null where undefined.
    """
    events = sequence_events(events)
    n = events.count()
    spatial = _count_spatial_proximity(events, radius)
    temporal_by_window = _count_temporal_proximity(events, windows)
    prior_counts = count_prior_events_per_window(events, radius, windows)
    close_pairs = dict(summarise(prior_counts, ["window_no"], "sum(found)").collect())

    def build_result_row(index: int, seconds: int) -> dict[str, object]:
        temporal = temporal_by_window.get(index, ProximityCounts())
        observed = close_pairs.get(index, 0)
        mean, variance = _compute_moments(n, spatial, temporal)
        counts = {
            "n": n,
            "space_pairs": spatial.pairs // 2,
            "time_pairs": temporal.pairs // 2,
            "close_pairs": observed,
        }
        stats = {
            "expected_pairs": mean,
            "knox_ratio": observed / mean if mean else None,
            "variance": variance,
            "z": (observed - mean) / math.sqrt(variance) if variance else None,
        }
        return {
            "seconds": seconds,
            **{name: f"{count}L" for name, count in counts.items()},
            **{
                name: "double(NULL)" if v is None else double(v)
                for name, v in stats.items()
            },
        }

    return create_literal_df(
        events.sparkSession,
        (build_result_row(*window) for window in enumerate(windows)),
    )
