"""Wall-clock arithmetic that does not depend on the session's time zone.

`date_trunc` and `unix_micros` first convert a TIMESTAMP_NTZ to an instant, which shifts times
that fall into a daylight-saving gap.
"""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000


def truncate_to_day(timestamp: str) -> str:
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"


def epoch_day(timestamp: str) -> str:
    """Return days since the Unix epoch. `date_from_unix_date` is the inverse."""
    return f"unix_date(CAST({timestamp} AS DATE))"


def wall_clock_micros(timestamp: str) -> str:
    """Return wall-clock microseconds since the Unix epoch, ignoring daylight-saving changes."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)"


def window_start(micros: str, window_micros: int) -> str:
    """Return the start of the tumbling window containing `micros`. Handles pre-epoch times."""
    return f"(({micros}) - pmod({micros}, {window_micros}L))"


def month_number(date: str) -> str:
    """Return months since year 0, so that consecutive months differ by 1."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Convert a `month_number` value to the first day of that month."""
    return f"make_date(int(floor(({month_index}) / 12)), int(pmod({month_index}, 12)) + 1, 1)"
