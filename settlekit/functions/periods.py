"""Load windows and settlement periods as column expressions.

The delivery API is polled for the previous month. With ``open`` bounds the
window runs from midnight on that month's first day to midnight on its last
day, both excluded, so the rest of the last day is out too. ``calendar``
bounds cover the whole month: first day included, next month's first day
excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDS = ("open", "calendar")


def _check(bounds: str) -> None:
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}, not {bounds!r}")


def previous_month_window(as_of: Column, bounds: str = "open") -> tuple[Column, Column]:
    """(window_from, window_to) as TIMESTAMP_NTZ for the month before ``as_of``'s month."""
    _check(bounds)
    this_month = F.trunc(F.to_date(as_of), "MM")
    first = F.add_months(this_month, -1)
    last = this_month if bounds == "calendar" else F.last_day(first)
    return first.cast("timestamp_ntz"), last.cast("timestamp_ntz")


def in_window(ts: Column, window_from: Column, window_to: Column, bounds: str = "open") -> Column:
    """Membership of ``ts`` in a window, strict at both ends for ``open`` bounds."""
    _check(bounds)
    lower = ts > window_from if bounds == "open" else ts >= window_from
    return lower & (ts < window_to)


def python_window(as_of: dt.date, bounds: str = "open") -> tuple[dt.datetime, dt.datetime]:
    """The same window as plain datetimes, for literals that Parquet filters can use."""
    _check(bounds)
    this_month = as_of.replace(day=1)
    last_of_prev = this_month - dt.timedelta(days=1)
    first = last_of_prev.replace(day=1)
    end = this_month if bounds == "calendar" else last_of_prev
    return (dt.datetime.combine(first, dt.time()), dt.datetime.combine(end, dt.time()))


def settlement_day(period_start: dt.date) -> dt.date:
    """The 10th of the month after the month starting at ``period_start``."""
    nxt = (period_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt.replace(day=10)
