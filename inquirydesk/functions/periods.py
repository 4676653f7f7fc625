"""Received times and Sunday-to-Saturday reporting weeks, all in UTC.

A week is the half-open interval ``[W - 7 days, W)`` for an exclusive end date ``W``.  Regular
weeks end on a Sunday; an explicit ``W`` on another weekday gives a shifted window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import s

# ISO-8601 instants accepted for receivedDateTime: trailing Z or +00:00, optional fraction.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"
# Years outside this range are treated as invalid, like the nanosecond timestamps of the
# tools the extracts feed.
_MIN_YEAR, _MAX_YEAR = 1678, 2261


def _in_range(ts: Column) -> Column:
    return F.when(F.year(ts).between(_MIN_YEAR, _MAX_YEAR), ts)


def received_instant(col) -> Column:
    """The received instant truncated to the second; null when absent or invalid."""
    text = s(col)
    ts = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return _in_range(F.when(text.rlike(_INSTANT), ts))


def received_day(col) -> Column:
    """First ten characters of the received text ('' when null)."""
    return F.coalesce(F.substring(s(col), 1, 10), F.lit(""))


def day_midnight(day_col) -> Column:
    """A yyyy-MM-dd day string read as midnight UTC; null when not a valid date."""
    text = s(day_col)
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    return _in_range(F.when(text.rlike(_DAY), ts))


def sunday_on_or_before(date_col) -> Column:
    d = s(date_col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_label(start_date, last_date) -> Column:
    """'MM.dd-MM.dd.yy' of a week's first and last day."""
    return F.concat(F.date_format(s(start_date), "MM.dd"), F.lit("-"),
                    F.date_format(s(last_date), "MM.dd.yy"))


def file_label(last_date) -> Column:
    return F.date_format(s(last_date), "yyyy-MM-dd")


def week_columns(end_excl_date) -> dict[str, Column]:
    """Bounds and labels of the week ending (exclusive) on a date column."""
    end = s(end_excl_date)
    start = F.date_sub(end, 7)
    last = F.date_sub(end, 1)
    end_ts = F.to_timestamp(end)
    return {
        "start": F.to_timestamp(start),
        "end_incl": end_ts - F.expr("INTERVAL 1 SECOND"),
        "end_excl": end_ts,
        "week_label": week_label(start, last),
        "file_label": file_label(last),
    }


def last_completed_week_end(as_of) -> Column:
    """Exclusive end (a Sunday) of the last completed week at an instant."""
    return sunday_on_or_before(F.to_date(s(as_of)))


# Driver-side parameter helpers ------------------------------------------------------------------

def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def week_bounds(week_end) -> tuple[dt.date, dt.date]:
    """(run_date_from, run_date_to) of the week ending (exclusive) on ``week_end``."""
    end = as_date(week_end)
    return end - dt.timedelta(days=7), end - dt.timedelta(days=1)


def last_completed_week_end_py(as_of: dt.datetime) -> dt.date:
    """Exclusive end of the last completed Sunday-to-Saturday week at ``as_of`` (UTC)."""
    day = as_of.date()
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def sundays_between(first_end, last_end) -> list[dt.date]:
    """Every Sunday from ``first_end`` to ``last_end`` inclusive."""
    first, last = as_date(first_end), as_date(last_end)
    first = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    out = []
    while first <= last:
        out.append(first)
        first += dt.timedelta(days=7)
    return out
