"""Calendar arithmetic on timestamps without time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a ``date``, ``datetime`` or ISO ``YYYY-MM-DD`` text; None stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_diff(end: Column, start: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (23:00 to 01:00 next day is 1), as bigint."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date (NULL stays NULL)."""
    return F.trunc(F.to_date(ts), "month")


def _midnight(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date").cast("timestamp_ntz")


def purchase_date_bounds(
    ts: Column, start_date: dt.date | str | None = None, end_date: dt.date | str | None = None
) -> Column | None:
    """Predicate keeping rows whose calendar date of ``ts`` lies in [start_date, end_date].

    Either bound may be None (open). Written as plain timestamp bounds
    (``ts >= start`` and ``ts < end + 1 day``) so the Parquet scan receives them as
    pushed filters. A NULL ``ts`` fails any set bound. Returns None when both are open.
    """
    start, end = as_date(start_date), as_date(end_date)
    cond = None
    if start is not None:
        cond = ts >= _midnight(start)
    if end is not None:
        upper = ts < _midnight(end + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return cond
