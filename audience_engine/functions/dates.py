"""Date windows. "Last n days" always means ``[as_of - n, as_of - 1]``.

Bounds are built as Python dates so that they reach Spark as literals: Catalyst
folds them and pushes them into the Parquet scan as ``PushedFilters``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def days_before(as_of, n: int) -> _dt.date:
    return day(as_of) - _dt.timedelta(days=n)


def in_range(col: Column | str, lo, hi) -> Column:
    """``lo <= col <= hi`` with date literals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(day(lo)), F.lit(day(hi)))


def in_last_days(col: Column | str, as_of, n: int, end_offset: int = 0) -> Column:
    """Rows of the last ``n`` days before ``as_of - end_offset``."""
    return in_range(col, days_before(as_of, n + end_offset), days_before(as_of, 1 + end_offset))


def days_since(as_of, col: Column | str) -> Column:
    """``as_of`` minus the date of ``col`` in days."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(F.lit(day(as_of)), F.to_date(c))


def booking_day(col: Column | str = "booked_ts") -> Column:
    """First ten characters read as ``yyyy-MM-dd``; NULL when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
