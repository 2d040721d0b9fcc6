"""Partition readers for daily snapshots and daily logs.

``dt`` is the daily partition date. Comparing the bare ``dt`` column with date
literals lets Spark prune partitions and push the filter into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import day, days_before, in_last_days, in_range


def read_snapshot(df: DataFrame, as_of, dt_col: str = "dt") -> DataFrame:
    """The snapshot partition of the day before ``as_of``."""
    return df.where(F.col(dt_col) == F.lit(days_before(as_of, 1)))


def read_lookback(df: DataFrame, as_of, days: int, dt_col: str = "dt", end_offset: int = 0) -> DataFrame:
    """Partitions of the last ``days`` days."""
    return df.where(in_last_days(dt_col, as_of, days, end_offset))


def read_by_business_date(df: DataFrame, as_of, days: int, date_col: Column | str,
                          states: Iterable[str] | None = None, state_col: str = "state",
                          dt_col: str = "dt") -> DataFrame:
    """Business date inside the window, ``dt`` bounded below only.

    Late-loaded rows carry a ``dt`` after their business date, so only the
    lower ``dt`` bound is safe; it still prunes every older partition.
    """
    lo = days_before(as_of, days)
    cond = (F.col(dt_col) >= F.lit(lo)) & in_range(date_col, lo, days_before(as_of, 1))
    if states is not None:
        cond = cond & F.col(state_col).isin(list(states))
    return df.where(cond)



__all__ = ["read_snapshot", "read_lookback", "read_by_business_date", "day"]
