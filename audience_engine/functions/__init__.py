"""Column-level helpers: key cleaning, date windows, hash draws and predicates."""

from audience_engine.functions.dates import booking_day, day, days_before, in_last_days, in_range
from audience_engine.functions.draws import uniform_draw
from audience_engine.functions.keys import normalize_account, with_account

__all__ = [
    "booking_day", "day", "days_before", "in_last_days", "in_range",
    "uniform_draw", "normalize_account", "with_account",
]
