"""Default parameters of the targeting jobs.

These are the campaign settings the jobs were designed around; every job also
takes them as arguments, so a new campaign only changes the values passed in.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

AS_OF = _dt.date(2026, 7, 1)
# The anchor that features are compared with to see whether they have shifted.
EARLIER_AS_OF = _dt.date(2026, 6, 1)
HOLDOUT_DAYS = (_dt.date(2026, 7, 2), _dt.date(2026, 7, 3))
LABEL_END = _dt.date(2026, 7, 3)
BARRED_REGION = "Calder"
# Wealth product site; a regular expression, so its dots match any character.
PRODUCT_SITE_PATTERN = "licai.shopmall.test"
# Booking channels that belong to the SMS campaigns.
CAMPAIGN_CHANNELS = ("sms_ai", "h5_sms_ai")
NEGATIVE_RATE = 0.005


@dataclass(frozen=True)
class Campaign:
    task_id: int
    send_day: _dt.date


# The three SMS campaigns: task id and send day.
CAMPAIGNS = (
    Campaign(40117, _dt.date(2026, 7, 6)),
    Campaign(40562, _dt.date(2026, 7, 20)),
    Campaign(41093, _dt.date(2026, 8, 3)),
)
FIRST_CAMPAIGN_TASK = 40117


@dataclass(frozen=True)
class SuppressionPolicy:
    """How a ranked list becomes a contact list (one preset per campaign round)."""

    name: str
    score_cutoff: float
    rank_cap: int
    drop_bookers: str  # "before_as_of" or "not_holdout"
    max_days_since_visit: int | None  # drop accounts not seen within this many days
    require_recent_traffic: bool  # drop accounts without traffic in the region window
    emit_last_visit: bool
    region_days: int = 30
    barred_region: str = BARRED_REGION


ROUND1 = SuppressionPolicy("round1", 0.40, 1_000_000, "before_as_of", 7, True, False)
ROUND2 = SuppressionPolicy("round2", 0.47, 5_000_000, "not_holdout", None, True, True)
ROUND3 = SuppressionPolicy("round3", 0.34, 15_000_000, "not_holdout", None, False, True)


@dataclass(frozen=True)
class ModelSettings:
    trees: int = 200
    depth: int = 5
    step: float = 0.1
    test_fraction: float = 0.05
    seed: int = 42
    extra: dict = field(default_factory=dict)
