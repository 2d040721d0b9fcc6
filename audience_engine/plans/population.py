"""Who may be scored and trained on.

All sets are keyed by the normalised account. Order lines are reduced to one
row per account before they meet the profile snapshot, so the hot wholesale
account costs one partial aggregate per map task, not a skewed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import days_since, in_last_days, in_range
from audience_engine.functions.draws import uniform_draw
from audience_engine.functions.keys import with_account
from audience_engine.functions.predicates import enterprise_order
from audience_engine.settings import HOLDOUT_DAYS, LABEL_END, NEGATIVE_RATE
from audience_engine.sources.bookings import readable_bookings
from audience_engine.sources.snapshots import read_snapshot

# Registration type and member level of enterprise accounts; the registration
# source they sign up through.
ENTERPRISE_REG_TYPE = 9
ENTERPRISE_LEVEL = 90
ENTERPRISE_SOURCE = "enterprise_portal"
MAX_DAYS_SINCE_ORDER = 180
BUYER_WINDOW = 365


def _profile_flags(profiles: DataFrame, as_of) -> DataFrame:
    snap = with_account(read_snapshot(profiles, as_of))
    is_ent = ((F.col("reg_user_type_cd") == ENTERPRISE_REG_TYPE) | (F.col("user_lv_cd") == ENTERPRISE_LEVEL)
              | (F.lower(F.trim("reg_source")) == ENTERPRISE_SOURCE))
    return snap.groupBy("acct").agg(
        F.max(F.when(is_ent, 1).otherwise(0)).alias("ent_profile"),
        F.coalesce(F.min(days_since(as_of, "last_order_ts")), F.lit(-1)).cast("int").alias("last_ord_days"),
    )


def _recent_buyers(lines: DataFrame, as_of, days: int = BUYER_WINDOW) -> DataFrame:
    """Accounts with any order line (valid or not) whose order day and load day are in the window."""
    rows = with_account(lines.where(in_last_days("order_date", as_of, days) & in_last_days("dt", as_of, days)))
    return rows.groupBy("acct").agg(F.max(enterprise_order("order_flags")).alias("ent_orders"))


def personal_accounts(profiles: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Snapshot accounts that no enterprise rule marks."""
    flags = _profile_flags(profiles, as_of).where(F.col("ent_profile") == 0)
    ent_buyers = _recent_buyers(lines, as_of).where(F.col("ent_orders") == 1)
    return flags.join(ent_buyers, "acct", "left_anti").select("acct")


PERSONAL_ACCOUNTS_SQL = """
WITH snap AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM profiles
  WHERE dt = DATE '2026-06-30' AND length(lower(trim(raw_acct, ' '))) > 0
), ent AS (
  SELECT acct FROM snap WHERE reg_user_type_cd = 9 OR user_lv_cd = 90 OR lower(trim(reg_source, ' ')) = 'enterprise_portal'
  UNION
  SELECT lower(trim(raw_acct, ' ')) FROM order_lines
  WHERE order_date BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30'
    AND dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30'
    AND substr(order_flags, 40, 1) IN ('1','2','3','4','5','6','7')
)
SELECT DISTINCT acct FROM snap WHERE acct NOT IN (SELECT acct FROM ent WHERE acct IS NOT NULL)
"""


def eligible_population(profiles: DataFrame, lines: DataFrame, as_of,
                        max_days_since_order: int = MAX_DAYS_SINCE_ORDER) -> DataFrame:
    """Personal accounts that bought in the last year, last order at most 180 days ago.

    An unknown last order (-1) passes the test, as the collapsed profile
    assigns -1 before the comparison.
    """
    flags = _profile_flags(profiles, as_of)
    buyers = _recent_buyers(lines, as_of)
    return (flags.join(buyers, "acct", "inner")
            .where((F.col("ent_profile") == 0) & (F.col("ent_orders") == 0)
                   & (F.col("last_ord_days") <= max_days_since_order))
            .select("acct", "last_ord_days"))


ELIGIBLE_POPULATION_SQL = """
WITH snap AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, * FROM profiles
  WHERE dt = DATE '2026-06-30' AND length(lower(trim(raw_acct, ' '))) > 0
), prof AS (
  SELECT acct,
    max(CASE WHEN reg_user_type_cd = 9 OR user_lv_cd = 90 OR lower(trim(reg_source, ' ')) = 'enterprise_portal' THEN 1 ELSE 0 END) AS ent,
    CAST(coalesce(min(DATE '2026-07-01' - CAST(last_order_ts AS DATE)), -1) AS INT) AS last_ord_days
  FROM snap GROUP BY acct
), buy AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct,
    max(CASE WHEN substr(order_flags, 40, 1) IN ('1','2','3','4','5','6','7') THEN 1 ELSE 0 END) AS ent
  FROM order_lines
  WHERE order_date BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30'
    AND dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30'
    AND length(lower(trim(raw_acct, ' '))) > 0
  GROUP BY 1
)
SELECT p.acct, p.last_ord_days FROM prof p JOIN buy b ON p.acct = b.acct
WHERE p.ent = 0 AND b.ent = 0 AND p.last_ord_days <= 180
"""

# --------------------------------------------------------------------------- bookings

BOOKINGS_CTE = """
bk AS (
  SELECT lower(trim(raw_acct, ' ')) AS acct, channel,
         CAST(try_strptime(substr(booked_ts, 1, 10), '%Y-%m-%d') AS DATE) AS booked_day
  FROM bookings
), b AS (SELECT * FROM bk WHERE length(acct) > 0 AND booked_day IS NOT NULL)
"""


def latest_booking(bookings: DataFrame, until=None) -> DataFrame:
    """Each account's latest readable booking day and its number of readable rows."""
    rows = readable_bookings(bookings)
    if until is not None:
        rows = rows.where(F.col("booked_day") <= F.lit(until))
    return rows.groupBy("acct").agg(F.max("booked_day").alias("latest_day"), F.count(F.lit(1)).alias("bookings"))


LATEST_BOOKING_SQL = f"""
WITH {BOOKINGS_CTE}
SELECT acct, max(booked_day) AS latest_day, CAST(count(*) AS BIGINT) AS bookings FROM b GROUP BY acct
"""


def holdout_truth(bookings: DataFrame, start, end) -> DataFrame:
    """Distinct (account, booking day) with ``start <= day < end``: the backtest truth."""
    rows = readable_bookings(bookings)
    return (rows.where((F.col("booked_day") >= F.lit(start)) & (F.col("booked_day") < F.lit(end)))
            .select("acct", "booked_day").distinct())


HOLDOUT_TRUTH_SQL = f"""
WITH {BOOKINGS_CTE}
SELECT DISTINCT acct, booked_day FROM b WHERE booked_day >= DATE '2026-07-02' AND booked_day < DATE '2026-07-04'
"""


def exclude_holdout(bookers: DataFrame, days: Sequence, col: str = "latest_day") -> DataFrame:
    """Bookers whose latest booking is not on a holdout day."""
    return bookers.where(~F.col(col).isin(list(days)))


def scoring_population(eligible: DataFrame, bookings: DataFrame, holdout_days=HOLDOUT_DAYS,
                       label_end=LABEL_END) -> DataFrame:
    """Eligible accounts minus known bookers; holdout bookers stay for the backtests."""
    known = exclude_holdout(latest_booking(bookings, until=label_end), holdout_days)
    return eligible.select("acct").join(known.select("acct"), "acct", "left_anti")


SCORING_POPULATION_SQL = f"""
WITH {BOOKINGS_CTE}, elig AS ({ELIGIBLE_POPULATION_SQL}),
lat AS (SELECT acct, max(booked_day) d FROM b WHERE booked_day <= DATE '2026-07-03' GROUP BY acct)
SELECT e.acct FROM elig e
WHERE e.acct NOT IN (SELECT acct FROM lat WHERE d NOT IN (DATE '2026-07-02', DATE '2026-07-03'))
"""


def training_set(eligible: DataFrame, bookings: DataFrame, holdout_days=HOLDOUT_DAYS, label_end=LABEL_END,
                 neg_rate: float = NEGATIVE_RATE, seed: int | str = 0) -> DataFrame:
    """Label 1: eligible bookers outside the holdout; label 0: a sample of never-bookers.

    A holdout booker (latest booking on a holdout day) is in neither class.
    """
    latest = latest_booking(bookings, until=label_end)
    elig = eligible.select("acct")
    positives = (elig.join(exclude_holdout(latest, holdout_days).select("acct"), "acct", "left_semi")
                 .withColumn("label", F.lit(1)))
    negatives = (elig.join(latest.select("acct"), "acct", "left_anti")
                 .where(uniform_draw(f"negative:{seed}") < F.lit(float(neg_rate)))
                 .withColumn("label", F.lit(0)))
    return positives.unionByName(negatives)
