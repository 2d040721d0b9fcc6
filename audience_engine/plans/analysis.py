"""Exploratory analyses behind the targeting rules and the key audit.

Each analysis is one or two grouped aggregates over the source tables; none
collects accounts to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.dates import days_before, in_last_days, in_range
from audience_engine.functions.keys import blank_key, normalize_account, with_account
from audience_engine.sources.bookings import readable_bookings
from audience_engine.sources.snapshots import read_lookback, read_snapshot

SPEND_EDGES = (0, 1_000, 5_000, 20_000, 50_000, 200_000)
RESPONSE_EDGES = (0, 10_000, 50_000, 100_000, 400_000, 500_000)


def band_of(col: Column | str, edges) -> Column:
    """Largest edge not above the value; NULL below the first edge or for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for e in sorted(edges, reverse=True):
        cond = c >= F.lit(float(e))
        expr = F.when(cond, F.lit(float(e))) if expr is None else expr.when(cond, F.lit(float(e)))
    return expr


def spend_distribution(totals: DataFrame, edges=SPEND_EDGES, value: str = "order_amt") -> DataFrame:
    """Accounts per band of one-year spend."""
    return (totals.select(band_of(value, edges).alias("band_lo"))
            .groupBy("band_lo").agg(F.count(F.lit(1)).alias("accounts")))


def category_share(profile: DataFrame, dims=("reg_user_type_cd", "user_lv_cd")) -> DataFrame:
    """Share of each code among profiled accounts, per dimension."""
    long = profile.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("code"))
                                              for d in dims])).alias("x")).select("x.*")
    counts = long.groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("accounts"))
    # Each account has one code per dimension, so a dimension's counts sum to all accounts;
    # the window runs over the few grouped rows, not over accounts.
    total = F.sum("accounts").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "code", "accounts", (F.col("accounts") / total).cast("double").alias("share"))


def tag_precision_recall(events: DataFrame, bookings: DataFrame, start, end, kind: str = "app_open") -> DataFrame:
    """Daily precision and recall of an activity signal against same-day bookers."""
    tagged = (with_account(events.where((F.col("kind") == kind) & in_range("dt", start, end)))
              .select("acct", F.col("dt").alias("day")).distinct())
    booked = (readable_bookings(bookings).where(in_range("booked_day", start, end))
              .select("acct", F.col("booked_day").alias("day")).distinct())
    both = (tagged.withColumn("t", F.lit(1))
            .join(booked.withColumn("b", F.lit(1)), ["acct", "day"], "full")
            .groupBy("day").agg(F.count(F.when(F.col("t") == 1, 1)).alias("tagged"),
                                F.count(F.when(F.col("b") == 1, 1)).alias("bookers"),
                                F.count(F.when((F.col("t") == 1) & (F.col("b") == 1), 1)).alias("both")))
    days = both.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(_dt.date.fromisoformat(str(start))), F.lit(_dt.date.fromisoformat(str(end)))))
        .alias("day"))
    out = days.join(both, "day", "left").fillna(0, ["tagged", "bookers", "both"])
    return out.select("day", "tagged", "bookers", "both",
                      F.when(F.col("tagged") > 0, F.col("both") / F.col("tagged")).alias("precision"),
                      F.when(F.col("bookers") > 0, F.col("both") / F.col("bookers")).alias("recall"))


def repeat_and_new_rate(events: DataFrame, as_of, windows=(7, 14, 30), kind: str = "app_open") -> DataFrame:
    """Per window length: active accounts, and the share also active in the window before."""
    longest = 2 * max(windows)
    rows = with_account(read_lookback(events, as_of, longest).where(F.col("kind") == kind))
    flags = rows.groupBy("acct").agg(*[x for w in windows for x in (
        F.max(F.when(in_last_days("dt", as_of, w), 1).otherwise(0)).alias(f"cur{w}"),
        F.max(F.when(in_last_days("dt", as_of, w, end_offset=w), 1).otherwise(0)).alias(f"prev{w}"))])
    sums = flags.agg(*[x for w in windows for x in (
        F.count(F.when(F.col(f"cur{w}") == 1, 1)).alias(f"a{w}"),
        F.count(F.when((F.col(f"cur{w}") == 1) & (F.col(f"prev{w}") == 1), 1)).alias(f"r{w}"))])
    rows_ = ", ".join(f"{w}, a{w}, r{w}" for w in windows)
    long = sums.selectExpr(f"stack({len(windows)}, {rows_}) AS (window_days, active, repeat)")
    return long.select(
        F.col("window_days").cast("int"), F.col("active").cast("bigint"), F.col("repeat").cast("bigint"),
        (F.col("active") - F.col("repeat")).cast("bigint").alias("new"),
        F.when(F.col("active") > 0, F.col("repeat") / F.col("active")).alias("repeat_rate"),
        F.when(F.col("active") > 0, (F.col("active") - F.col("repeat")) / F.col("active")).alias("new_rate"))


def active_weeks(events: DataFrame, as_of, days: int = 91, kind: str = "app_open") -> DataFrame:
    """Distinct Monday-started weeks with activity, per account."""
    rows = with_account(read_lookback(events, as_of, days).where(F.col("kind") == kind))
    weeks = rows.select("acct", F.date_trunc("week", F.col("dt")).alias("wk")).distinct()
    return weeks.groupBy("acct").agg(F.count(F.lit(1)).cast("int").alias("active_weeks"))


def tag_combinations(catalog: DataFrame, truth: DataFrame, names) -> DataFrame:
    """Size and holdout booking rate of each observed set of tags.

    Each account holds at most ``len(names)`` tags, so collecting them per
    account is bounded.
    """
    combos = (catalog.where(F.col("tag").isin(list(names))).groupBy("acct")
              .agg(F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("combination")))
    booked = truth.select("acct").distinct().withColumn("booked", F.lit(1))
    agg = (combos.join(booked, "acct", "left").groupBy("combination")
           .agg(F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("booked") == 1, 1)).alias("bookers")))
    return agg.withColumn("booking_rate", F.col("bookers") / F.col("accounts"))


def feature_response(values: dict[str, DataFrame], bookings: DataFrame, as_of, days: int = 60,
                     edges=RESPONSE_EDGES) -> DataFrame:
    """Booking rate per band of each feature. ``values`` maps a name to ``(acct, value)``."""
    booked = (readable_bookings(bookings)
              .where(in_range("booked_day", as_of, _dt.date.fromisoformat(str(as_of)) + _dt.timedelta(days=days - 1)))
              .select("acct").distinct().withColumn("booked", F.lit(1)))
    out = None
    for name, df in values.items():
        part = df.select("acct", F.lit(name).alias("feature"), band_of(F.col(df.columns[1]), edges).alias("band_lo"))
        out = part if out is None else out.unionByName(part)
    agg = (out.join(booked, "acct", "left").groupBy("feature", "band_lo")
           .agg(F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("booked") == 1, 1)).alias("bookers")))
    return agg.withColumn("rate", F.col("bookers") / F.col("accounts"))


def expand_links(bookings: DataFrame, profiles: DataFrame, lines: DataFrame, as_of, hops: int = 2) -> DataFrame:
    """Spread from bookers' contact tokens to accounts and their order contacts.

    A fixed number of rounds, each a join against the previous round's new
    tokens and an anti join against everything already reached.
    """
    snap = (with_account(read_snapshot(profiles, as_of)).where(F.col("contact_token").isNotNull())
            .select("acct", "contact_token").distinct())
    order_tokens = with_account(lines.where(F.col("contact_token").isNotNull())).select("acct", "contact_token")
    frontier = bookings.where(F.col("contact_token").isNotNull()).select("contact_token").distinct()
    seen_tokens = frontier
    reached = None
    for hop in range(1, hops + 1):
        accts = snap.join(frontier, "contact_token", "left_semi").select("acct").distinct()
        if reached is not None:
            accts = accts.join(reached.select("acct"), "acct", "left_anti")
        part = accts.withColumn("hop", F.lit(hop))
        reached = part if reached is None else reached.unionByName(part)
        if hop < hops:
            frontier = (order_tokens.join(accts, "acct", "left_semi").select("contact_token").distinct()
                        .join(seen_tokens, "contact_token", "left_anti"))
            seen_tokens = seen_tokens.unionByName(frontier)
    return reached


AUDITED_TABLES = ("profiles", "order_lines", "payments", "traffic", "finance_events", "holdings", "fin_trades",
                  "bookings", "sms_sends", "sms_clicks")


def key_audit(name: str, df: DataFrame) -> DataFrame:
    """Rows, blank keys, accounts and raw spellings of one table.

    Rows first collapse per raw spelling, so the distinct-account count runs
    over spellings rather than rows and a hot account is pre-aggregated.
    """
    per_spelling = df.groupBy("raw_acct").agg(F.count(F.lit(1)).alias("n"))
    blank = blank_key("raw_acct")
    return per_spelling.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blank_keys"),
        F.count_distinct(F.when(~blank, normalize_account("raw_acct"))).alias("accounts"),
        F.count(F.when(~blank, 1)).alias("spellings"),
    ).select(F.lit(name).alias("table_name"), "*")


def key_spelling_audit(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = key_audit(name, df.select("raw_acct"))
        out = part if out is None else out.unionByName(part)
    return out


def blank_key_rows(df: DataFrame) -> DataFrame:
    """The rows of a source whose key is NULL or blank, for review."""
    return df.where(blank_key("raw_acct"))


# --------------------------------------------------------------------------- oracle SQL

_A = "lower(trim(raw_acct, ' '))"

KEY_SPELLING_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {_A} IS NULL OR length({_A}) = 0) AS BIGINT) AS blank_keys,
  CAST(count(DISTINCT CASE WHEN length({_A}) > 0 THEN {_A} END) AS BIGINT) AS accounts,
  CAST(count(DISTINCT CASE WHEN length({_A}) > 0 THEN raw_acct END) AS BIGINT) AS spellings
FROM {t}""" for t in AUDITED_TABLES)

ACTIVE_WEEKS_SQL = f"""
SELECT {_A} AS acct, CAST(count(DISTINCT date_trunc('week', dt)) AS INT) AS active_weeks FROM finance_events
WHERE kind = 'app_open' AND dt BETWEEN DATE '2026-07-01' - 91 AND DATE '2026-06-30' AND length({_A}) > 0 GROUP BY 1
"""

REPEAT_AND_NEW_RATE_SQL = " UNION ALL ".join(f"""
SELECT {w} AS window_days, CAST(count(*) AS BIGINT) AS active, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS repeat,
  CAST(count(*) FILTER (WHERE NOT p) AS BIGINT) AS new,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE p) / count(*) END AS repeat_rate,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT p) / count(*) END AS new_rate
FROM (SELECT {_A} AS acct, bool_or(dt BETWEEN DATE '2026-07-01' - {2 * w} AND DATE '2026-07-01' - {w + 1}) AS p
      FROM finance_events WHERE kind = 'app_open' AND length({_A}) > 0
        AND dt BETWEEN DATE '2026-07-01' - {2 * w} AND DATE '2026-06-30'
      GROUP BY 1 HAVING bool_or(dt BETWEEN DATE '2026-07-01' - {w} AND DATE '2026-06-30'))""" for w in (7, 14, 30))

TAG_PRECISION_RECALL_SQL = f"""
WITH {{bk}},
d AS (SELECT unnest(range(DATE '2026-06-01', DATE '2026-08-01', INTERVAL 1 DAY))::DATE AS day),
t AS (SELECT DISTINCT {_A} AS acct, dt AS day FROM finance_events WHERE kind = 'app_open' AND length({_A}) > 0),
bb AS (SELECT DISTINCT acct, booked_day AS day FROM b)
SELECT d.day,
  CAST((SELECT count(*) FROM t WHERE t.day = d.day) AS BIGINT) AS tagged,
  CAST((SELECT count(*) FROM bb WHERE bb.day = d.day) AS BIGINT) AS bookers,
  CAST((SELECT count(*) FROM t JOIN bb ON t.acct = bb.acct AND t.day = bb.day WHERE t.day = d.day) AS BIGINT) AS "both",
  CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall
FROM d
"""


def _tpr_sql() -> str:
    from audience_engine.plans.population import BOOKINGS_CTE
    base = TAG_PRECISION_RECALL_SQL.replace("{bk}", BOOKINGS_CTE)
    return (f'SELECT day, tagged, bookers, "both", CASE WHEN tagged > 0 THEN "both" / tagged END AS precision, '
            f'CASE WHEN bookers > 0 THEN "both" / bookers END AS recall FROM ({base})')


TAG_PRECISION_RECALL_SQL = _tpr_sql()

EXPAND_CONTACT_LINKS_SQL = f"""
WITH snap AS (SELECT DISTINCT {_A} AS acct, contact_token FROM profiles
              WHERE dt = DATE '2026-06-30' AND length({_A}) > 0 AND contact_token IS NOT NULL),
t0 AS (SELECT DISTINCT contact_token FROM bookings WHERE contact_token IS NOT NULL),
a1 AS (SELECT DISTINCT acct FROM snap WHERE contact_token IN (SELECT contact_token FROM t0)),
t1 AS (SELECT DISTINCT contact_token FROM order_lines
       WHERE contact_token IS NOT NULL AND {_A} IN (SELECT acct FROM a1)
         AND contact_token NOT IN (SELECT contact_token FROM t0)),
a2 AS (SELECT DISTINCT acct FROM snap WHERE contact_token IN (SELECT contact_token FROM t1)
       AND acct NOT IN (SELECT acct FROM a1))
SELECT acct, 1 AS hop FROM a1 UNION ALL SELECT acct, 2 FROM a2
"""
