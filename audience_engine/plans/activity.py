"""A year of active days per account and kind of event, kept as one text of ones and zeros.

The i-th character tells whether the account was active i days before ``as_of``,
so the first n characters answer any question about the last n days without
reading events again. A new day goes in front and the oldest one drops out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import day
from audience_engine.functions.keys import with_account
from audience_engine.sources.daily import stored_daily
from audience_engine.sources.snapshots import read_lookback

DAYS = 365
# Days in one whole number while the text is put together.
WORD = 60
WIDENING_KINDS = ("app_open", "login", "stock_click", "wealth_click", "web_view", "wealth_search", "campaign_click")
WIDENING_DAYS = (7, 15, 30, 60, 90, 180, 365)


def _described(history: DataFrame, as_of) -> DataFrame:
    """Add what the history says at a glance; rows without an active day drop out."""
    latest = F.instr("history", "1")
    return history.where(latest > 0).select(
        "acct", "kind", "history", F.length(F.regexp_replace("history", "0", "")).alias("active_days"),
        F.date_sub(F.lit(day(as_of)), latest).alias("last_day"))


def _active(events: DataFrame, as_of, days: int) -> DataFrame:
    return with_account(read_lookback(events, as_of, days).where(F.col("kind").isNotNull()))


def build_history(events: DataFrame, as_of, days: int = DAYS) -> DataFrame:
    """``acct, kind, history, active_days, last_day`` from one scan of the events.

    Days are gathered as bits of a few whole numbers, so each task sends one
    short row per account and kind, however many events an account has.
    """
    ago = F.datediff(F.lit(day(as_of)), "dt") - 1
    words = [F.bit_or(F.when(F.floor(ago / WORD) == w, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(ago, F.lit(WORD))))
                      .otherwise(F.lit(0).cast("bigint"))).alias(f"w{w}") for w in range(-(-days // WORD))]
    text = F.concat(*[F.reverse(F.lpad(F.bin(f"w{w}"), WORD, "0")) for w in range(len(words))])
    found = _active(events, as_of, days).groupBy("acct", "kind").agg(*words)
    return _described(found.select("acct", "kind", F.substring(text, 1, days).alias("history")), as_of)


def next_day(history: DataFrame, events: DataFrame, as_of, days: int = DAYS) -> DataFrame:
    """The history of ``as_of`` from that of the day before and the events of that day alone."""
    today = _active(events, as_of, 1).select("acct", "kind", F.lit("1").alias("today")).distinct()
    older = history.select("acct", "kind", F.substring("history", 1, days - 1).alias("older"))
    return _described(older.join(today, ["acct", "kind"], "full").select(
        "acct", "kind", F.concat(F.coalesce("today", F.lit("0")), F.coalesce("older", F.lit("0" * (days - 1))))
        .alias("history")), as_of)


def stored_history(events: DataFrame, folder: str, as_of, days: int = DAYS) -> DataFrame:
    """The history of ``as_of``, kept under ``folder`` with one table per day.

    If the table of the day before is there, only the new day's events are read.
    A day that is added again replaces its own table, which changes nothing. To
    take in rows that reached an older day's partition late, delete the tables
    since then or use another folder.
    """
    return stored_daily(events.sparkSession, folder, as_of, lambda: build_history(events, as_of, days),
                        lambda before: next_day(before, events, as_of, days))


def active_within(days: int) -> Column:
    """Whether a history has an active day among the last ``days``."""
    return F.instr(F.substring("history", 1, days), "1") > 0


def tag_widening(history: DataFrame, contacts: DataFrame, truth: DataFrame, kinds=WIDENING_KINDS,
                 windows=WIDENING_DAYS) -> DataFrame:
    """What each wider window of a behavioural tag would add to a list, and how many of those booked.

    The latest active day decides which window an account enters first, so each
    account of the list is looked at once per kind.
    """
    spark = contacts.sparkSession
    enters = F.coalesce(*[F.when(active_within(n), n) for n in sorted(windows)])
    booked = truth.select("acct").distinct().withColumn("booked", F.lit(1))
    gained = (history.where(F.col("kind").isin(*kinds)).join(contacts.select("acct").distinct(), "acct", "left_semi")
              .join(booked, "acct", "left").groupBy("kind", enters.alias("days"))
              .agg(F.count("*").alias("gained"), F.count("booked").alias("gained_bookers")))
    # One row per kind and window, a few dozen whatever the data.
    grid = spark.createDataFrame([(k, n) for k in kinds for n in windows], "kind string, days int")
    wider = gained.select("kind", F.col("days").alias("entered"), F.col("gained").alias("had"))
    accounts = (grid.join(F.broadcast(wider), "kind").where("entered <= days").groupBy("kind", "days")
                .agg(F.sum("had").alias("accounts")))
    return (grid.join(accounts, ["kind", "days"], "left").join(gained, ["kind", "days"], "left")
            .fillna(0, ["accounts", "gained", "gained_bookers"])
            .select("kind", "days", "accounts", "gained", "gained_bookers",
                    F.when(F.col("gained") > 0, F.col("gained_bookers") / F.col("gained")).alias("gained_rate")))


_ACCT = "lower(trim(raw_acct, ' '))"

ACTIVITY_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT {_ACCT} AS acct, kind, dt FROM finance_events
  WHERE length({_ACCT}) > 0 AND kind IS NOT NULL AND dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30'),
k AS (SELECT acct, kind, list(dt) AS days, count(*) AS n, max(dt) AS last_day FROM e GROUP BY acct, kind)
SELECT acct, kind, array_to_string(list_transform(range(1, 366), lambda i:
    CASE WHEN list_contains(days, DATE '2026-07-01' - CAST(i AS INT)) THEN '1' ELSE '0' END), '') AS history,
  CAST(n AS INT) AS active_days, last_day FROM k
"""


def tag_widening_sql(contacts_sql: str, truth_sql: str) -> str:
    """The same report from the events themselves."""
    return f"""
WITH c AS (SELECT DISTINCT acct FROM ({contacts_sql})), t AS (SELECT DISTINCT acct FROM ({truth_sql})),
e AS (SELECT {_ACCT} AS acct, kind, min(DATE '2026-07-01' - dt) AS ago FROM finance_events
      WHERE dt BETWEEN DATE '2026-07-01' - 365 AND DATE '2026-06-30' GROUP BY ALL),
l AS (SELECT e.*, acct IN (SELECT acct FROM t) AS booked FROM e WHERE acct IN (SELECT acct FROM c)),
k(kind) AS (VALUES {", ".join(f"('{k}')" for k in WIDENING_KINDS)}),
w(days, shorter) AS (VALUES {", ".join(f"({n}, {s})" for s, n in zip((0, *WIDENING_DAYS), WIDENING_DAYS))}),
r AS (SELECT k.kind, w.days, count(*) FILTER (WHERE ago <= days) AS accounts,
        count(*) FILTER (WHERE ago > shorter AND ago <= days) AS gained,
        count(*) FILTER (WHERE ago > shorter AND ago <= days AND booked) AS gained_bookers
      FROM k CROSS JOIN w LEFT JOIN l ON l.kind = k.kind GROUP BY ALL)
SELECT kind, CAST(days AS INT) AS days, accounts, gained, gained_bookers,
  CASE WHEN gained > 0 THEN gained_bookers / gained END AS gained_rate FROM r
"""
