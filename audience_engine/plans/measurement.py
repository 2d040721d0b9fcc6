"""Backtests and campaign measurement.

Backtests check a list or an audience against the truth set of holdout-day
bookers; campaign reports follow each campaign's recipients into bookings in
the three days from the send. Each report is one grouped aggregate over a
long-form membership table, so adding an arm or a tag adds no scan.

Counts are reported separately as recipients, converters (accounts) and
bookings (rows), never mixed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.dates import booking_day
from audience_engine.functions.keys import normalize_account, with_account
from audience_engine.settings import CAMPAIGN_CHANNELS, CAMPAIGNS, Campaign
from audience_engine.sources.bookings import readable_bookings

ATTRIBUTION_DAYS = 3


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def _booked_accounts(truth: DataFrame) -> DataFrame:
    return truth.select("acct").distinct().withColumn("booked", F.lit(1))


def _stack(df: DataFrame, key_type: str, rows: list[tuple]) -> DataFrame:
    """Turn one wide row into one row per key: ``rows`` = [(key, size_column, bookers_column)]."""
    exprs = []
    for key, *cols in rows:
        lit = f"CAST({key!r} AS {key_type})"
        exprs.append(", ".join([lit, *cols]))
    return df.selectExpr(f"stack({len(rows)}, {', '.join(exprs)})")


def bucket_response(ranked: DataFrame) -> DataFrame:
    """Site visitors in total (``group_no`` NULL, also for an empty list) and per score quintile."""
    groups = (ranked.groupBy(F.col("group_no").cast("int"))
              .agg(F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("is_visitor") == 1, 1)).alias("visitors"))
              .toDF("group_no", "accounts", "visitors"))
    total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accounts", "visitors")])
    return groups.unionByName(total.withColumn("group_no", F.lit(None).cast("int")))


def recall_at_k(truth: DataFrame, stages: dict[str, DataFrame], k: int) -> DataFrame:
    """Per stage and holdout day: distinct bookers and those ranked within ``k``.

    ``stages`` maps a stage name to ``(acct, rank)``.
    """
    out = None
    for stage, ranks in stages.items():
        part = (truth.join(ranks.select("acct", F.col(ranks.columns[1]).alias("rank")), "acct", "left")
                .groupBy("booked_day")
                .agg(F.count(F.lit(1)).alias("bookers"), F.count(F.when(F.col("rank") <= k, 1)).alias("hits"))
                .select(F.lit(stage).alias("stage"), "booked_day", "bookers", "hits"))
        out = part if out is None else out.unionByName(part)
    return out


def tag_backtest(contacts: DataFrame, catalog: DataFrame, truth: DataFrame, names) -> DataFrame:
    """Per tag: listed accounts carrying it, and those with a holdout booking."""
    listed = catalog.where(F.col("tag").isin(list(names))).join(contacts.select("acct"), "acct", "left_semi")
    wide = (listed.groupBy("acct").agg(*[F.max(F.when(F.col("tag") == n, 1).otherwise(0)).alias(n) for n in names])
            .join(_booked_accounts(truth), "acct", "left"))
    sums = wide.agg(*[x for n in names for x in (
        F.coalesce(F.sum(n), F.lit(0)).alias(f"s_{n}"),
        F.coalesce(F.sum(F.when(F.col("booked") == 1, F.col(n))), F.lit(0)).alias(f"b_{n}"))])
    rows = [(n, f"CAST(s_{n} AS BIGINT)", f"CAST(b_{n} AS BIGINT)") for n in names]
    stacked = _stack(sums, "STRING", rows)
    return stacked.toDF("tag", "size", "bookers")


def threshold_backtest(contacts: DataFrame, values: DataFrame, truth: DataFrame, thresholds,
                       value: str = "peak") -> DataFrame:
    """Per threshold: listed accounts whose value exceeds it, and their bookers."""
    listed = (contacts.select("acct").distinct().join(values.select("acct", value), "acct", "inner")
              .join(_booked_accounts(truth), "acct", "left"))
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col(value) > F.lit(float(t))
        aggs += [F.count(F.when(above, 1)).alias(f"s{i}"), F.count(F.when(above & (F.col("booked") == 1), 1)).alias(f"b{i}")]
    rows = [(float(t), f"s{i}", f"b{i}") for i, t in enumerate(thresholds)]
    stacked = _stack(listed.agg(*aggs), "DOUBLE", rows)
    return stacked.toDF("threshold", "size", "bookers")


def audience_backtest(arms: dict[str, DataFrame], truth: DataFrame) -> DataFrame:
    """Per arm: its size and its accounts with a holdout booking."""
    names = list(arms)
    long = None
    for name, df in arms.items():
        part = df.select("acct").distinct().withColumn("arm", F.lit(name))
        long = part if long is None else long.unionByName(part)
    joined = long.join(_booked_accounts(truth), "acct", "left")
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.count(F.when(F.col("arm") == n, 1)).alias(f"s{i}"),
                 F.count(F.when((F.col("arm") == n) & (F.col("booked") == 1), 1)).alias(f"b{i}")]
    rows = [(n, f"s{i}", f"b{i}") for i, n in enumerate(names)]
    stacked = _stack(joined.agg(*aggs), "STRING", rows)
    return stacked.toDF("arm", "size", "bookers")


def tier_backtest(contacts: DataFrame, catalog: DataFrame, audience: DataFrame, truth: DataFrame,
                  parts: dict[str, tuple], tiers: list[str], days) -> DataFrame:
    """Size and bookers per holdout day of each part of a list, and of the whole audience.

    ``parts`` maps a name to ``(tags, greatest idx or None)``. The last row,
    ``audience``, unites the parts named in ``tiers``; the accounts that
    ``audience`` holds beyond them were drawn to explore and are counted apart.
    """
    def holds(names, most):
        tagged = F.col("tag").isin(list(names))
        return tagged if most is None else tagged & (F.col("idx") <= most)

    names = [*parts, "audience"]
    flags = (contacts.select("acct", "idx").join(catalog, "acct").groupBy("acct")
             .agg(*[F.max(F.when(holds(*part), 1).otherwise(0)).alias(name) for name, part in parts.items()])
             .withColumn("audience", F.greatest(*tiers)))
    booked = truth.groupBy("acct").agg(*[F.max(F.when(F.col("booked_day") == day, 1).otherwise(0)).alias(f"day{i}")
                                         for i, day in enumerate(days, 1)])
    per = (flags.join(audience.select("acct").distinct().withColumn("sent", F.lit(1)), "acct", "full")
           .join(booked, "acct", "left").fillna(0)
           .withColumn("explored", F.when((F.col("sent") == 1) & (F.col("audience") == 0), 1).otherwise(0)))

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    sums = per.agg(*[total(n).alias(n) for n in names],
                   *[total(F.col(n) * F.col(f"day{i}")).alias(f"{n}_{i}") for n in names for i in (1, 2)],
                   total("explored").alias("explored"),
                   total(F.col("explored") * F.greatest("day1", "day2")).alias("explored_bookers"))
    none = F.lit(0).cast("bigint")
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("part"), F.col(n).alias("size"), F.col(f"{n}_1").alias("day1_bookers"),
        F.col(f"{n}_2").alias("day2_bookers"), (F.col("explored") if n == "audience" else none).alias("explored"),
        (F.col("explored_bookers") if n == "audience" else none).alias("explored_bookers")) for n in names])))


def model_gains(bucketed: DataFrame, truth: DataFrame) -> DataFrame:
    """Per score bucket: accounts, bookers, share of all bookers captured so far, and lift over the average."""
    counts = (bucketed.join(_booked_accounts(truth), "acct", "left").groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("accounts"), F.count("booked").alias("bookers")))
    every, so_far = Window.partitionBy(), Window.orderBy("bucket")  # over one row per bucket
    bookers = F.sum("bookers").over(every)
    return counts.select("bucket", "accounts", "bookers",
                         _ratio(F.sum("bookers").over(so_far), bookers).alias("capture"),
                         _ratio(F.col("bookers") / F.col("accounts") * F.sum("accounts").over(every), bookers)
                         .alias("lift"))


def audience_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Size of ``a`` and how many of its accounts are in ``b``."""
    joined = (a.select("acct").distinct()
              .join(b.select("acct").distinct().withColumn("_in", F.lit(1)), "acct", "left"))
    agg = joined.agg(F.count(F.lit(1)).alias("size_a"), F.count(F.when(F.col("_in") == 1, 1)).alias("in_b"))
    return agg.select("size_a", "in_b", _ratio(F.col("in_b"), F.col("size_a")).alias("share"))


# --------------------------------------------------------------------------- campaigns

def send_day_of(campaigns) -> Column:
    expr = None
    for c in campaigns:
        expr = (F.when(F.col("task_id") == c.task_id, F.lit(c.send_day)) if expr is None
                else expr.when(F.col("task_id") == c.task_id, F.lit(c.send_day)))
    return expr


def recipients(sends: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """``(task_id, send_day, acct, delivered)`` for each campaign's send-day rows, one per account."""
    rows = with_account(sends.where(F.col("task_id").isin([c.task_id for c in campaigns])))
    rows = rows.withColumn("send_day", send_day_of(campaigns)).where(F.col("dt") == F.col("send_day"))
    return rows.groupBy("task_id", "send_day", "acct").agg(
        F.max(F.when(F.col("status") == 1, 1).otherwise(0)).alias("delivered"))


def _within(day_col: str, days: int = ATTRIBUTION_DAYS) -> Column:
    return F.col(day_col).between(F.col("send_day"), F.date_add(F.col("send_day"), days - 1))


def _bookings_of(recips: DataFrame, bookings: DataFrame, channels) -> DataFrame:
    """Per (campaign, account): bookings from the send day through two days later."""
    b = readable_bookings(bookings).withColumnRenamed("acct", "b_acct")
    joined = recips.select("task_id", "send_day", "acct").join(
        b, (F.col("acct") == F.col("b_acct")) & _within("booked_day"), "inner")
    return joined.groupBy("task_id", "acct").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count(F.when(F.col("channel").isin(list(channels)), 1)).alias("n_channel"))


def _every_campaign(counts: DataFrame, campaigns) -> DataFrame:
    """``counts`` with a row of zeros for each campaign that has none."""
    listed = counts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c.task_id).cast("bigint").alias("task_id"), F.lit(c.send_day).alias("send_day"))
        for c in campaigns])))
    keys = [k for k in listed.columns if k in counts.columns]
    return listed.select(*keys).join(counts, keys, "left").fillna(0)


def _conversion_counts(recips: DataFrame, bookings: DataFrame, channels, keys=("task_id",)) -> DataFrame:
    per = recips.join(_bookings_of(recips, bookings, channels), ["task_id", "acct"], "left")
    return per.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count(F.when(F.col("n_bookings") > 0, 1)).alias("converters"),
        F.coalesce(F.sum("n_bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("n_channel"), F.lit(0)).cast("bigint").alias("channel_bookings"))


def campaign_conversions(sends: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS,
                         channels=CAMPAIGN_CHANNELS, delivered_only: bool = False) -> DataFrame:
    """Per campaign: recipients, converters, their bookings and channel bookings."""
    recips = recipients(sends, campaigns)
    if delivered_only:
        recips = recips.where(F.col("delivered") == 1)
    counts = _conversion_counts(recips, bookings, channels, ("task_id", "send_day"))
    return _every_campaign(counts, campaigns).select(
        "task_id", "send_day", "recipients", "converters", "bookings", "channel_bookings")


def segment_conversions(sends: DataFrame, bookings: DataFrame, events: DataFrame, campaigns=CAMPAIGNS,
                        channels=CAMPAIGN_CHANNELS, kind: str = "app_open", days: int = 7) -> DataFrame:
    """The same counts for recipients active in the app in the week before the send."""
    recips = recipients(sends, campaigns)
    lo = min(c.send_day for c in campaigns) - _dt.timedelta(days=days)
    hi = max(c.send_day for c in campaigns) - _dt.timedelta(days=1)
    active = (with_account(events.where((F.col("kind") == kind) & F.col("dt").between(F.lit(lo), F.lit(hi))))
              .select(F.col("acct").alias("a_acct"), F.col("dt").alias("a_dt")).distinct())
    seg = recips.join(active, (F.col("acct") == F.col("a_acct"))
                      & F.col("a_dt").between(F.date_sub(F.col("send_day"), days), F.date_sub(F.col("send_day"), 1)),
                      "left_semi")
    return _every_campaign(_conversion_counts(seg, bookings, channels), campaigns).select(
        "task_id", "recipients", "converters", "bookings", "channel_bookings")


def repeat_conversions(sends: DataFrame, bookings: DataFrame, a: int, b: int, campaigns=CAMPAIGNS,
                       channels=CAMPAIGN_CHANNELS) -> DataFrame:
    """Conversions, in campaign ``b``'s window, of accounts messaged in both ``a`` and ``b``."""
    recips = recipients(sends, campaigns)
    first = recips.where(F.col("task_id") == a).select("acct")
    both = recips.where(F.col("task_id") == b).join(first, "acct", "left_semi")
    counts = _conversion_counts(both, bookings, channels, keys=())
    return counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("recipients", "converters", "bookings", "channel_bookings")])


def window_conversions(sends: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """Per campaign: delivered recipients and their bookings in the three-day window."""
    delivered = recipients(sends, campaigns).where(F.col("delivered") == 1)
    counts = _every_campaign(_conversion_counts(delivered, bookings, CAMPAIGN_CHANNELS), campaigns)
    return counts.select("task_id", F.col("recipients").alias("delivered"), "converters", "bookings")


def _window_tasks(day_col, campaigns) -> Column:
    """Array of campaign ids whose attribution window contains the day."""
    items = [F.when(day_col.between(F.lit(c.send_day), F.lit(c.send_day + _dt.timedelta(days=ATTRIBUTION_DAYS - 1))),
                    F.lit(c.task_id)) for c in campaigns]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def funnel_events(sends: DataFrame, clicks: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """One flag row per event, for streams or tables alike."""
    key = normalize_account("raw_acct")
    s = (sends.where(F.col("task_id").isin([c.task_id for c in campaigns]))
         .where(F.col("dt") == send_day_of(campaigns))
         .select("task_id", key.alias("acct"), F.lit(1).alias("targeted"),
                 F.when(F.col("status") == 1, 1).otherwise(0).alias("delivered"),
                 F.lit(0).alias("clicked"), F.lit(0).alias("booked")))
    ck_day = F.to_date("click_ts")
    c = (clicks.select("task_id", key.alias("acct"), ck_day.alias("day"))
         .where(F.array_contains(_window_tasks(F.col("day"), campaigns), F.col("task_id")))
         .select("task_id", "acct", F.lit(0).alias("targeted"), F.lit(0).alias("delivered"),
                 F.lit(1).alias("clicked"), F.lit(0).alias("booked")))
    b = (bookings.select(key.alias("acct"), booking_day("booked_ts").alias("day"))
         .select("acct", F.explode(_window_tasks(F.col("day"), campaigns)).alias("task_id"))
         .select(F.col("task_id").cast("bigint"), "acct", F.lit(0).alias("targeted"), F.lit(0).alias("delivered"),
                 F.lit(0).alias("clicked"), F.lit(1).alias("booked")))
    return s.unionByName(c).unionByName(b).where(F.length("acct") > 0)


def merge_flags(events: DataFrame) -> DataFrame:
    return events.groupBy("task_id", "acct").agg(*[F.max(x).alias(x) for x in
                                                    ("targeted", "delivered", "clicked", "booked")])


def campaign_funnel(sends: DataFrame, clicks: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """Targeted, delivered, clicked and booked within three days, with rates; each table is read once."""
    return funnel_counts(merge_flags(funnel_events(sends, clicks, bookings, campaigns)).where("targeted = 1"), campaigns)


def funnel_counts(per: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """Aggregate per-(campaign, account) flags into the funnel, one row per campaign."""
    d = F.col("delivered") == 1
    c = d & (F.col("clicked") == 1)
    b = c & (F.col("booked") == 1)
    agg = per.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("targeted"), F.count(F.when(d, 1)).alias("delivered"),
        F.count(F.when(c, 1)).alias("clicked"), F.count(F.when(b, 1)).alias("booked"))
    return _every_campaign(agg, campaigns).select("task_id", "targeted", "delivered", "clicked", "booked",
                      _ratio(F.col("clicked"), F.col("delivered")).alias("click_rate"),
                      _ratio(F.col("booked"), F.col("clicked")).alias("book_rate"))


def campaign_daily_funnel(sends: DataFrame, clicks: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """The funnel per campaign and actual send day.

    Late and retried sends land on later days; each (campaign, send day) group
    counts the accounts sent that day and follows them into clicks of the same
    campaign and bookings within three days of that day.
    """
    ids = [c.task_id for c in campaigns]
    per_day = (with_account(sends.where(F.col("task_id").isin(ids)))
               .groupBy("task_id", F.col("dt").alias("send_day"), "acct")
               .agg(F.max(F.when(F.col("status") == 1, 1).otherwise(0)).alias("delivered")))
    clicked = (with_account(clicks.where(F.col("task_id").isin(ids)))
               .select(F.col("acct").alias("c_acct"), F.col("task_id").alias("c_task"),
                       F.to_date("click_ts").alias("click_day")).distinct())
    flags = (per_day.join(clicked, (F.col("acct") == F.col("c_acct")) & (F.col("task_id") == F.col("c_task"))
                          & _within("click_day"), "left_semi")
             .select("task_id", "send_day", "acct").withColumn("clicked", F.lit(1)))
    b = readable_bookings(bookings).select(F.col("acct").alias("b_acct"), "booked_day").distinct()
    booked = (per_day.join(b, (F.col("acct") == F.col("b_acct")) & _within("booked_day"), "left_semi")
              .select("task_id", "send_day", "acct").withColumn("booked", F.lit(1)))
    per = (per_day.join(flags, ["task_id", "send_day", "acct"], "left")
           .join(booked, ["task_id", "send_day", "acct"], "left"))
    d = F.col("delivered") == 1
    c = d & (F.col("clicked") == 1)
    bk = c & (F.col("booked") == 1)
    agg = per.groupBy("task_id", "send_day").agg(
        F.count(F.lit(1)).alias("targeted"), F.count(F.when(d, 1)).alias("delivered"),
        F.count(F.when(c, 1)).alias("clicked"), F.count(F.when(bk, 1)).alias("booked"))
    return agg.select("task_id", "send_day", "targeted", "delivered", "clicked", "booked",
                      _ratio(F.col("clicked"), F.col("delivered")).alias("click_rate"),
                      _ratio(F.col("booked"), F.col("clicked")).alias("book_rate"))


# --------------------------------------------------------------------------- oracle SQL

def _campaign_values(campaigns=CAMPAIGNS) -> str:
    return ", ".join(f"({c.task_id}, DATE '{c.send_day.isoformat()}')" for c in campaigns)


def _recipients_sql() -> str:
    return f"""
camp(task_id, d) AS (VALUES {_campaign_values()}),
r AS (
  SELECT s.task_id, c.d, lower(trim(s.raw_acct, ' ')) AS acct, max(CASE WHEN s.status = 1 THEN 1 ELSE 0 END) AS delivered
  FROM sms_sends s JOIN camp c ON s.task_id = c.task_id AND s.dt = c.d
  WHERE length(lower(trim(s.raw_acct, ' '))) > 0 GROUP BY 1, 2, 3
)"""


def _conv_sql(source: str, keys: str = "r.task_id", key_cols: str = "r.task_id") -> str:
    return f"""
SELECT {key_cols}, CAST(count(*) AS BIGINT) AS recipients,
  CAST(count(*) FILTER (WHERE coalesce(x.n, 0) > 0) AS BIGINT) AS converters,
  CAST(coalesce(sum(x.n), 0) AS BIGINT) AS bookings, CAST(coalesce(sum(x.nc), 0) AS BIGINT) AS channel_bookings
FROM {source} r LEFT JOIN (
  SELECT r.task_id, r.acct, count(*) n, count(*) FILTER (WHERE b.channel IN ('sms_ai', 'h5_sms_ai')) nc
  FROM {source} r JOIN b ON b.acct = r.acct AND b.booked_day BETWEEN r.d AND r.d + 2 GROUP BY 1, 2
) x ON x.task_id = r.task_id AND x.acct = r.acct
{('GROUP BY ' + keys) if keys else ''}
"""


def _bk() -> str:
    from audience_engine.plans.population import BOOKINGS_CTE
    return BOOKINGS_CTE


CAMPAIGN_CONVERSIONS_SQL = f"WITH {_bk()}, {_recipients_sql()}\n" + _conv_sql(
    "r", "r.task_id, r.d", "r.task_id, r.d AS send_day")

SEGMENT_CONVERSIONS_SQL = f"""WITH {_bk()}, {_recipients_sql()},
app AS (SELECT DISTINCT lower(trim(raw_acct, ' ')) AS acct, dt FROM finance_events WHERE kind = 'app_open'),
seg AS (SELECT * FROM r WHERE EXISTS (SELECT 1 FROM app WHERE app.acct = r.acct AND app.dt BETWEEN r.d - 7 AND r.d - 1))
""" + _conv_sql("seg")

REPEAT_CONVERSIONS_SQL = f"""WITH {_bk()}, {_recipients_sql()},
both_ AS (SELECT * FROM r WHERE task_id = 41093 AND acct IN (SELECT acct FROM r WHERE task_id = 40562))
SELECT CAST(count(*) AS BIGINT) AS recipients,
  CAST(count(*) FILTER (WHERE coalesce(x.n, 0) > 0) AS BIGINT) AS converters,
  CAST(coalesce(sum(x.n), 0) AS BIGINT) AS bookings, CAST(coalesce(sum(x.nc), 0) AS BIGINT) AS channel_bookings
FROM both_ r LEFT JOIN (
  SELECT r.acct, count(*) n, count(*) FILTER (WHERE b.channel IN ('sms_ai', 'h5_sms_ai')) nc
  FROM both_ r JOIN b ON b.acct = r.acct AND b.booked_day BETWEEN r.d AND r.d + 2 GROUP BY 1
) x ON x.acct = r.acct
"""

WINDOW_CONVERSIONS_SQL = f"""WITH {_bk()}, {_recipients_sql()},
dl AS (SELECT * FROM r WHERE delivered = 1)
SELECT task_id, recipients AS delivered, converters, bookings FROM (""" + _conv_sql("dl") + ")"

CAMPAIGN_FUNNEL_SQL = f"""WITH {_bk()}, {_recipients_sql()},
ck AS (SELECT DISTINCT lower(trim(raw_acct, ' ')) AS acct, task_id, CAST(click_ts AS DATE) AS cd FROM sms_clicks),
f AS (
  SELECT r.task_id, r.acct, r.delivered,
    EXISTS (SELECT 1 FROM ck WHERE ck.acct = r.acct AND ck.task_id = r.task_id AND ck.cd BETWEEN r.d AND r.d + 2) AS clicked,
    EXISTS (SELECT 1 FROM b WHERE b.acct = r.acct AND b.booked_day BETWEEN r.d AND r.d + 2) AS booked
  FROM r
), g AS (
  SELECT task_id, count(*) AS targeted, count(*) FILTER (WHERE delivered = 1) AS delivered,
    count(*) FILTER (WHERE delivered = 1 AND clicked) AS clicked,
    count(*) FILTER (WHERE delivered = 1 AND clicked AND booked) AS booked
  FROM f GROUP BY task_id
)
SELECT task_id, CAST(targeted AS BIGINT) targeted, CAST(delivered AS BIGINT) delivered, CAST(clicked AS BIGINT) clicked,
  CAST(booked AS BIGINT) booked,
  CASE WHEN delivered > 0 THEN clicked / delivered END AS click_rate,
  CASE WHEN clicked > 0 THEN booked / clicked END AS book_rate
FROM g
"""

CAMPAIGN_DAILY_FUNNEL_SQL = f"""WITH {_bk()},
r AS (
  SELECT task_id, dt AS d, lower(trim(raw_acct, ' ')) AS acct, max(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS delivered
  FROM sms_sends WHERE task_id IN ({', '.join(str(c.task_id) for c in CAMPAIGNS)})
    AND length(lower(trim(raw_acct, ' '))) > 0 GROUP BY 1, 2, 3
),
ck AS (SELECT DISTINCT lower(trim(raw_acct, ' ')) AS acct, task_id, CAST(click_ts AS DATE) AS cd FROM sms_clicks),
f AS (
  SELECT r.task_id, r.d, r.delivered,
    EXISTS (SELECT 1 FROM ck WHERE ck.acct = r.acct AND ck.task_id = r.task_id AND ck.cd BETWEEN r.d AND r.d + 2) AS clicked,
    EXISTS (SELECT 1 FROM b WHERE b.acct = r.acct AND b.booked_day BETWEEN r.d AND r.d + 2) AS booked
  FROM r
), g AS (
  SELECT task_id, d, count(*) AS targeted, count(*) FILTER (WHERE delivered = 1) AS delivered,
    count(*) FILTER (WHERE delivered = 1 AND clicked) AS clicked,
    count(*) FILTER (WHERE delivered = 1 AND clicked AND booked) AS booked
  FROM f GROUP BY task_id, d
)
SELECT task_id, d AS send_day, CAST(targeted AS BIGINT) targeted, CAST(delivered AS BIGINT) delivered,
  CAST(clicked AS BIGINT) clicked, CAST(booked AS BIGINT) booked,
  CASE WHEN delivered > 0 THEN clicked / delivered END AS click_rate,
  CASE WHEN clicked > 0 THEN booked / clicked END AS book_rate
FROM g
"""
