"""How often people are messaged, what that does to their bookings, and which message earns a booking.

Accounts and days are the join keys throughout: time windows of a few days are
spelled out as days, so that no join compares ranges within one account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.keys import with_account
from audience_engine.plans.measurement import ATTRIBUTION_DAYS, recipients
from audience_engine.plans.population import BOOKINGS_CTE
from audience_engine.settings import CAMPAIGNS
from audience_engine.sources.bookings import readable_bookings

CAP_DAYS = 30


def contact_frequency_cap(sends: DataFrame, as_of: _dt.date, n: int = 1, days: int = CAP_DAYS) -> DataFrame:
    """``acct, campaigns, last_dt`` of accounts that more than ``n`` campaigns messaged in the days before ``as_of``.

    Every send counts, whatever became of it; several sends of one campaign count once.
    """
    window = F.col("dt").between(F.lit(as_of - _dt.timedelta(days=days)), F.lit(as_of - _dt.timedelta(days=1)))
    return (with_account(sends.where(window)).groupBy("acct", "task_id").agg(F.max("dt").alias("dt"))
            .groupBy("acct").agg(F.count("task_id").alias("campaigns"), F.max("dt").alias("last_dt"))
            .where(F.col("campaigns") > n))


def contact_fatigue(sends: DataFrame, bookings: DataFrame, campaigns=CAMPAIGNS, days: int = CAP_DAYS) -> DataFrame:
    """Per campaign and number of other campaigns in the days before it: delivered accounts and those that booked."""
    first = min(c.send_day for c in campaigns) - _dt.timedelta(days=days)
    last = max(c.send_day for c in campaigns) - _dt.timedelta(days=1)
    reached = recipients(sends, campaigns).where("delivered = 1").select("task_id", "send_day", "acct")
    before = (with_account(sends.where(F.col("dt").between(F.lit(first), F.lit(last))))
              .select("acct", F.col("task_id").alias("other"), "dt").distinct())
    earlier = (reached.join(before, "acct")
               .where((F.col("other") != F.col("task_id"))
                      & F.col("dt").between(F.date_sub("send_day", days), F.date_sub("send_day", 1)))
               .groupBy("task_id", "acct").agg(F.count_distinct("other").alias("earlier")))
    booked = (readable_bookings(bookings).select("acct", "booked_day").distinct()
              .withColumn("send_day", F.explode(F.array(*[F.date_sub("booked_day", k) for k in range(ATTRIBUTION_DAYS)])))
              .select("acct", "send_day").distinct().withColumn("booked", F.lit(1)))
    return (reached.join(earlier, ["task_id", "acct"], "left").join(booked, ["acct", "send_day"], "left")
            .groupBy("task_id", F.coalesce("earlier", F.lit(0).cast("bigint")).alias("earlier"))
            .agg(F.count("*").alias("delivered"), F.count("booked").alias("booked"))
            .withColumn("book_rate", F.col("booked") / F.col("delivered")))


def booking_attribution(sends: DataFrame, bookings: DataFrame) -> DataFrame:
    """``acct, booked_day, bookings, task_id, touches``: each day's bookings go to the latest message that can earn them.

    A delivered message earns bookings from its day to two days later.
    ``task_id`` is NULL where no message does; ``touches`` counts the campaigns
    among those that can.
    """
    messages = (with_account(sends.where("status = 1")).groupBy("acct", F.to_date("send_ts").alias("day"), "task_id")
                .agg(F.max("send_ts").alias("send_ts")))
    days = (readable_bookings(bookings).groupBy("acct", "booked_day").agg(F.count("*").alias("bookings"))
            .withColumn("day", F.explode(F.array(*[F.date_sub("booked_day", k) for k in range(ATTRIBUTION_DAYS)]))))
    return (days.join(messages, ["acct", "day"], "left").groupBy("acct", "booked_day", "task_id")
            .agg(F.max("bookings").alias("bookings"), F.max("send_ts").alias("send_ts"))
            .groupBy("acct", "booked_day")
            .agg(F.max("bookings").alias("bookings"), F.max(F.struct("send_ts", "task_id"))["task_id"].alias("task_id"),
                 F.count("task_id").alias("touches")))


def contact_frequency_cap_sql(as_of: _dt.date, n: int = 1) -> str:
    return f"""
SELECT lower(trim(raw_acct, ' ')) AS acct, count(DISTINCT task_id) AS campaigns, max(dt) AS last_dt FROM sms_sends
WHERE dt BETWEEN DATE '{as_of}' - {CAP_DAYS} AND DATE '{as_of}' - 1 AND length(lower(trim(raw_acct, ' '))) > 0
GROUP BY 1 HAVING count(DISTINCT task_id) > {n}
"""


CONTACT_FATIGUE_SQL = f"""
WITH {BOOKINGS_CTE},
camp(task_id, d) AS (VALUES {", ".join(f"({c.task_id}, DATE '{c.send_day}')" for c in CAMPAIGNS)}),
s AS (SELECT lower(trim(raw_acct, ' ')) AS acct, task_id, status, dt FROM sms_sends
      WHERE length(lower(trim(raw_acct, ' '))) > 0),
r AS (SELECT DISTINCT s.acct, s.task_id, camp.d FROM s JOIN camp ON s.task_id = camp.task_id AND s.dt = camp.d
      WHERE s.status = 1),
f AS (
  SELECT r.task_id, (SELECT count(DISTINCT s.task_id) FROM s WHERE s.acct = r.acct AND s.task_id <> r.task_id
                     AND s.dt BETWEEN r.d - {CAP_DAYS} AND r.d - 1) AS earlier,
    EXISTS (SELECT 1 FROM b WHERE b.acct = r.acct AND b.booked_day BETWEEN r.d AND r.d + 2) AS booked
  FROM r
)
SELECT task_id, earlier, count(*) AS delivered, count(*) FILTER (WHERE booked) AS booked,
  count(*) FILTER (WHERE booked) / count(*) AS book_rate
FROM f GROUP BY task_id, earlier
"""

BOOKING_ATTRIBUTION_SQL = f"""
WITH {BOOKINGS_CTE},
k AS (SELECT acct, booked_day, count(*) AS bookings FROM b GROUP BY acct, booked_day),
m AS (SELECT lower(trim(raw_acct, ' ')) AS acct, task_id, send_ts, CAST(send_ts AS DATE) AS day FROM sms_sends
      WHERE status = 1)
SELECT k.acct, k.booked_day, any_value(k.bookings) AS bookings,
  arg_max(m.task_id, struct_pack(a := m.send_ts, b := m.task_id)) AS task_id, count(DISTINCT m.task_id) AS touches
FROM k LEFT JOIN m ON m.acct = k.acct AND k.booked_day BETWEEN m.day AND m.day + 2
GROUP BY k.acct, k.booked_day
"""
