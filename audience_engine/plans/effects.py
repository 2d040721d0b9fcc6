"""What a campaign's messages changed, and how sure that is."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.keys import with_account
from audience_engine.plans.measurement import ATTRIBUTION_DAYS, readable_bookings, send_day_of
from audience_engine.settings import CAMPAIGNS

ACTIVE_DAYS = 7
REDRAWS = 10_000


def _recipient_groups(sends: DataFrame, bookings: DataFrame, events: DataFrame, campaigns) -> DataFrame:
    """Accounts per campaign by whether they were reached, booked, had been active and had been messaged before."""
    rows = with_account(sends).select("task_id", "acct", "status", "dt")
    ids = [c.task_id for c in campaigns]
    sent = (rows.where(F.col("task_id").isin(ids)).withColumn("send_day", send_day_of(campaigns))
            .where("dt = send_day").groupBy("task_id", "send_day", "acct")
            .agg(F.max(F.coalesce(F.col("status") == 1, F.lit(False))).alias("reached"),
                 F.min(F.coalesce(F.col("status") == 0, F.lit(False))).alias("failed")).where("reached or failed"))
    # The first two tasks of an account are enough to know of one other than the campaign at hand.
    tasks = rows.groupBy("acct", "task_id").agg(F.min("dt").alias("day"))
    first = tasks.groupBy("acct").agg(F.min(F.struct("day", "task_id")).alias("x")).select(
        "acct", F.col("x.day").alias("first"), F.col("x.task_id").alias("first_task"))
    second = (tasks.join(first, "acct").where("task_id != first_task")
              .groupBy("acct").agg(F.min("day").alias("next_first")))
    before = first.join(second, "acct", "left")
    lo, hi = (f(c.send_day for c in campaigns) for f in (min, max))
    opened = (with_account(events.where((F.col("kind") == "app_open")
                                        & F.col("dt").between(F.lit(lo - _dt.timedelta(days=ACTIVE_DAYS)), F.lit(hi))))
              .select("acct", F.col("dt").alias("day")).distinct())
    booked = readable_bookings(bookings).select("acct", F.col("booked_day").alias("day")).distinct()

    def within(days: DataFrame, first_day: int, last_day: int, name: str) -> DataFrame:
        near = F.col("day").between(F.date_add("send_day", first_day), F.date_add("send_day", last_day))
        return sent.join(days, "acct").where(near).select("task_id", "acct", F.lit(True).alias(name)).distinct()

    earlier = F.when(F.col("first_task") == F.col("task_id"), F.col("next_first")).otherwise(F.col("first")) < F.col("send_day")
    return (sent.join(before, "acct", "left").withColumn("messaged", F.coalesce(earlier, F.lit(False)))
            .join(within(opened, -ACTIVE_DAYS, -1, "active"), ["task_id", "acct"], "left")
            .join(within(booked, 0, ATTRIBUTION_DAYS - 1, "booked"), ["task_id", "acct"], "left")
            .fillna(False, ["active", "booked"]).groupBy("task_id", "active", "messaged", "reached", "booked").count())


def _extra(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Booking rates of the reached, and of the failed at the reached ones' mix of groups.

    ``counts`` has the axes ``draw, group, reached, booked``; groups without
    reached or without failed accounts are left out.
    """
    people = counts.sum(axis=3)
    counts = np.where((people > 0).all(axis=2)[:, :, None, None], counts, 0)
    people = counts.sum(axis=3)
    with np.errstate(invalid="ignore", divide="ignore"):
        failed_rate = np.where(people[:, :, 0] > 0, counts[:, :, 0, 1] / people[:, :, 0], 0)
        reached = people[:, :, 1].sum(axis=1)
        return counts[:, :, 1, 1].sum(axis=1) / reached, (failed_rate * people[:, :, 1]).sum(axis=1) / reached


def delivery_effect(sends: DataFrame, bookings: DataFrame, events: DataFrame, campaigns=CAMPAIGNS,
                    redraws: int = REDRAWS) -> DataFrame:
    """Per campaign: how much more often reached recipients booked than alike ones whose messages all failed.

    Recipients are alike if they agree in whether they had used the app in the
    week before and whether another campaign had messaged them earlier. ``lo``
    and ``hi`` enclose the middle 95 % of the result over redraws of all these
    accounts with replacement. A redraw depends on nothing but how many accounts
    there are of each of sixteen sorts, so it is drawn from those counts; the
    tables are read once, whatever the number of redraws.
    """
    counts = {c.task_id: np.zeros((4, 2, 2), np.int64) for c in campaigns}
    for r in _recipient_groups(sends, bookings, events, campaigns).collect():
        counts[r["task_id"]][2 * r["active"] + r["messaged"], int(r["reached"]), int(r["booked"])] = r["count"]
    out = []
    for task, found in counts.items():
        found = np.where((found.sum(axis=2) > 0).all(axis=1)[:, None, None], found, 0)
        failed, reached = found.sum(axis=(0, 2)).tolist()
        if not reached:
            out.append((task, 0, 0, None, None, None, None, None))
            continue
        rate, expected = (float(x[0]) for x in _extra(found[None]))
        total = found.sum()
        drawn = np.random.default_rng(task).multinomial(total, found.ravel() / total, redraws).reshape(-1, *found.shape)
        extra = np.subtract(*_extra(drawn))
        lo, hi = np.quantile(extra[np.isfinite(extra)], (0.025, 0.975)).tolist()
        out.append((task, reached, failed, rate, expected, rate - expected, lo, hi))
    return sends.sparkSession.createDataFrame(
        out, "task_id bigint, reached bigint, failed bigint, reached_rate double, expected_rate double, extra double, "
             "lo double, hi double")
