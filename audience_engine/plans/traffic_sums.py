"""Traffic sums over trailing windows, moved on from one anchor day to the next.

When the anchor moves by a day, each window gains the latest day and loses the
one that it no longer reaches. Only those days are read, eight of a year's, and
the sums are whole numbers, so they equal those of a full scan exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.dates import days_before
from audience_engine.functions.keys import with_account
from audience_engine.plans.features import TRAFFIC_METRICS, TRAFFIC_WINDOWS, traffic_features
from audience_engine.sources.daily import stored_daily


def next_day(sums: DataFrame, traffic: DataFrame, as_of, metrics=TRAFFIC_METRICS, windows=TRAFFIC_WINDOWS) -> DataFrame:
    """The traffic features of ``as_of`` from those of the day before and the days at the windows' edges.

    An account whose last visit has left the longest window drops out.
    """
    latest = days_before(as_of, 1)
    left = {w: days_before(as_of, w + 1) for w in windows}
    rows = with_account(traffic.where(F.col("dt").isin([latest, *left.values()])))
    changes = rows.groupBy("acct").agg(F.max(F.col("dt") == F.lit(latest)).alias("visited"), *[
        F.sum(F.when(F.col("dt") == F.lit(latest), F.col(m)).when(F.col("dt") == F.lit(left[w]), -F.col(m)))
        .alias(f"change_{m}_{w}") for m in metrics for w in windows])
    zero = F.lit(0).cast("bigint")
    days = F.when(F.col("visited"), 1).otherwise(F.col("last_visit_days") + 1)
    return (sums.join(changes, "acct", "full").withColumn("last_visit_days", days)
            .where(F.col("last_visit_days") <= max(windows))
            .select("acct", "last_visit_days", *[
                (F.coalesce(f"{m}_{w}", zero) + F.coalesce(f"change_{m}_{w}", zero)).alias(f"{m}_{w}")
                for m in metrics for w in windows]))


def stored_traffic_sums(traffic: DataFrame, folder: str, as_of) -> DataFrame:
    """The traffic features of ``as_of``, kept under ``folder`` with one table per day.

    Rows that reach an older day's partition after that day was stored would be
    subtracted later without having been added. To take them in, use another folder.
    """
    return stored_daily(traffic.sparkSession, folder, as_of, lambda: traffic_features(traffic, as_of),
                        lambda before: next_day(before, traffic, as_of))
