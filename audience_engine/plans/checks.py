"""Checks before a list is sent or a model is used again: are the arms alike, have the features shifted?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.plans.analysis import SPEND_EDGES, band_of
from audience_engine.plans.features import MEMBER_LEVELS

SCORE_BANDS = 10
LEAST_SHARE = 0.0001


def arm_balance(arms: dict[str, DataFrame], scores: DataFrame, totals: DataFrame, profile: DataFrame) -> DataFrame:
    """Share of each arm's accounts per band of score, one-year spend and member level.

    Every possible band has a row, also an empty one; the band NULL holds
    accounts without a value. An arm without accounts has NULL shares.
    """
    bands = {"score": [*range(SCORE_BANDS), None], "spend": [*map(int, SPEND_EDGES), None],
             "level": [*MEMBER_LEVELS, -1, None]}
    members = reduce(DataFrame.unionByName, [df.select("acct", F.lit(name).alias("arm")) for name, df in arms.items()])
    values = (members.join(scores.select("acct", F.floor(F.col("prob1") * SCORE_BANDS).alias("score")), "acct", "left")
              .join(totals.select("acct", band_of("order_amt", SPEND_EDGES).alias("spend")), "acct", "left")
              .join(profile.select("acct", F.col("user_lv_cd").alias("level")), "acct", "left"))
    counts = (values.select("arm", F.inline(F.array(*[F.struct(F.lit(m).alias("_measure"), F.col(m).cast("int").alias("_band"))
                                                      for m in bands])))
              .groupBy("_measure", "_band").agg(*[F.count(F.when(F.col("arm") == name, 1)).alias(name) for name in arms]))
    listed = members.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(b).cast("int").alias("band")) for m, known in bands.items()
        for b in known])))
    found = listed.join(counts, (F.col("measure") == F.col("_measure"))
                        & F.col("band").eqNullSafe(F.col("_band")), "left")
    measure = Window.partitionBy("measure")  # an account has one band per measure, so counts add up to the arm

    def share(name: str) -> Column:
        size = F.sum(name).over(measure)
        return F.when(size > 0, F.coalesce(F.col(name), F.lit(0)) / size).alias(name)

    return found.select("measure", "band", *[share(name) for name in arms])


def _magnitude(value: Column) -> Column:
    """Bands below 0, of 0, up to 1, and from there one per number of digits."""
    return (F.when(value < 0, -2).when(value == 0, -1).when(value < 1, 0)
            .when(value.isNotNull(), F.length(F.floor(value).cast("string"))))


def feature_drift(before: list[DataFrame], now: list[DataFrame]) -> DataFrame:
    """Per feature: accounts with a value, means, and the population stability index between two anchors.

    Both lists hold the same feature tables, one row per ``acct``. The index
    compares how values spread over bands of magnitude, and is NULL where a
    side has no values.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        return (df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                                             for c in df.columns if c != "acct"])))
                .where("v is not null").withColumn("side", F.lit(side)))

    rows = reduce(DataFrame.unionByName, [values(df, side) for side, dfs in (("before", before), ("now", now))
                                          for df in dfs])
    sides = ("before", "now")
    of = {side: F.when(F.col("side") == side, F.col("v")) for side in sides}
    bands = rows.groupBy("feature", _magnitude(F.col("v")).alias("band")).agg(
        *[F.count(of[s]).alias(f"n_{s}") for s in sides], *[F.sum(of[s]).alias(f"sum_{s}") for s in sides])
    feature = Window.partitionBy("feature")  # a few bands each
    p, q = [F.greatest(F.col(f"n_{s}") / F.nullif(F.sum(f"n_{s}").over(feature), F.lit(0)), F.lit(LEAST_SHARE))
            for s in sides]
    found = bands.select("*", ((q - p) * F.log(q / p)).alias("shift")).groupBy("feature").agg(
        *[F.sum(f"n_{s}").alias(f"accounts_{s}") for s in sides],
        *[(F.sum(f"sum_{s}") / F.nullif(F.sum(f"n_{s}"), F.lit(0))).alias(f"mean_{s}") for s in sides],
        F.sum("shift").alias("shift"))
    names = [c for df in now for c in df.columns if c != "acct"]
    listed = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    counts = [F.coalesce(f"accounts_{s}", F.lit(0)).cast("bigint").alias(f"accounts_{s}") for s in sides]
    return listed.join(found, "feature", "left").select(
        "feature", *counts, "mean_before", "mean_now",
        F.when((F.col("accounts_before") > 0) & (F.col("accounts_now") > 0), F.col("shift")).alias("psi"))
