"""How sure backtest rates are: redraws of all accounts, made from counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 2_000
MIDDLE = (0.025, 0.975)


def backtest_intervals(members: DataFrame, truth: DataFrame, parts: list[str], against: str,
                       redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """Booking rate of each part of an audience and its distance from the part ``against``, with 95 % intervals.

    ``members`` holds ``(acct, part)``; an account may be in several of the (at
    most 62) ``parts``, which the redraws take into account. In a redraw, each
    account counts as often as a Poisson number of mean 1 says (a bootstrap).
    Accounts in the same parts with the same outcome are alike, and their
    numbers add up to one Poisson number whose mean is their count. So the
    accounts are counted once, and only these counts are redrawn. Each draw
    depends on nothing but ``seed`` and what it stands for, so a repeated task
    gives the same one.

    One row per part, also for empty ones; rates of nobody are NULL. Redraws of
    a part in which nobody booked are all 0, so its ``rate`` interval has no
    width: that says nothing about how likely a booking is.
    """
    def redrawn(mask: pd.Series, booked: pd.Series, accounts: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, *who]).poisson(n, redraws)
                          for *who, n in zip(mask, booked, accounts)])

    bit = F.create_map(*[F.lit(x) for i, part in enumerate(parts) for x in (part, 1 << i)])
    held = (members.where(F.col("part").isin(parts)).groupBy("acct")
            .agg(F.bit_or(bit[F.col("part")].cast("bigint")).alias("mask")))
    booked = truth.select("acct").distinct().withColumn("booked", F.lit(1))
    alike = held.join(booked, "acct", "left").fillna(0, ["booked"]).groupBy("mask", "booked").agg(F.count("*").alias("accounts"))
    nobody = members.sparkSession.range(1).selectExpr("0L AS mask", "0 AS booked", "0L AS accounts")
    draws = F.pandas_udf(redrawn, "array<bigint>")("mask", "booked", "accounts")
    # Draw 0 is what was observed.
    drawn = alike.unionByName(nobody).select("mask", "booked", F.posexplode(F.concat(F.array("accounts"), draws)).alias("draw", "n"))

    def total(i: int, only=True):
        return F.coalesce(F.sum(F.when((F.getbit("mask", F.lit(i)) == 1) & only, F.col("n"))), F.lit(0))

    sums = drawn.groupBy("draw").agg(*[c for i in range(len(parts)) for c in (
        total(i).alias(f"size{i}"), total(i, F.col("booked") == 1).alias(f"bookers{i}"))])

    def rate(i: int):
        return F.when(F.col(f"size{i}") > 0, F.col(f"bookers{i}") / F.col(f"size{i}"))

    base = rate(parts.index(against))
    rates = sums.select("draw", F.inline(F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(part).alias("part"), F.col(f"size{i}").alias("size"), F.col(f"bookers{i}").alias("bookers"),
        rate(i).alias("rate"), (rate(i) - base).alias("extra")) for i, part in enumerate(parts)])))

    def observed(column: str):
        return F.max(F.when(F.col("draw") == 0, F.col(column))).alias(column)

    def middle(column: str):
        ends = F.percentile(F.when(F.col("draw") > 0, F.col(column)), F.array(*map(F.lit, MIDDLE)))
        return [ends[i].alias(f"{column}_{end}") for i, end in enumerate(("lo", "hi"))]

    return rates.groupBy("i", "part").agg(
        observed("size"), observed("bookers"), observed("rate"), *middle("rate"), observed("extra"), *middle("extra")).drop("i")
