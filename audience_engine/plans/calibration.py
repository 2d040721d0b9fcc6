"""Scores turned into booking rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated_scores(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """``acct, prob1, rate``: the share of bookers to expect at each score.

    ``rate`` never falls as the score rises and otherwise follows the bookers in
    ``truth`` as closely as it can, by least squares. So a cutoff at a rate is a
    cutoff at a score, and the accounts with one rate booked at just that rate.
    Equal scores are counted together before the fit.
    """
    booked = truth.select("acct").distinct().withColumn("booked", F.lit(1.0))
    seen = (scores.select("acct", "prob1").join(booked, "acct", "left").fillna(0.0, ["booked"])
            .groupBy("prob1").agg(F.avg("booked").alias("booked"), F.count("*").cast("double").alias("accounts"))).cache()
    if seen.isEmpty():
        return scores.select("acct", "prob1", F.lit(None).cast("double").alias("rate"))
    model = IsotonicRegression(featuresCol="prob1", labelCol="booked", weightCol="accounts", predictionCol="rate").fit(seen)
    seen.unpersist()
    return model.transform(scores.select("acct", "prob1"))
