"""Sets of behavioural tags that many accounts share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.lineage import freeze


def frequent_tag_sets(catalog: DataFrame, truth: DataFrame, least_percent: int = 1) -> DataFrame:
    """Every set of tags held by at least ``least_percent`` percent of the tagged accounts, with its booking rate.

    An account holds a set if it has all of its tags, whatever else it has.
    Accounts with the same tags are counted together first. Then sets grow tag by
    tag, in the order of the names, and only those that are still frequent grow
    on; none is missed, as whatever holds a set holds its parts. There may be at
    most 62 different tags.
    """
    names = sorted(r["tag"] for r in catalog.select("tag").distinct().collect())
    spark = catalog.sparkSession
    if not names:
        return spark.createDataFrame([], "tags string, size int, accounts bigint, bookers bigint, booking_rate double")
    bits = spark.createDataFrame([(n, 1 << i) for i, n in enumerate(names)], "tag string, bit bigint")
    booked = truth.select("acct").distinct().withColumn("booked", F.lit(1))
    held = freeze(catalog.join(F.broadcast(bits), "tag").groupBy("acct").agg(F.bit_or("bit").alias("held"))
                  .join(booked, "acct", "left").groupBy("held")
                  .agg(F.count("*").alias("accounts"), F.count("booked").alias("bookers")))
    least = held.agg(F.sum("accounts")).first()[0] * least_percent
    level, found = held.selectExpr("held", "accounts", "bookers", "0L as tags", "-1 as last"), []
    while len(found) < len(names):
        grown = level.withColumn("last", F.explode(F.expr(
            f"filter(sequence(0, {len(names) - 1}), b -> b > last and (shiftright(held, b) & 1) = 1)")))
        grown = grown.withColumn("tags", F.expr("tags | shiftleft(1L, last)"))
        frequent = freeze(grown.groupBy("tags").agg(F.sum("accounts").alias("accounts"), F.sum("bookers").alias("bookers"))
                          .where(F.col("accounts") * 100 >= least))
        if frequent.isEmpty():
            break
        found.append(frequent.withColumn("size", F.lit(len(found) + 1)))
        level = grown.join(frequent.select("tags"), "tags", "left_semi").select(*level.columns)
    named = F.array(*[F.when(F.expr(f"(shiftright(tags, {i}) & 1) = 1"), F.lit(n)) for i, n in enumerate(names)])
    return reduce(DataFrame.unionByName, found).select(
        F.array_join(F.array_compact(named), ",").alias("tags"), "size", "accounts", "bookers",
        (F.col("bookers") / F.col("accounts")).alias("booking_rate"))
