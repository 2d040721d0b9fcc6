"""The behavioural tags kept current while finance-app events stream in.

A tag opens and closes by event time: an event lifts a meter on the day after it
and lowers it again once the tag's window has passed. An account has the tag on
the days on which all meters of the tag stand above their level, and neighbouring
days form one run.

Each batch is reduced to totals per account, signal and day, stored under the
batch's number, so that a batch which is repeated after a stop replaces its own
totals and nothing counts twice. Then the runs of the accounts in the batch are
worked out anew from all their days, in whatever order these have arrived.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.functions.keys import with_account
from audience_engine.plans import tags
from audience_engine.streaming.inputs import stream_table

COMPACT_EVERY = 20
# Daily totals that one task turns into runs. Each becomes several changes of meters, all held in memory.
TOTALS_PER_TASK = 50_000


@dataclass(frozen=True)
class Meter:
    """How one signal's events of the last ``days`` days count towards a tag.

    Their number, or the sum of their amounts, must exceed ``level``. The second
    of a tag's two meters has ``slot`` 1.
    """

    tag: str
    signal: str
    days: int
    end_offset: int = 0
    amounts: bool = False
    level: int = 0
    slot: int = 0


def _signal(spec: tags.EventTag) -> str:
    """Tags that differ only in their window share a signal."""
    return "|".join(str(x) for x in (spec.kind, spec.url_pattern, spec.status, spec.min_amount))


def _meter(spec: tags.EventTag, tag: str | None = None, slot: int = 0) -> Meter:
    return Meter(tag or spec.name, _signal(spec), spec.days, spec.end_offset, slot=slot)


PROTECTION = "protection_order"
ACTIVE_WEALTH_CLICK = "tag_active_wealth_click"
METERS = (*map(_meter, tags.CATALOG_EVENT_TAGS),
          _meter(tags.APP_ACTIVE, ACTIVE_WEALTH_CLICK), _meter(tags.WEALTH_CLICK_30, ACTIVE_WEALTH_CLICK, slot=1),
          Meter("tag_protection_spend", PROTECTION, tags.PROTECTION_DAYS, amounts=True, level=tags.PROTECTION_TOTAL))


def daily_signals(events: DataFrame) -> DataFrame:
    """``acct, signal, day, events, amount``: totals per account and day of what the tags look at."""
    specs = {_signal(s): s for s in tags.CATALOG_EVENT_TAGS}
    found = [F.when(s.matches(), F.lit(name)) for name, s in specs.items()]
    found.append(F.when(F.col("kind") == PROTECTION, F.lit(PROTECTION)))
    rows = with_account(events).select("acct", F.to_date("ts").alias("day"), "amount",
                                       F.explode(F.array_compact(F.array(*found))).alias("signal"))
    return _totals(rows.withColumn("events", F.lit(1).cast("bigint")))


def _totals(days: DataFrame) -> DataFrame:
    return days.groupBy("acct", "signal", "day").agg(F.sum("events").alias("events"), F.sum("amount").alias("amount"))


def tag_runs(days: DataFrame, meters: tuple[Meter, ...] = METERS) -> DataFrame:
    """``acct, tag, from_day, to_day``: unbroken runs of days on which an account has a tag.

    Works on the days at which a meter changes, so a window's length costs
    nothing; an account has at most two of them per tag and day with events.
    """
    spec = days.sparkSession.createDataFrame(
        [(m.signal, m.tag, m.end_offset + 1, m.end_offset + m.days + 1, m.amounts, m.slot) for m in meters],
        "signal string, tag string, opens int, closes int, amounts boolean, slot int")
    value = F.when(F.col("amounts"), F.coalesce("amount", F.lit(0))).otherwise(F.col("events")).cast("decimal(38,2)")
    steps = (days.join(F.broadcast(spec), "signal").withColumn("value", value)
             .select("acct", "tag", "slot", F.inline(F.array(
                 F.struct(F.date_add("day", F.col("opens")).alias("at"), F.col("value").alias("by")),
                 F.struct(F.date_add("day", F.col("closes")).alias("at"), (-F.col("value")).alias("by")))))
             .groupBy("acct", "tag", "at")
             .agg(*[F.sum(F.when(F.col("slot") == s, F.col("by")).otherwise(0)).alias(f"by_{s}") for s in (0, 1)]))
    in_order = Window.partitionBy("acct", "tag").orderBy("at")

    def stands(slot: int) -> Column:
        levels = {m.tag: m.level for m in meters if m.slot == slot}
        level = F.coalesce(*[F.when(F.col("tag") == t, F.lit(n)) for t, n in levels.items()], F.lit(-1))
        return F.sum(f"by_{slot}").over(in_order) > level

    turns = (steps.withColumn("holds", stands(0) & stands(1))
             .withColumn("held", F.lag("holds", 1, False).over(in_order)).where("holds != held"))
    return (turns.withColumn("to_day", F.date_sub(F.lead("at").over(in_order), 1)).where("holds")
            .select("acct", "tag", F.col("at").alias("from_day"), "to_day"))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stored_until(spark: SparkSession, base: str, batch: int) -> DataFrame:
    """Totals of all batches up to ``batch``: the last merged table of an earlier one and what came after it.

    A day may have one row of each batch.
    """
    days = spark.read.parquet(os.path.join(base, "days")).where(F.col("batch") <= batch)
    merged = _read(spark, os.path.join(base, "merged"))
    last = merged.where(F.col("upto") < batch).agg(F.max("upto")).first()[0] if merged is not None else None
    if last is None:
        return days.drop("batch")
    return (merged.where(F.col("upto") == last).drop("upto")
            .unionByName(days.where(F.col("batch") > last).drop("batch")))


def current_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog under ``base``: of each account the runs that its last batch has stored."""
    stored = _read(spark, os.path.join(base, "runs"))
    if stored is None:
        return spark.createDataFrame([], "acct string, tag string, from_day date, to_day date")
    last = stored.where("tag is null").groupBy("acct").agg(F.max("batch").alias("batch"))
    return stored.where("tag is not null").join(last, ["acct", "batch"]).select("acct", "tag", "from_day", "to_day")


def run_streaming_catalog(spark: SparkSession, root: str, base: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY):
    """Run or resume the stream over ``finance_events``; returns the catalog once all input is read.

    ``base`` holds the checkpoint and the stored tables. With
    ``available_now=False`` the running query is returned, and
    :func:`current_catalog` reads the catalog at any time. There is no
    watermark: an event counts however late it comes.
    """
    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        today = os.path.join(base, "days", f"batch={number}")
        daily_signals(batch).write.mode("overwrite").parquet(today)
        accounts = session.read.parquet(today).select("acct").distinct()
        stored = _stored_until(session, base, number)
        touched = stored.join(accounts, "acct", "left_semi")
        tasks = touched.count() // TOTALS_PER_TASK + 1
        runs = tag_runs(_totals(touched.repartition(tasks, "acct")))
        # A row without a tag marks the account as worked out in this batch.
        marks = accounts.selectExpr("acct", "string(null) as tag", "date(null) as from_day", "date(null) as to_day")
        runs.unionByName(marks).write.mode("overwrite").parquet(os.path.join(base, "runs", f"batch={number}"))
        if number and number % compact_every == 0:
            _totals(stored).write.mode("overwrite").parquet(os.path.join(base, "merged", f"upto={number}"))

    writer = (stream_table(spark, root, "finance_events").writeStream.foreachBatch(update)
              .option("checkpointLocation", os.path.join(base, "checkpoint")))
    if not available_now:
        return writer.trigger(processingTime="30 seconds").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return current_catalog(spark, base)
