"""The campaign funnel kept current while sends, clicks and bookings stream in.

The three streams are mapped onto one shape, ``(task_id, acct)`` with four 0/1
flags (targeted, delivered, clicked in the window, booked in the window), and
merged with a streaming ``max`` aggregation whose state lives in the query's
checkpoint. Each micro-batch hands its changed ``(task_id, acct)`` rows to
``foreachBatch``, which stores them under the batch id (a replayed batch
overwrites its own output, so a restart never double counts) and rewrites the
funnel table from the stored flags. ``max`` is idempotent, so reading several
versions of one key gives the same flags.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.plans.measurement import ATTRIBUTION_DAYS, funnel_counts, funnel_events, merge_flags
from audience_engine.settings import CAMPAIGNS
from audience_engine.streaming.inputs import stream_table


def _close_ts(campaigns, lateness_days: int) -> F.Column:
    """Each campaign's close time: the end of its attribution window plus the allowed lateness."""
    import datetime as _dt
    expr = None
    for c in campaigns:
        close = _dt.datetime.combine(c.send_day + _dt.timedelta(days=ATTRIBUTION_DAYS + lateness_days), _dt.time())
        cond = F.col("task_id") == c.task_id
        expr = F.when(cond, F.lit(close)) if expr is None else expr.when(cond, F.lit(close))
    return expr.cast("timestamp")


def merge_flags_with_close(events: DataFrame, campaigns, lateness_days: int) -> DataFrame:
    """Streaming merge whose state for a campaign is dropped once the watermark passes its close.

    The close time is both the event-time column and a grouping key, so the
    state store evicts a campaign's groups when rows of a later campaign move
    the watermark past it. Rows for a closed campaign are ignored.
    """
    closing = events.withColumn("close_ts", _close_ts(campaigns, lateness_days)).withWatermark("close_ts", "0 seconds")
    return (closing.groupBy("task_id", "acct", "close_ts")
            .agg(*[F.max(x).alias(x) for x in ("targeted", "delivered", "clicked", "booked")])
            .drop("close_ts"))


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """Funnel counts over the accounts that were sent each campaign."""
    return funnel_counts(merge_flags(flags).where(F.col("targeted") == 1))


COMPACT_EVERY = 20


def _current_flags(spark: SparkSession, flags_path: str, compact_path: str, upto: int) -> DataFrame:
    """Merged flags: the latest compaction of an earlier batch plus the deltas after it.

    The compaction of batch ``upto`` itself may exist if the stream stopped
    before that batch was committed; it is written anew and not read.
    """
    try:
        latest = spark.read.parquet(compact_path).where(F.col("v") < upto).agg(F.max("v").alias("v")).first()["v"]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = None  # nothing has been compacted yet
    deltas = spark.read.parquet(flags_path).where(F.col("batch") <= upto)
    if latest is None:
        return merge_flags(deltas.drop("batch"))
    base = spark.read.parquet(compact_path).where(F.col("v") == latest).drop("v")
    return merge_flags(base.unionByName(deltas.where(F.col("batch") > latest).drop("batch")))


def run_streaming_funnel(spark: SparkSession, root: str, base: str, campaigns=CAMPAIGNS,
                         available_now: bool = True, compact_every: int = COMPACT_EVERY,
                         close_after_days: int | None = None) -> DataFrame:
    """Run (or resume) the streaming funnel; returns the funnel table when the input is drained.

    ``base`` holds the checkpoint, the stored flag deltas, their periodic
    compactions and the funnel table; running again with the same ``base``
    resumes from the checkpoint. Every ``compact_every`` batches the flags are
    merged into a new compaction version, so each batch reads one compaction
    and at most ``compact_every`` deltas. Older files are left in place.

    With ``close_after_days`` set, a campaign's state is evicted once the
    stream has moved that many days past its attribution window (see
    :func:`merge_flags_with_close`); without it, state is kept for every
    (campaign, account) seen, and late rows always count.
    """
    flags_path = os.path.join(base, "flags")
    compact_path = os.path.join(base, "compacted")
    funnel_path = os.path.join(base, "funnel")
    events = funnel_events(stream_table(spark, root, "sms_sends"), stream_table(spark, root, "sms_clicks"),
                           stream_table(spark, root, "bookings"), campaigns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(flags_path, f"batch={batch_id}"))
        flags = _current_flags(session, flags_path, compact_path, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            flags.write.mode("overwrite").parquet(os.path.join(compact_path, f"v={batch_id}"))
            flags = session.read.parquet(os.path.join(compact_path, f"v={batch_id}"))
        funnel_from_flags(flags).write.mode("overwrite").parquet(funnel_path)

    merged = (merge_flags(events) if close_after_days is None
              else merge_flags_with_close(events, campaigns, close_after_days))
    writer = (merged.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(base, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return spark.read.parquet(funnel_path)
