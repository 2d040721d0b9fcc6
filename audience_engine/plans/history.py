"""Persistent send history per account and campaign.

The history is a Parquet table with one summary per account, campaign and day,
partitioned by campaign and day. A merge replaces the days that arrive as a
whole and leaves all others; reading adds the days up. So late sends add to an
account's count, and merging a day twice, merging campaigns in any order, or
repeating a merge that stopped all leave the same table as one merge of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.keys import with_account

STORED = "acct string, first_send_ts timestamp_ntz, sends bigint, delivered int, task_id bigint, dt date"


def send_summary(sends: DataFrame, *more: str) -> DataFrame:
    """``(acct, task_id, first_send_ts, sends, delivered)`` per account, campaign and ``more`` columns."""
    rows = with_account(sends.where(F.col("task_id").isNotNull()))
    return rows.groupBy("acct", F.col("task_id").cast("bigint").alias("task_id"), *more).agg(
        F.min("send_ts").cast("timestamp_ntz").alias("first_send_ts"),
        F.count(F.lit(1)).alias("sends"),
        F.max(F.when(F.col("status") == 1, 1).otherwise(0)).cast("int").alias("delivered"))


def merge_campaigns(history_path: str, sends: DataFrame, task_ids=None) -> None:
    """Store the listed campaigns (all when ``task_ids`` is None), replacing the days that ``sends`` holds.

    ``sends`` must hold all of a day's rows of a campaign, as a daily partition of the send log does.
    """
    rows = sends if task_ids is None else sends.where(F.col("task_id").isin(list(task_ids)))
    (send_summary(rows, "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task_id", "dt").parquet(history_path))


def merge_campaign(history_path: str, sends: DataFrame, task_id: int) -> None:
    """Store one campaign's rows."""
    merge_campaigns(history_path, sends, [task_id])


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All days of each account and campaign, added up."""
    return spark.read.schema(STORED).parquet(history_path).groupBy("acct", "task_id").agg(
        F.min("first_send_ts").alias("first_send_ts"), F.sum("sends").alias("sends"),
        F.max("delivered").alias("delivered"))


def merge_all(spark: SparkSession, history_path: str, sends: DataFrame, task_ids=None) -> DataFrame:
    """Merge every campaign (or the given ones) and return the history table."""
    merge_campaigns(history_path, sends, task_ids)
    return read_history(spark, history_path)
