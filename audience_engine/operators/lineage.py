"""Cutting lineage and checking sizes before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import checkpoint_dir

# Largest lookup, in rows, that a job may broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def freeze(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder.

    Used where a plan would otherwise be evaluated twice with results that
    must agree (sampled range boundaries) or where a plan grows with each step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``limit`` rows; else leave the join to a shuffle."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df
