"""Joins on the account key.

Every job normalises keys once, on read, so the joins below compare plain
``acct`` columns and Spark can reuse the hash partitioning of an earlier
aggregate on ``acct`` instead of shuffling again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_flag(facts: DataFrame, dim: DataFrame, key: str, attr: str, out: str) -> DataFrame:
    """0/1 flag: does a dimension row with this key carry a non-NULL ``attr``.

    The dimension is reduced to distinct keys first, so a repeated key never
    multiplies fact rows.
    """
    keys = dim.where(F.col(attr).isNotNull()).select(key).distinct().withColumn(out, F.lit(1))
    return facts.join(keys, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def membership_flag(df: DataFrame, members: DataFrame, name: str, key: str = "acct") -> DataFrame:
    """Adds ``name`` = 1 for keys present in ``members``."""
    m = members.select(key).distinct().withColumn(name, F.lit(1))
    return df.join(m, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def keep_members(df: DataFrame, members: DataFrame, key: str = "acct") -> DataFrame:
    """Semi join."""
    return df.join(members.select(key), key, "left_semi")


def exclude_members(df: DataFrame, *lists: DataFrame, key: str = "acct") -> DataFrame:
    """Anti join against the union of one or more lists."""
    if not lists:
        return df
    union = reduce(lambda a, b: a.unionByName(b), [l.select(key) for l in lists])
    return df.join(union, key, "left_anti")


def repeat_recipients(sends: DataFrame, a, b, task_col: str = "task_id", key: str = "acct") -> DataFrame:
    """Accounts messaged in both campaign ``a`` and campaign ``b``."""
    first = sends.where(F.col(task_col) == a).select(key)
    second = sends.where(F.col(task_col) == b).select(key)
    return first.join(second, key, "left_semi").distinct()


def restore_original_key(df: DataFrame, spellings: DataFrame, key: str = "acct", raw: str = "raw_acct") -> DataFrame:
    """Map each key to its smallest raw spelling; keys without one drop out."""
    smallest = spellings.where(F.col(raw).isNotNull()).groupBy(key).agg(F.min(raw).alias(raw))
    return df.join(smallest, key, "inner")
