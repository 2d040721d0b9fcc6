"""Account keys.

Accounts arrive spelled many ways. The key is the raw value with leading and
trailing U+0020 spaces removed and lower-cased; tabs and other white space stay
part of the key. Rows whose key is NULL or empty never reach a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_account(col: Column | str) -> Column:
    """``lower(trim(x))``; Spark's ``trim`` strips only U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def with_account(df: DataFrame, raw: str = "raw_acct", out: str = "acct") -> DataFrame:
    """Add the normalised key and drop rows whose key is NULL or empty."""
    return df.withColumn(out, normalize_account(raw)).where(F.length(F.col(out)) > 0)


def blank_key(raw: str = "raw_acct") -> Column:
    """True where the normalised key would be NULL or empty."""
    key = normalize_account(raw)
    return key.isNull() | (F.length(key) == 0)
