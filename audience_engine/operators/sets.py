"""Set operations on account sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def any_of(*audiences: DataFrame, key: str = "acct") -> DataFrame:
    """Set union."""
    return union_all(*[a.select(key) for a in audiences]).distinct()


def all_of(*audiences: DataFrame, key: str = "acct") -> DataFrame:
    """Intersection as chained semi joins."""
    first, *rest = audiences
    out = first.select(key).distinct()
    for other in rest:
        out = out.join(other.select(key), key, "left_semi")
    return out


def difference(a: DataFrame, b: DataFrame, key: str = "acct") -> DataFrame:
    """Distinct keys of ``a`` not in ``b``."""
    return a.select(key).distinct().join(b.select(key), key, "left_anti")
