"""Projections, defaults, cutoffs and small aggregates shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
                    constants: dict | None = None, rename: dict | None = None) -> DataFrame:
    """Keep, rename and drop columns and add constant columns in one projection."""
    rename = rename or {}
    cols = [c for c in (keep if keep is not None else df.columns) if c not in set(drop)]
    out = [F.col(c).alias(rename.get(c, c)) for c in cols]
    out += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*out)


def fill_defaults(df: DataFrame, defaults: dict, casts: dict | None = None) -> DataFrame:
    """Per-column NULL defaults and casts as one ``select`` of ``coalesce``.

    The projection is written as SQL text, one parse for the whole list,
    which matters for wide feature tables.
    """
    from audience_engine.functions.predicates import sql_literal

    casts = casts or {}
    exprs = []
    for c in df.columns:
        e = f"coalesce(`{c}`, {sql_literal(defaults[c])})" if c in defaults else f"`{c}`"
        if c in casts:
            e = f"CAST({e} AS {casts[c]})"
        exprs.append(f"{e} AS `{c}`")
    return df.selectExpr(*exprs)


def score_cutoff(scores: DataFrame, threshold: float, score: str = "prob1") -> DataFrame:
    """Rows scoring strictly above the threshold."""
    return scores.where(F.col(score) > F.lit(float(threshold)))


def rank_cutoff(ranked: DataFrame, n: int, rank: str = "idx") -> DataFrame:
    """Rows ranked within the first ``n``; nested cutoffs give nested tiers."""
    return ranked.where(F.col(rank) <= F.lit(n))


def distinct_accounts(df: DataFrame, key: str = "acct") -> DataFrame:
    """Distinct keys."""
    return df.select(key).distinct()


def total_above(df: DataFrame, value: str, threshold: float, key: str = "acct", strict: bool = True) -> DataFrame:
    """Keys whose summed ``value`` exceeds the threshold; NULL values are skipped."""
    total = F.sum(value)
    cond = total > F.lit(threshold) if strict else total >= F.lit(threshold)
    return df.groupBy(key).agg(cond.alias("_keep")).where("_keep").select(key)


def pack_keys(df: DataFrame, group: str, sep: str = "&,", key: str = "acct") -> DataFrame:
    """One row per group with its distinct keys sorted by code point and joined by ``sep``.

    A group's string holds all of its keys, so callers choose groups whose size
    is bounded (see :func:`audience_engine.plans.audiences.packed_shards`).
    """
    return df.groupBy(group).agg(F.array_join(F.array_sort(F.collect_set(key)), sep).alias("packed"))
