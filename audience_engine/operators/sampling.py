"""Top-k, samples and random shards.

Samples use the hash draw of :mod:`audience_engine.functions.draws`, so they
are reproducible and survive recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.draws import uniform_draw
from audience_engine.operators.ranking import rank_rows


def top_k(df: DataFrame, k: int, by: str = "idx", key: str = "acct") -> DataFrame:
    """The ``k`` rows with the smallest ``by``, ranked in parallel so that no task merges them."""
    return rank_rows(df, [F.col(by).asc(), F.col(key).asc()], "_k").where(F.col("_k") <= k).drop("_k")


def first_drawn(df: DataFrame, k: int, draw: str, key: str = "acct") -> DataFrame:
    """The ``k`` rows with the smallest ``draw``, a uniform number in [0, 1), or all if there are fewer.

    Only rows that can be among them are sorted: those below a bound that, by
    chance, leaves enough of them. Should it leave too few, all rows are sorted.
    """
    total = df.count()
    if total <= k:
        return df
    likely = df.where(F.col(draw) < (k + 6 * k ** 0.5 + 10) / total)
    return top_k(likely if likely.count() >= k else df, k, by=draw, key=key)


def sample_fraction(df: DataFrame, p: float, seed: int | str = 0, key: str = "acct") -> DataFrame:
    """Bernoulli sample at rate ``p``."""
    return df.where(uniform_draw(f"sample:{seed}", key) < F.lit(float(p)))


def sample_about(df: DataFrame, n: int, seed: int | str = 0, key: str = "acct") -> DataFrame:
    """Bernoulli sample of expected size ``min(n, N)``."""
    total = df.count()
    if total <= n:
        return df
    return df.where(uniform_draw(f"about:{seed}", key) < F.lit(n / total))


def sample_exact(df: DataFrame, n: int, seed: int | str = 0, key: str = "acct") -> DataFrame:
    """Exactly ``min(n, N)`` rows, every subset of that size equally likely."""
    drawn = df.withColumn("_u", uniform_draw(f"exact:{seed}", key))
    return first_drawn(drawn, n, "_u", key).drop("_u")


def random_shards(df: DataFrame, k: int, seed: int | str = 0, key: str = "acct", out: str = "shard") -> DataFrame:
    """Disjoint, exhaustive shards 1..k of roughly equal size."""
    return df.withColumn(out, (F.floor(uniform_draw(f"shard:{seed}", key) * k) + 1).cast("int"))
