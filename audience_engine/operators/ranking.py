"""Global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted inside each
partition; a row's rank is its position in the partition plus the number of
rows in all earlier partitions. The positions are frozen with a reliable
checkpoint first, because range boundaries come from a sample and must not move
between the count and the numbering. Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.draws import uniform_draw
from audience_engine.operators.lineage import checked_broadcast, freeze

_POSITION_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_rows(df: DataFrame, order: list[Column], out: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N by ``order`` (which must be a total order), exactly and in parallel."""
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))))
    frozen = freeze(ranged)
    counts = {r["_part"]: r["count"] for r in frozen.groupBy("_part").count().collect()}
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          F.col("_part") + 1)
    return frozen.withColumn(out, offset + F.col("_pos") + F.lit(1)).drop("_part", "_pos")


def global_rank(scores: DataFrame, score: str = "prob1", key: str = "acct", out: str = "rn",
                num_partitions: int | None = None) -> DataFrame:
    """``rn`` = 1..N by descending score, ties by key ascending."""
    return rank_rows(scores, [F.col(score).desc(), F.col(key).asc()], out, num_partitions)


def rank_within(df: DataFrame, groups: list[str], order: list[Column], out: str = "rn") -> DataFrame:
    """Number the rows of each group 1..n by ``order``, without a task that holds a whole group.

    NULLs form a group of their own. The groups should be few, as the first rank
    of each is sent to all tasks.
    """
    ranked = rank_rows(df, [*[F.col(g).asc() for g in groups], *order], "_rank")
    first = ranked.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.min("_rank").alias("_first"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    return ranked.join(checked_broadcast(first), reduce(and_, same)).withColumn(
        out, F.col("_rank") - F.col("_first") + 1).select(*df.columns, out)


def values_at_ranks(df: DataFrame, value: str, ranks: list[int], key: str = "acct") -> list:
    """The values at the given ranks, largest first: exact quantiles. Ranks beyond the rows give None."""
    found = {r["_rank"]: r[value] for r in rank_rows(df.select(value, key), [F.col(value).desc(), F.col(key)], "_rank")
             .where(F.col("_rank").isin(ranks)).collect()}
    return [found.get(r) for r in ranks]


def rerank(survivors: DataFrame, by: str = "rn", key: str = "acct", out: str = "idx") -> DataFrame:
    """Gap-free numbering of the rows left after suppression, in ``by`` order."""
    return rank_rows(survivors, [F.col(by).asc(), F.col(key).asc()], out)


def bucket_of(rank: Column | str, total: Column | int, k: int) -> Column:
    """``floor((rn * k + N - 1) / N)``: 1..k for ranks 1..N.

    Differs from ``ntile``: for N = 7, k = 5 it gives 1, 2, 3, 3, 4, 5, 5.
    """
    rn = F.col(rank) if isinstance(rank, str) else rank
    n = F.lit(total) if isinstance(total, int) else total
    return F.floor((rn * F.lit(k) + n - F.lit(1)) / n).cast("int")


def rank_buckets(ranked: DataFrame, k: int = 5, rank: str = "rn", out: str = "bucket") -> DataFrame:
    """Adds the bucket of each rank; N is the number of ranked rows."""
    total = ranked.count()
    if total == 0:
        return ranked.withColumn(out, F.lit(None).cast("int"))
    return ranked.withColumn(out, bucket_of(rank, total, k))


def random_rank(df: DataFrame, seed: int | str = 0, key: str = "acct", out: str = "rand_rank") -> DataFrame:
    """A uniformly random permutation 1..N of the rows."""
    drawn = df.withColumn("_u", uniform_draw(f"random-rank:{seed}", key))
    return rank_rows(drawn, [F.col("_u").asc(), F.col(key).asc()], out).drop("_u")
