"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import work_path


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one around: for each node its larger neighbours, or itself and the smaller ones."""
    both = edges.select("a", "b")
    if larger:
        both = both.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    linked = joined.where("b > a") if larger else joined.union(least.selectExpr("a", "a as b", "m"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a``, ``b``): the smallest node that each one reaches.

    Alternates two steps that hang each node's neighbours on its smallest one,
    until nothing changes; the number of rounds grows with the logarithm of the
    graph's size. Every round is stored in the shared folder. Loops and repeated
    edges do no harm.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = work_path(spark, "edges")
        df.write.parquet(path)
        return spark.read.parquet(path)

    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        # Rows and a checksum tell whether a round has changed anything.
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark, now = seen, stored(_star(_star(now, larger=True), larger=False).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
