"""Exact top-k search by inner product, with KD-trees.

The vectors are dealt to shards of bounded size. Each shard becomes a file in
the shared folder: a balanced tree of median splits along the widest dimension,
with the tight bounding box of every node. A search walks a tree from the node
whose box allows the highest inner product, and stops once no box allows more
than the k-th best score so far. That score is carried on from shard to shard.

A task searches a block of queries in a run of shards, so that its work and
memory stay bounded; the best of all runs are merged by query.
"""

from __future__ import annotations

import heapq
import io
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.workers import share
from audience_engine.session import work_path

SHARD_VECTORS = 16_384
LEAF_VECTORS = 512
SHARDS_IN_RUN = 64
QUERIES_IN_BLOCK = 128


class BoxTree:
    """Vectors in leaf order; node i has the children 2i + 1 and 2i + 2, and the last nodes are the leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS):
        depth = max(0, math.ceil(math.log2(max(1, len(ids) / leaf_vectors))))
        parts = [np.argsort(ids)]
        boxes = [(vectors[p].min(axis=0), vectors[p].max(axis=0)) for p in parts]
        for _ in range(depth):
            halves = []
            for p in parts:
                widest = np.ptp(vectors[p], axis=0).argmax()
                order = p[np.argpartition(vectors[p, widest], len(p) // 2)]
                halves += [order[:len(p) // 2], order[len(p) // 2:]]
            parts = halves
            boxes += [(vectors[p].min(axis=0), vectors[p].max(axis=0)) for p in parts]
        order = np.concatenate(parts)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = (np.array(x) for x in zip(*boxes))
        self.bounds = np.cumsum([0, *map(len, parts)])

    def save(self, out) -> None:
        np.savez(out, ids=self.ids, vectors=self.vectors, low=self.low, high=self.high, bounds=self.bounds)

    @classmethod
    def load(cls, data: bytes) -> BoxTree:
        tree = cls.__new__(cls)
        tree.__dict__.update(np.load(io.BytesIO(data)))
        return tree

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, best: list[tuple[np.ndarray, np.ndarray]]):
        """Improve ``best``, the ``(scores, ids)`` found so far for each query, in place."""
        allowed = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        leaves = len(self.bounds) - 1
        for q, query in enumerate(queries):
            scores, ids = best[q]
            limit, bound = scores[-1] if len(scores) == k else -np.inf, allowed[q]
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= limit:
                _, node = heapq.heappop(waiting)
                if node < leaves - 1:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= limit:
                            heapq.heappush(waiting, (-bound[child], child))
                    continue
                part = slice(*self.bounds[node - leaves + 1:node - leaves + 3])
                found = self.vectors[part] @ query
                keep = (found >= limit) & (self.ids[part] != query_ids[q])
                scores, ids = np.append(scores, found[keep]), np.append(ids, self.ids[part][keep])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                limit = scores[-1] if len(scores) == k else -np.inf
            best[q] = scores, ids


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    products sum to less than 2 ** 53. Returns ``query_id, rank, vec_id,
    score``; equal scores rank by ``vec_id``, and a query has fewer rows if
    there are fewer vectors. Vectors are compared with those of their own
    length. ``folder`` is a new folder that all executors can reach.
    """
    spark = vectors.sparkSession
    share(spark, None)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    shards = math.ceil(vectors.count() / SHARD_VECTORS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree, name = BoxTree(rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)), uuid.uuid4().hex
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{path}/{name}.npz") as out:
            data = io.BytesIO()
            tree.save(data)
            out.write(data.getbuffer())
        return pd.DataFrame({"size": [len(rows["vector"].iloc[0])], "name": [name]})

    sized = [t.select(F.col("vec_id").cast("bigint"), "vector", F.size("vector").alias("size")).where("size > 0")
             for t in (vectors, queries)]
    (sized[0].withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, shards)))).groupBy("size", "shard")
     .applyInPandas(build, "size int, name string").write.parquet(f"{folder}/shards"))
    runs = (spark.read.parquet(f"{folder}/shards")
            .withColumn("run", F.floor((F.row_number().over(Window.partitionBy("size").orderBy("name")) - 1)
                                       / SHARDS_IN_RUN))
            .groupBy("size", "run").agg(F.sort_array(F.collect_list("name")).alias("names")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)
        best = [(np.array([], float), np.array([], np.int64))] * len(ids)
        store, path = fs.FileSystem.from_uri(folder)
        for name in rows["names"].iloc[0]:
            with store.open_input_stream(f"{path}/{name}.npz") as source:
                BoxTree.load(source.read()).search(ids, matrix, k, best)
        return pd.DataFrame({"query_id": np.repeat(ids, [len(s) for s, _ in best]),
                             "vec_id": np.concatenate([i for _, i in best]),
                             "score": np.concatenate([s for s, _ in best]).astype(np.int64)})

    blocks = math.ceil(queries.count() / QUERIES_IN_BLOCK)
    # The rows are few bytes and much work, so their number, not their size, decides how many tasks share them.
    found = (sized[1].withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))).join(runs, "size")
             .repartition(max(1, blocks) * math.ceil(max(1, shards) / SHARDS_IN_RUN), "size", "run", "block")
             .groupBy("size", "run", "block").applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id, vector``: each component as whole ``1 / steps``, rounded down.

    Vectors that are NULL or hold a NULL or a number that isn't finite are left out.
    """
    return embeddings.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
                            "and abs(x) < double('infinity'))").select(
        "vec_id", F.expr(f"transform(embedding, x -> floor({steps}D * double(x)))").alias("vector"))


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 best matches of every twentieth stored embedding among all others."""
    vectors = whole_vectors(read(spark, root, "embeddings", "vec_id", "embedding"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k, work_path(spark, "box-trees"))
