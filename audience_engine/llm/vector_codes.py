"""Short codes for vectors: each part of a vector becomes the number of a nearby codebook entry.

The codebooks are fitted by rounds of assigning every part to its nearest entry
and moving the entries to the mean of their parts, all in whole numbers. Each
block of vectors is stored once with a tree of balls per part, built from the
middle out: anchors that take over the points nearest to them become the leaves,
and balls that lie close are joined up to the root. A ball keeps the sum and the
count of its points. A round hands the entries down the tree and strikes out
those that are nearest to no point of a ball; once a single one is left, the
ball's sum goes to it as a whole.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.workers import share
from audience_engine.operators.lineage import checked_broadcast
from audience_engine.session import work_path

BLOCK_VECTORS = 4096
# Beyond this, squared distances would not fit into 64 bits.
LARGEST_COMPONENT = 1 << 27


class BallTree:
    """Balls over whole-number points; the first ones are leaves, the last one holds all points."""

    def __init__(self, points: np.ndarray):
        members = self._anchored(points)
        leaves = len(members)
        self.left, self.right = np.zeros((2, 2 * leaves - 1), int)
        center = [points[m].mean(axis=0) for m in members]
        radius = [np.linalg.norm(points[m] - c, axis=1).max() for m, c in zip(members, center)]
        ball, cost = np.arange(leaves), np.full((leaves, leaves), np.inf)

        def join_costs(i: int, others: np.ndarray) -> None:
            c, r = np.array([center[ball[o]] for o in others]), np.array([radius[ball[o]] for o in others])
            cost[i, others] = cost[others, i] = np.linalg.norm(c - center[ball[i]], axis=1) + r + radius[ball[i]]
            cost[i, i] = np.inf

        for i in range(leaves):
            join_costs(i, np.arange(leaves))
        for node in range(leaves, 2 * leaves - 1):
            i, j = np.unravel_index(cost.argmin(), cost.shape)
            self.left[node], self.right[node] = ball[i], ball[j]
            members.append(np.concatenate([members[ball[i]], members[ball[j]]]))
            center.append(points[members[node]].mean(axis=0))
            radius.append(np.linalg.norm(points[members[node]] - center[node], axis=1).max())
            cost[j] = cost[:, j] = np.inf
            ball[i], ball[j] = node, -1
            if (ball >= 0).sum() > 1:
                join_costs(i, np.flatnonzero(ball >= 0))
        self.order, self.points = members[-1], points[members[-1]]
        self.center, self.radius, self.leaves = np.array(center), np.array(radius), leaves
        self.count = np.array([len(m) for m in members])
        self.sum = np.array([points[m].sum(axis=0) for m in members])
        self.start = np.zeros(2 * leaves - 1, int)
        for node in range(2 * leaves - 2, leaves - 1, -1):
            self.start[self.left[node]] = self.start[node]
            self.start[self.right[node]] = self.start[node] + self.count[self.left[node]]

    @staticmethod
    def _anchored(points: np.ndarray) -> list[np.ndarray]:
        """The points nearest to each of some anchors that lie far apart."""
        anchors, owner = [0], np.zeros(len(points), int)
        distance = np.linalg.norm(points - points[0], axis=1)
        while len(anchors) < math.isqrt(len(points)) and distance.max() > 0:
            new = distance.argmax()
            # A point closer to its anchor than half the way to the new one stays there.
            gap = np.linalg.norm(points[anchors] - points[new], axis=1)
            near = np.flatnonzero(2 * distance >= gap[owner])
            to_new = np.linalg.norm(points[near] - points[new], axis=1)
            taken = to_new < distance[near]
            owner[near[taken]], distance[near[taken]] = len(anchors), to_new[taken]
            anchors.append(new)
        return [np.flatnonzero(owner == i) for i in range(len(anchors))]

    def _parts_of(self, nodes: np.ndarray) -> np.ndarray:
        """Positions of all points in the balls ``nodes``, ball by ball."""
        count = self.count[nodes]
        return np.repeat(self.start[nodes] - np.cumsum(count) + count, count) + np.arange(count.sum())

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Balls, or single points, with their nearest entry; of equally near entries the first."""
        _, first = np.unique(entries, axis=0, return_index=True)
        gaps = np.linalg.norm(entries[:, None] - entries, axis=2)
        nodes, listed = np.array([len(self.count) - 1]), np.isin(np.arange(len(entries)), first)[None]
        while len(nodes):
            far = ((self.center[nodes][:, None] - entries) ** 2).sum(axis=2)
            best = np.where(listed, far, np.inf).argmin(axis=1)
            # Every point of the ball lies on the best entry's side; the last terms allow for rounding.
            beyond = (far - far[np.arange(len(nodes)), best][:, None]
                      > 2 * gaps[best] * self.radius[nodes][:, None] * (1 + 1e-9) + 1e-9 * far + 1e-6)
            listed = listed & ~beyond
            owned = listed.sum(axis=1) == 1
            yield nodes[owned], best[owned], True
            leaf = ~owned & (nodes < self.leaves)
            points = self._parts_of(nodes[leaf])
            exact = ((self.points[points][:, None] - entries) ** 2).sum(axis=2)
            allowed = np.repeat(listed[leaf], self.count[nodes[leaf]], axis=0)
            yield points, np.where(allowed, exact, np.iinfo(np.int64).max).argmin(axis=1), False
            inner = ~owned & (nodes >= self.leaves)
            nodes = np.concatenate([self.left[nodes[inner]], self.right[nodes[inner]]])
            listed = np.concatenate([listed[inner]] * 2)

    def add_to(self, entries: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add the points of this tree to the sum and count of their nearest entries."""
        for found, entry, balls in self.nearest(entries):
            np.add.at(sums, entry, self.sum[found] if balls else self.points[found])
            np.add.at(counts, entry, self.count[found] if balls else 1)

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and the squared distance to it, in the points' first order."""
        code = np.zeros(len(self.points), int)
        for found, entry, balls in self.nearest(entries):
            code[self._parts_of(found) if balls else found] = np.repeat(entry, self.count[found]) if balls else entry
        back = np.argsort(self.order)
        return code[back], ((self.points - entries[code]) ** 2).sum(axis=1)[back]


def _fit(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: move each entry to the mean of the parts nearest to it, rounded down."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts.
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                for tree, book, t in zip(pickle.loads(trees), books, total):
                    tree.add_to(book, t[:, :-1], t[:, -1])
        for part, t in enumerate(total):
            entry, position = np.indices(t.shape)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(t.size, part)), pa.array(entry.ravel()),
                                              pa.array(position.ravel()), pa.array(t.ravel())], names=names)

    names = ["part", "entry", "position", "total"]
    rows = (blocks.select("trees").mapInArrow(sums, ", ".join(f"{n} bigint" for n in names))
            .groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect())
    found = {(r["part"], r["entry"], r["position"]): r["total"] for r in rows}
    moved = [b.copy() for b in books]
    for part, book in enumerate(moved):
        for entry in range(len(book)):
            if count := found[part, entry, book.shape[1]]:
                book[entry] = [found[part, entry, i] // count for i in range(book.shape[1])]
    return moved


def vector_codes(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                 steps: int = 4096) -> DataFrame:
    """Replace each vector by one codebook entry per part.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components are counted in whole ``1 / steps``, rounded down. The
    codebooks start from the vectors with the smallest ids and have at most 256
    entries. Returns ``vec_id, code, error, label_error, codebooks_sha256``:
    the entries' numbers in hexadecimal, the squared distance to them, that
    distance summed over all vectors with the same label, and a checksum of the
    codebooks. Vectors are left out if they are NULL, hold a NULL, a number that
    isn't finite or one beyond 2^27 steps, or differ in length from the first
    one. Repeated rows are coded as often as they come.
    """
    spark = embeddings.sparkSession
    limit = LARGEST_COMPONENT / steps
    kept = embeddings.where(f"size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                            f"and abs(x) < {limit}D)").select(
        "vec_id", "label", F.expr(f"transform(embedding, x -> floor({steps}D * double(x)))").alias("vector"))
    first = kept.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return kept.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    size = len(first[0]["vector"])
    books = np.array_split(np.array([r["vector"] for r in first if len(r["vector"]) == size]), parts, axis=1)
    kept = kept.where(F.size("vector") == size)
    share(spark, None)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                points = block["vector"].flatten().to_numpy().reshape(-1, size)
                trees = pickle.dumps([BallTree(p) for p in np.array_split(points, parts, axis=1)])
                whole = [pa.ListArray.from_arrays([0, block.num_rows], block[c]) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([trees])], names=["vec_id", "label", "trees"])

    path = work_path(spark, "vector-codes")
    types = {c: kept.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    lists = ", ".join(f"{c} array<{t}>" for c, t in types.items())
    (kept.repartition(math.ceil(kept.count() / BLOCK_VECTORS) or 1)
     .mapInArrow(build, f"{lists}, trees binary").write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")
    for _ in range(rounds):
        books = _fit(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [[t.codes(b) for t, b in zip(pickle.loads(trees), books)] for trees in batch["trees"].to_pylist()]
            codes = [[bytes(c).hex() for c in np.stack([c for c, _ in block], axis=1).astype(np.uint8)] for block in coded]
            errors = [sum(e for _, e in block) for block in coded]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes), pa.array(errors)],
                                             names=["vec_id", "label", "code", "error"])

    (blocks.mapInArrow(encode, f"{lists}, code array<string>, error array<bigint>")
     .select(F.inline(F.arrays_zip("vec_id", "label", "code", "error"))).write.parquet(f"{path}/codes"))
    codes = spark.read.parquet(f"{path}/codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return codes.join(checked_broadcast(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all stored embeddings."""
    return vector_codes(read(spark, root, "embeddings", "vec_id", "embedding", "label"))
