"""Exact join of similar texts by the Jaccard similarity of their word shingles.

1. Each text becomes a set of hashed shingles. Equal sets go on as one.
2. Shingles are dealt to segments, slightly more than two linked sets can differ
   in, so that linked sets agree in a whole segment. Sets with an equal segment
   are brought together; everything else never meets. Below nine tenths, segments
   would hold so few shingles that unlike texts agree in them. Bands of minimum
   hashes take their place there, which miss one of 10^8 pairs at the threshold.
3. Within such a group, sets are joined by their relations. An inverted index
   lists the sets of each shingle by size, so that lists are read in blocks and
   all sets of unfitting sizes are skipped. Overlaps are counted in full for one
   set only; those of the next, the most similar one, follow from them by the few
   shingles in which the two differ.
4. Groups of many sets are cut into parts, and each pair of parts is a task.

Links that don't join anything new are not kept, so a group of n copies gives
n - 1 links and not n * n. A set's identity and its segments are 64-bit hashes;
its shingles are kept as 40 bits each, which of two unlike sets of a thousand
shingles makes one seem shared in one of a million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.shingles import WordHashes, mix, shingle_hashes
from audience_engine.llm.tables import read
from audience_engine.llm.workers import share
from audience_engine.operators.components import components
from audience_engine.session import work_path

TOKENS_AT_ONCE = 1 << 19
SETS_IN_PART = 3000
LEAST_PERCENT_FOR_SEGMENTS = 90
BANDS = 64
# The least probability that two linked sets agree in a given band.
BAND_AGREEMENT = 0.25
TOKEN_BYTES = 5
# Sets with a possible partner that may be named to every executor, at 16 bytes each; more of them are shuffled.
MOST_BROADCAST = 2_000_000


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Upper sizes of classes so wide that linked sets lie in the same or in neighbouring ones."""
    tops = [1]
    while len(tops) < 2 or tops[-2] < largest:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


def segment_keys(tokens: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set number, key)`` such that linked sets have a key in common.

    ``tokens`` holds the distinct shingles of all sets, which begin at
    ``starts``. Two linked sets of at most ``top`` members differ in at most
    ``(100 - percent) * 2 * top / (100 + percent)``. Each set is cut for its own
    size class and for the next one, where larger partners are.
    """
    sizes = np.diff(np.append(starts, len(tokens)))
    tops = size_classes(int(sizes.max()), percent)
    rows, keys = [], []
    for step in (0, 1):
        level = np.searchsorted(tops, sizes) + step
        differ = (100 - percent) * 2 * tops[level] // (100 + percent)
        # Sets may also agree in segments that are empty in both. Those serve as keys only where a set has
        # more of them than there are segments to spare.
        spare = np.where(differ >= 8, 2, 0)
        segments = differ + 1 + spare
        first = np.cumsum(segments) - segments
        of = np.repeat(np.arange(len(sizes)), sizes)
        place = first[of] + (mix(tokens) >> np.uint64(33)).astype(np.int64) % segments[of]
        total = np.zeros(int(segments.sum()), np.uint64)
        np.add.at(total, place, mix(tokens ^ np.uint64(0x5851F42D4C957F2D)))
        members = np.bincount(place, minlength=len(total))
        owner = np.repeat(np.arange(len(sizes)), segments)
        empty = np.bincount(owner, members == 0, len(sizes))
        keep = (members > 0) | (empty > spare)[owner]
        number = np.arange(len(total)) - first[owner]
        keys.append(mix(total + mix((level[owner] * 1_000_003 + number).astype(np.uint64)))[keep])
        rows.append(owner[keep])
    return np.concatenate(rows), np.concatenate(keys)


def band_keys(tokens: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set number, key)`` such that linked sets have a key in common, but for one of 10^8 pairs.

    A key joins the minima of several hash functions over a set, as many as two
    linked sets share with the probability ``BAND_AGREEMENT``.
    """
    in_band = max(1, int(np.log(BAND_AGREEMENT) / np.log(percent / 100)))
    factors = mix(np.arange(1, 2 * BANDS * in_band + 1, dtype=np.uint64)).astype(np.uint32).reshape(BANDS, in_band, 2)
    short = (mix(tokens) >> np.uint64(32)).astype(np.uint32)
    hashed, keys = np.empty_like(short), []
    for band in factors:
        key = np.full(len(starts), len(keys), np.uint64)
        for flip, factor in band:
            np.bitwise_xor(short, flip, out=hashed)
            np.multiply(hashed, factor | np.uint32(1), out=hashed)
            key = mix(key + np.minimum.reduceat(hashed, starts))
        keys.append(key)
    return np.tile(np.arange(len(starts)), BANDS), np.concatenate(keys)


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel()


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that it reaches by links; exact, within one task."""
    n = len(sets)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    tokens, codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    members = [np.sort(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
    # The index: for each shingle the sets that hold it, by size.
    by_token = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(n), sizes)[by_token]
    begin = np.append(0, np.cumsum(np.bincount(codes, minlength=len(tokens))))
    parent = np.arange(n)
    open_ = np.ones(n, bool)

    def overlaps(shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        lists = [holders[begin[t]:begin[t + 1]] for t in shingles]
        block = [x if len(x) < 64 else x[x.searchsorted(low):x.searchsorted(high)] for x in lists]
        return np.bincount(np.concatenate(block), minlength=n) if block else np.zeros(n, np.int64)

    for start in range(n):
        if not open_[start]:
            continue
        # All smaller sets are done. A walk takes sets that may be linked with this one, and their lists are read
        # in the blocks of their own larger partners.
        widest = int(np.searchsorted(sizes, sizes[start] * 100 // percent, "right"))
        low, high = start, int(np.searchsorted(sizes, sizes[start] * 10_000 // percent ** 2, "right"))
        at, shared = start, overlaps(members[start], low, high)
        while True:
            open_[at] = False
            union = sizes[low:high] + sizes[at] - shared[low:high]
            linked = np.flatnonzero(100 * shared[low:high] >= percent * union) + low
            roots = np.unique(parent[np.append(linked, at)])
            if len(roots) > 1:
                parent[np.isin(parent, roots)] = roots[0]
            # Next comes the most similar set that is still open.
            likeness = np.where(open_[low:widest], shared[low:widest] / union[:widest - low], 0)
            after = int(likeness.argmax()) + low
            if likeness[after - low] < 0.5:
                break
            fewer = np.setdiff1d(members[at], members[after], assume_unique=True)
            more = np.setdiff1d(members[after], members[at], assume_unique=True)
            shared = shared - overlaps(fewer, low, high) + overlaps(more, low, high)
            at = after
    first = np.full(n, n)
    np.minimum.at(first, parent, order)
    result = np.empty(n, np.int64)
    result[order] = first[parent]
    return result


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, tokens`` of each text; texts without words have no ``set_id``."""
    share(docs.sparkSession, None)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()  # freed with the task, as Python workers live on and later jobs need their memory
        for batch in batches:
            sizes, ids, packed = [], [], []
            for text in batch["text"]:
                # Bytes split at ASCII white space and know no capitals but A to Z.
                words = (text.as_py() or "").encode().lower().split()
                tokens = np.unique(shingle_hashes(hashes.of(words), shingle_words))
                sizes.append(len(tokens))
                ids.append(int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])
                           if len(tokens) else None)
                packed.append(_pack(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "set_id", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sets, "doc_id bigint, n_shingles bigint, set_id bigint, tokens binary")


def set_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, key`` rows in which linked sets agree at least once."""
    cut = segment_keys if percent >= LEAST_PERCENT_FOR_SEGMENTS else band_keys

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, found[:-1])])
            rows, values = cut(np.concatenate(found), starts, percent)
            return pa.RecordBatch.from_arrays([pa.array(np.array(ids)[rows]), pa.array(values.view(np.int64))],
                                              ["set_id", "key"])

        for batch in batches:
            found, size = {}, 0  # copies need no keys of their own
            for set_id, tokens in zip(batch["set_id"].to_pylist(), batch["tokens"]):
                if set_id not in found:
                    found[set_id] = _unpack(tokens.as_py())
                    size += len(found[set_id])
                if size >= TOKENS_AT_ONCE:
                    yield block(list(found), list(found.values()))
                    found, size = {}, 0
            if found:
                yield block(list(found), list(found.values()))

    return sets.where("set_id is not null").select("set_id", "tokens").mapInArrow(keys, "set_id bigint, key bigint")


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links between the sets (``component``, ``set_id``, ``tokens``) of each group.

    A large group is cut into parts, and each part meets the first one. As a
    rule that links nearly all of its sets; only the rest then meets every part.
    """
    spark = groups.sparkSession

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        first = linked_groups([_unpack(t) for t in rows["tokens"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[first]})[ids != ids[first]]

    def within(rows: DataFrame, *keys: str) -> DataFrame:
        path = work_path(spark, "links")
        rows.groupBy("component", *keys).applyInPandas(join, "a bigint, b bigint").write.parquet(path)
        return spark.read.parquet(path)

    def parts_of(sets: DataFrame, name: str) -> DataFrame:
        return sets.groupBy("component").agg(F.ceil(F.count("*") / SETS_IN_PART).alias(name))

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(parts))

    sets = groups.select("component", "set_id", "tokens").join(parts_of(groups, "parts"), "component").withColumn(
        "part", own("parts"))
    links = within(sets.withColumn("part", F.explode(F.expr(
        "if(part = 0, sequence(least(1L, parts - 1), parts - 1), array(part))"))), "part")
    large = sets.where("parts > 1")
    if large.isEmpty():
        return links
    classes = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    named = large.join(classes, "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    most = (named.groupBy("component", "class").count().groupBy("component")
            .agg(F.max_by("class", F.struct("count", "class")).alias("most")))
    path = work_path(spark, "unlinked")
    (named.join(most, "component").where("class != most").select("component", "set_id", "tokens", "parts")
     .write.parquet(path))
    rest = spark.read.parquet(path)
    rests = parts_of(rest, "rests")
    each = large.join(rests, "component").select("component", "set_id", "tokens", "part",
                                                 F.explode(F.expr("sequence(0L, rests - 1)")).alias("rest"))
    meets = rest.join(rests, "component").select("component", "set_id", "tokens", F.explode(
        F.expr("sequence(0L, parts - 1)")).alias("part"), own("rests").alias("rest"))
    return links.unionByName(within(each.unionByName(meets), "part", "rest"))


def similar_documents(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Texts are linked when ``100 * shared >= percent * united`` shingles.
    ``component_id`` is the smallest ``doc_id`` that a document reaches by links.
    Fewer words than a shingle make one shingle. NULL texts and texts without
    words have no shingles and no links. Repeated rows stay repeated.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "sets")
    shingle_sets(docs, shingle_words).write.parquet(folder)
    sets = spark.read.parquet(folder)

    least = F.min("set_id").over(Window.partitionBy("key"))
    near = components(set_keys(sets, percent).select(F.col("set_id").alias("a"), least.alias("b")).where("a != b"))
    one = sets.select("set_id", "doc_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = near.join(one, near["node"] == one["set_id"]).select("component", "doc_id")
    if near.count() <= MOST_BROADCAST:
        chosen = F.broadcast(chosen)
    groups = sets.select("doc_id", "set_id", "tokens").join(chosen, "doc_id")
    linked = components(_links(groups, percent))

    named = (sets.select("doc_id", "n_shingles", "set_id").join(linked, sets["set_id"] == linked["node"], "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("c")))
    smallest = named.where("c is not null").groupBy("c").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "c", "left").select("doc_id", "n_shingles",
                                                    F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents that share at least nine tenths of their three-word shingles."""
    return similar_documents(read(spark, root, "documents", "doc_id", "text"))
