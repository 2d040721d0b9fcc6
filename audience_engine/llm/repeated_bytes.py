"""Removal of every passage that also occurs elsewhere, byte by byte.

A window of bytes is repeated if it also starts at another place. To bring equal
windows together without moving all texts, each window is named after the least
hash of the short strings in it. Neighbouring windows mostly share their name and
form a stretch. Where a name occurs once, nothing is repeated. Where it stands
for equal stretches only, all of them are. The stretches of all other names go,
each text once, to shards in which sorted suffixes show how much neighbours have
in common.

Names shared by very many different stretches are split: each of their windows is
named after all of its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.suffix_order import sort_suffixes
from audience_engine.llm.tables import read
from audience_engine.llm.workers import share
from audience_engine.operators.lineage import checked_broadcast
from audience_engine.session import work_path

WINDOW_BYTES, ANCHOR_BYTES = 200, 64
# Windows hashed at once, so that long texts take no more memory.
PIECE = 1 << 17
# Bytes of stretches in a shard, and different stretches of one name that may go to the same shard.
SHARD_BYTES, MOST_OF_NAME = 1 << 21, 4_000
MOST_BROADCAST = 2_000_000
STRETCH = "name bigint, content bigint, doc_id bigint, twin bigint, start bigint, windows bigint"


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))


class Hashes:
    """Rolling hashes of a text: a string's hash is a sum over its bytes, weighted by place and shifted to the front."""

    BASE = 0x9E3779B97F4A7C15
    BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, longest: int):
        self.up, self.down = _powers(self.BASE, longest), _powers(pow(self.BASE, -1, 1 << 64), longest)

    def sums(self, data: bytes) -> np.ndarray:
        values = self.BYTE[np.frombuffer(data, np.uint8)]
        return np.append(np.uint64(0), np.cumsum(values * self.up[:len(values)]))

    def of(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        found = (sums[stop] - sums[start]) * self.down[start]
        found = (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(32)


def _least_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` neighbours."""
    total, span = len(values) - count + 1, 1
    while span * 2 <= count:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:total], values[count - span:count - span + total])


def stretches(data: bytes, hashes: Hashes, window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``name, content, start, windows`` of neighbouring windows with the same name."""
    for begin in range(0, len(data) - window + 1, PIECE):
        piece = data[begin:begin + PIECE + window - 1]
        sums, at = hashes.sums(piece), np.arange(len(piece) - anchor + 1)
        short = hashes.of(sums, at, at + anchor)
        names = _least_of(short, window - anchor + 1)
        # A stretch also ends where the string that named it does, so that no window occurs twice in it.
        start = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (short[:len(names) - 1] == names[:-1])))
        stop = np.append(start[1:], len(names))
        yield names[start], hashes.of(sums, start, stop + window - 1), begin + start, stop - start


def _repeated_windows(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Which windows of a shard's stretches are repeated, as ranges: one place in sorted order tells."""
    rows = rows.drop_duplicates(["name", "content"])
    text = np.frombuffer(b"".join(b + b"\0" for b in rows["text"]), np.uint8).astype(np.int32) + 2
    begin = np.cumsum([0, *(len(b) + 1 for b in rows["text"])])
    text[begin[1:] - 1] = 1
    order, common = sort_suffixes(np.append(text, 0))
    alike = np.append(common, 0) >= window
    found = np.zeros(len(text) + 1, bool)
    found[order[alike[1:] | alike[:-1]]] = True
    windows = np.diff(begin) - window
    for i in np.flatnonzero(rows["copies"] > 1):
        found[begin[i]:begin[i] + windows[i]] = True
    owner = np.repeat(np.arange(len(rows)), np.diff(begin))
    # A window that would reach into the next stretch is none.
    found = found[:-1] & (np.arange(len(text)) - begin[owner] < windows[owner])
    edge = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
    first, last = edge[::2], edge[1::2]
    own = owner[first]
    return pd.DataFrame({"name": rows["name"].to_numpy()[own], "content": rows["content"].to_numpy()[own],
                         "skip": first - begin[own], "repeated": last - first})


def _found_by_sorting(contested: DataFrame, texts: DataFrame, window: int, anchor: int, most_of_name: int,
                      path: str) -> DataFrame:
    """``name, content, skip, repeated``: ranges of repeated windows in stretches whose name is shared by others."""
    spark = contested.sparkSession
    once = contested.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "twin", "start", "windows")).alias("at"))
    crowded = once.groupBy("name").count().where(F.col("count") > most_of_name).select("name", F.lit(True).alias("split"))
    places = (once.join(crowded, "name", "left").groupBy("at.doc_id", "at.twin")
              .agg(F.collect_list(F.struct("name", "content", "copies", "at.start", "at.windows", "split")).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"].to_pylist()):
                text = text.as_py()
                rows = [{**p, "text": text[p["start"]:p["start"] + p["windows"] + window - 1]} for p in places]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("split", pa.bool_()),
                        ("text", pa.binary())])
    (texts.join(places, ["doc_id", "twin"]).select("text", "places")
     .mapInArrow(cut, "name bigint, content bigint, copies bigint, split boolean, text binary")
     .write.parquet(f"{path}/contested"))
    cuts = spark.read.parquet(f"{path}/contested")
    shards = math.ceil((cuts.agg(F.sum(F.length("text"))).first()[0] or 0) / SHARD_BYTES) or 1
    by_order = (cuts.where("split is null").repartition(shards, "name")
                .groupBy(F.pmod(F.xxhash64("name"), F.lit(shards)).alias("shard"))
                .applyInPandas(lambda rows: _repeated_windows(rows, window),
                               "name bigint, content bigint, skip bigint, repeated bigint"))

    def whole_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(PIECE + window)
        for batch in batches:
            for name, content, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                for own, _, start, _ in stretches(text, hashes, window, window):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), name)), pa.array(np.full(len(own), content)),
                         pa.array(np.full(len(own), copies)), pa.array(start), pa.array(own.view(np.int64))],
                        names=["name", "content", "copies", "skip", "window"])

    windows = cuts.where("split").select("name", "content", "copies", "text").mapInArrow(
        whole_names, "name bigint, content bigint, copies bigint, skip bigint, window bigint")
    again = windows.groupBy("window").agg(F.sum("copies").alias("places")).where("places > 1")
    return by_order.unionByName(windows.join(again, "window", "left_semi").select(
        "name", "content", "skip", F.lit(1).cast("bigint").alias("repeated")))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES,
                          most_of_name: int = MOST_OF_NAME) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts elsewhere in ``docs``.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored, and NULL is read as the empty text. All occurrences go, the first
    one too, and those within one document count as well. Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept``: the sizes in bytes, the number of
    removed runs and the bytes that are left, which can end within a character.
    Repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    share(spark, None)
    path = work_path(spark, "repeated-bytes")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # Rows with one id are told apart by their text; where that is the same too, so is the result.
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("twin"), text.alias("text"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(PIECE + window)
        for batch in batches:
            found = []
            for doc, twin, data in zip(batch["doc_id"].to_pylist(), batch["twin"].to_pylist(), batch["text"]):
                for names, contents, start, count in stretches(data.as_py(), hashes, window, anchor):
                    found.append((names.view(np.int64), contents.view(np.int64), np.full(len(start), doc),
                                  np.full(len(start), twin), start, count))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=[c.split()[0] for c in STRETCH.split(", ")])

    texts.where(F.length("text") >= window).mapInArrow(name, STRETCH).write.parquet(f"{path}/stretches")
    found = spark.read.parquet(f"{path}/stretches")
    (found.groupBy("name").agg(F.count("*").alias("places"), (F.min("content") == F.max("content")).alias("equal"))
     .where("places > 1").select("name", "equal").write.parquet(f"{path}/names"))
    found.join(checked_broadcast(spark.read.parquet(f"{path}/names"), MOST_BROADCAST), "name").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    contested = shared.where("not equal").drop("equal")
    (_found_by_sorting(contested, texts, window, anchor, most_of_name, path)
     .write.parquet(f"{path}/sorted"))
    ranges = (shared.where("equal").select("doc_id", "twin", "start", "windows")
              .unionByName(contested.join(spark.read.parquet(f"{path}/sorted"), ["name", "content"])
                           .select("doc_id", "twin", (F.col("start") + F.col("skip")).alias("start"),
                                   F.col("repeated").alias("windows")))
              .groupBy("doc_id", "twin").agg(F.collect_list("start").alias("start"),
                                             F.collect_list("windows").alias("windows")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, start, count in zip(*(batch[c] for c in ("doc_id", "text", "start", "windows"))):
                data, removed = np.frombuffer(data.as_py(), np.uint8), 0
                change = np.zeros(len(data) + 1, np.int64)
                if start.is_valid:
                    begin, length = start.values.to_numpy(), count.values.to_numpy()
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + length + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc.as_py(), len(data), removed, spans, data[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(ranges, ["doc_id", "twin"], "left").select("doc_id", "text", "start", "windows")
            .mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of each stored document, with a checksum."""
    left = remove_repeated_bytes(read(spark, root, "documents", "doc_id", "text"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
