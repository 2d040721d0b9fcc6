"""Cost-balanced packing of documents into training sequences.

The cost of a piece of ``n`` tokens in a sequence is ``n + attention * n * n``:
a part that grows with its tokens and a part for attention, which grows with
their square. Pieces are dealt by descending length, each to the sequence of
the lowest cost so far that still has room for it. When no sequence has room
for a whole piece, the piece is cut at the room of the cheapest one.

A task packs its documents in windows of a bounded number of tokens as they
stream by, so nothing is shuffled and memory does not depend on the input. The
sequences of a window hold exactly its tokens: full ones, and for the rest
shorter ones whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.vocabulary import encoder, vocabulary_file
from audience_engine.llm.workers import share

SEQUENCE_TOKENS = 4096
WINDOW_TOKENS = 4_000_000
# Attention costs as much as the rest of the work at this many tokens.
EVEN_COST_TOKENS = 2048

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def sequence_lengths(total: int, capacity: int) -> list[int]:
    """Full sequences, then one for each binary digit of what is left."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS,
           attention: float = 1 / EVEN_COST_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece; every sequence is filled."""
    size = np.array(sequence_lengths(sum(lengths), capacity))
    room, cost = size.copy(), np.zeros(len(size))
    waiting = [(min(capacity, n - start), doc, start) for doc, n in enumerate(lengths)
               for start in range(0, n, capacity)]
    waiting.sort(key=lambda x: (-x[0], x[1], x[2]))
    placed = []
    for n, doc, start in waiting:
        while n:
            fits = room >= n
            if not fits.any():
                fits = room > 0
            k = int(np.where(fits, cost, np.inf).argmin())
            part = min(n, int(room[k]))
            placed.append((doc, start, part, k, int(size[k] - room[k])))
            room[k] -= part
            cost[k] += part + attention * part * part
            start, n = start + part, n - part
    return placed


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
         window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per piece: its document, the document's tokens before it,
    its length and ids (little-endian unsigned 32-bit), the document's tokens,
    and its sequence and place there. A document's ids end with ``end_id``; a
    NULL or empty text is that id alone. Repeated rows are packed as often as
    they come. An empty table gives no rows.
    """
    shared = share(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        # Sequence ids of different partitions never meet.
        names, ids, tokens, next_id = [], [], 0, TaskContext.get().partitionId() << 40

        def window() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            rows = [(names[d], s, n, ids[d][4 * s:4 * (s + n)], lengths[d], next_id + k, at)
                    for d, s, n, k, at in assign(lengths, capacity)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(doc_id)
                ids.append(encode(text.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= window_tokens:
                    yield window()
                    next_id += len(sequence_lengths(tokens, capacity))
                    names, ids, tokens = [], [], 0
        if names:
            yield window()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(packed, PIECES)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the stored documents lies in the training sequences, with a checksum of its piece."""
    return digests(pack(read(spark, root, "documents", "doc_id", "text"),
                        vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=2))


def digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
