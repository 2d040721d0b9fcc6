"""Token ids in flat binary files.

A store is a folder of file pairs. ``<name>.ids`` holds the ids of many
documents one after another, as little-endian unsigned integers of 16 bits, or
32 where the vocabulary needs them. ``<name>.docs`` holds 64-bit integers: the
number of documents n, their n ids, and n + 1 offsets into the other file,
counted in token ids. ``manifest`` is a small Parquet table with a row per pair
and the number of ids in all pairs before it. Documents are in ascending order
of their ids, through all files.

Each task writes its pair under a name of its own, and the manifest lists the
pairs of those attempts that Spark committed, so lost or repeated tasks leave
nothing in the store that a reader sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.vocabulary import encoder, vocabulary_file
from audience_engine.llm.workers import share
from audience_engine.session import work_path

ROWS_AT_ONCE = 256


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``; other columns are ignored) into a new store.

    ``end_id`` ends each document; a NULL or empty text is that id alone. Rows
    that repeat a ``doc_id`` are all written, next to each other.
    """
    shared = share(docs.sparkSession, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        width = "<u2" if known.library.get_vocab_size() <= 1 << 16 else "<u4"
        store, path = fs.FileSystem.from_uri(folder)
        name, names, offsets, out = uuid.uuid4().hex, [], [0], None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                out = out or store.open_output_stream(f"{path}/{name}.ids")
                ids = np.append(np.frombuffer(known.encode(text.as_py()), "<u4"), np.uint32(end_id))
                out.write(ids.astype(width).tobytes())
                names.append(doc_id)
                offsets.append(offsets[-1] + len(ids))
        if out:
            out.close()
            with store.open_output_stream(f"{path}/{name}.docs") as index:
                index.write(np.array([len(names), *names, *offsets], "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"name": [name], "width": [int(width[-1])], "first_doc": [names[0]],
                                              "n_docs": [len(names)], "n_tokens": [offsets[-1]]})

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    pairs = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "name string, width bigint, first_doc bigint, n_docs bigint, n_tokens bigint"))
    pairs.write.parquet(f"{folder}/pairs")
    # One row per file: the base of each is the sum of the ids in the files before it.
    before = Window.orderBy("first_doc", "name").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.parquet(f"{folder}/pairs")
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of a store: ids before the document in all files, and its own, as 32-bit integers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        mapped = isinstance(store, fs.LocalFileSystem)
        for batch in batches:
            for pair in batch.to_pylist():
                with store.open_input_stream(f"{path}/{pair['name']}.docs") as index:
                    n, *rest = np.frombuffer(index.read(), "<i8").tolist()
                names, offsets, width = rest[:n], rest[n:], pair["width"]
                with pa.memory_map(f"{path}/{pair['name']}.ids") if mapped else \
                        store.open_input_file(f"{path}/{pair['name']}.ids") as source:
                    for k in range(0, n, ROWS_AT_ONCE):
                        ids = []
                        for a, b in zip(offsets[k:k + ROWS_AT_ONCE], offsets[k + 1:k + 1 + ROWS_AT_ONCE]):
                            source.seek(a * width)
                            ids.append(np.frombuffer(source.read_buffer((b - a) * width), f"<u{width}")
                                       .astype("<u4").tobytes())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names[k:k + ROWS_AT_ONCE], pa.int64()),
                             pa.array([pair["base"] + a for a in offsets[k:k + len(ids)]], pa.int64()),
                             pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "width", "base")
    return (manifest.repartitionByRange(max(1, manifest.count()), "base")
            .mapInArrow(rows, "doc_id bigint, start bigint, ids binary"))


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the stored documents as token files, read them back, and return each one's place and checksum."""
    folder = work_path(spark, "token-files")
    write_token_files(read(spark, root, "documents", "doc_id", "text"), folder,
                      vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
