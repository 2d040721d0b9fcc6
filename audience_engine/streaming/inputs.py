"""Source tables read as streams, and the folder in which a stream keeps its state.

A stream remembers the files it has read by name and never reads them again. If
one of them has been replaced or taken away, what the stream has stored is no
longer true of the table, so the next run starts afresh in a new folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files of one table that a batch takes at most.
FILES_PER_BATCH = 1000


def _pattern(root: str, name: str) -> str:
    return os.path.join(root, f"{{{name}.parquet,{name}.part*.parquet}}")


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a table from ``root``: ``<name>.parquet``, a file or a folder of part files, and any
    ``<name>.part*.parquet`` that arrive later."""
    schema = spark.read.parquet(os.path.join(root, f"{name}.parquet")).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(_pattern(root, name)))


def state_folder(spark: SparkSession, root: str, names: list[str], base: str) -> str:
    """The folder under ``base`` in which a stream over the tables ``names`` goes on.

    It is the one of the last run, unless a file that was there at that time has
    changed or gone; then it is a new one. Only names, times and sizes are read.
    """
    files = [spark.read.format("binaryFile").load(_pattern(root, n)).select("path", "modificationTime", "length")
             for n in names]
    now = files[0]
    for more in files[1:]:
        now = now.unionByName(more)
    known = os.path.join(base, "inputs")
    try:
        seen = spark.read.parquet(known)
        run = seen.agg(F.max("run")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        seen, run = None, 0
    if seen is not None:
        last = seen.where(F.col("run") == run).drop("run")
        if not last.exceptAll(now).isEmpty():
            seen, run = None, run + 1
        else:
            now = now.exceptAll(last)
    if seen is None or not now.isEmpty():
        now.withColumn("run", F.lit(run)).write.mode("append").parquet(known)
    return os.path.join(base, f"run-{run}")
