"""Tables stored in buckets by a key, so that joining them on it moves no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_in_buckets(df: DataFrame, table: str, buckets: int, key: str = "acct", path: str | None = None) -> DataFrame:
    """Store ``df`` as a new catalog table with one sorted file per bucket, and return the table.

    Tables are joined without a shuffle if they have equally many buckets, or a
    multiple. ``path`` puts the files outside the warehouse. An existing table
    of that name is an error.
    """
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
