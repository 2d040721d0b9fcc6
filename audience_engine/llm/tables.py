"""The corpus tables: one Parquet dataset ``<root>/<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns or "*")
