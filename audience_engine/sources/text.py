"""Text uploads and sinks.

Uploads arrive as tab-separated text with a declared schema; lists leave the
same way. Tables are stored as Parquet and read back, which also cuts the
lineage of whatever computed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.keys import normalize_account


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Typed tab-separated upload; malformed fields become NULL."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", str(header).lower())
            .option("mode", "PERMISSIVE").csv(path))


def load_csv_list(spark: SparkSession, path: str, column: str = "raw_acct", sep: str = ",") -> DataFrame:
    """A one-column account list, with the normalised key beside the raw value."""
    raw = spark.read.schema(T.StructType([T.StructField(column, T.StringType())])).option("sep", sep).csv(path)
    key = normalize_account(column)
    return raw.withColumn("acct", key).where(F.length("acct") > 0)


def export_tsv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> str:
    """Write tab-separated text; no single-file coalesce, so it scales out."""
    df.write.mode(mode).option("sep", "\t").option("header", str(header).lower()).csv(path)
    return path


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Persist as Parquet and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
