"""Catalog of the source tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
column pruning and the date filters of each job reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "profiles", "order_lines", "luxury_skus", "payments", "traffic", "finance_events",
    "holdings", "fin_trades", "bookings", "sms_sends", "sms_clicks", "ip_ranges",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table; a catalog table name is used when ``root`` is None."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
