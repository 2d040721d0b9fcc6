"""Tables that are kept per anchor day and made from the one of the day before."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from audience_engine.functions.dates import day, days_before


def stored_daily(spark: SparkSession, folder: str, as_of, build: Callable[[], DataFrame],
                 move_on: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table of ``as_of``, kept under ``folder`` beside those of other days.

    If the table of the day before is there, ``move_on`` turns it into the new
    one; otherwise ``build`` makes it from scratch. A day that is stored again
    replaces its own table.
    """
    def path(of) -> str:
        return os.path.join(folder, f"as_of={of}")

    try:
        before = spark.read.parquet(path(days_before(as_of, 1)))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = build()
    else:
        table = move_on(before)
    table.write.mode("overwrite").parquet(path(day(as_of)))
    return spark.read.schema(table.schema).parquet(path(day(as_of)))
