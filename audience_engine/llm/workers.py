"""What the Python workers of a job need: this package and values that all tasks share."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@functools.lru_cache(maxsize=1)
def _send_package(sc: SparkContext) -> None:
    """Let Spark hand the package's source to its workers, as ``--py-files`` would."""
    if os.path.isdir(PACKAGE):
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="package-")), os.path.basename(PACKAGE))
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(PACKAGE), os.path.basename(PACKAGE)))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` to workers that can import this package."""
    _send_package(spark.sparkContext)
    return spark.sparkContext.broadcast(value)
