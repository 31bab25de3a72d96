"""Arrow functions that run in Spark's Python workers, and this package's code beside them."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, so that they need no copy installed."""
    app = spark.sparkContext.applicationId
    if app in _shipped or not os.path.isdir(_PACKAGE):
        return
    folder = tempfile.mkdtemp(prefix="package-")
    root, name = os.path.split(_PACKAGE)
    spark.sparkContext.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", root, name))
    _shipped.add(app)


def map_arrow(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """`df.mapInArrow(run, schema)` with this package at hand in the workers, which return their free memory after each task."""
    ship_package(df.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(task, schema)
