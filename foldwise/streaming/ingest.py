"""Structured Streaming jobs that keep stores current as files land.

Each job reads a landing folder with `readStream`, and every micro-batch is
merged into a Parquet store inside `foreachBatch`:

* the batch is combined with the store partitions it touches, and
* the merged partitions are written back with dynamic partition overwrite, so
  untouched partitions are never rewritten.

The merge keeps, per key, the greatest (written_at, prediction) or the first
landed line, which is associative, commutative and idempotent: replaying a
batch after a restart, late rows and any batch boundaries all give the same
store. Source offsets live in the stream's checkpoint location, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.metrics import auc_by_group
from foldwise.operators.predictions import ROWS_PER_TASK, latest_predictions
from foldwise.session import materialize
from foldwise.sources import csv_lines

PREDICTION_SCHEMA = "run_id string, seed int, fold int, split string, id bigint, prediction double, written_at timestamp"
PREDICTION_COLUMNS = [c.split()[0] for c in PREDICTION_SCHEMA.split(", ")]
LINE_SCHEMA = "path string, line_no bigint, line string, landed_at timestamp"
PARTITIONS = ["run_id", "seed", "fold"]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet store has been written at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def _touched(store: DataFrame, batch: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows of the store partitions that a batch has rows for; only these partitions are read."""
    keys = batch.select(*partitions).distinct()
    return store.join(F.broadcast(keys), partitions, "left_semi")


def merge_predictions(batch: DataFrame, store_path: str) -> DataFrame:
    """Merge one batch of prediction rows into the store; returns the merged touched partitions.

    The new partitions replace the old ones only once all are written, so the
    store can be read and written in the same job.
    """
    batch = batch.select(*PREDICTION_COLUMNS)
    store = batch.sparkSession.read.schema(PREDICTION_SCHEMA)
    rows = batch
    if _exists(batch.sparkSession, store_path):
        rows = rows.unionByName(_touched(store.parquet(store_path), batch, PARTITIONS).select(*PREDICTION_COLUMNS))
    # Each task gets whole files of the store: one per partition, or several for a large partition.
    largest = rows.groupBy(*PARTITIONS).count().agg(F.max("count")).first()[0] or 0
    rows = rows.withColumn("_file", F.pmod(F.xxhash64("id"), F.lit(-(-largest // ROWS_PER_TASK) or 1)))
    _overwrite_partitions(latest_predictions(rows, (*PARTITIONS, "_file")).drop("_file"), store_path, PARTITIONS)
    return _touched(store.parquet(store_path), batch, PARTITIONS).select(*PREDICTION_COLUMNS)


def start_prediction_ingest(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch=None,
) -> StreamingQuery:
    """Stream fold-prediction files from `landing` into an upserted store at `store_path`."""
    reader = spark.readStream.schema(PREDICTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)

    def each(batch: DataFrame, batch_id: int) -> None:
        merged = merge_predictions(batch, store_path)
        if on_batch is not None:
            on_batch(merged, batch_id)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_prediction_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(store_path).select(*PREDICTION_COLUMNS)


def fold_auc_updater(labels: DataFrame, auc_path: str):
    """A batch callback that recomputes AUC of the (run, seed, fold) groups a batch touched."""

    def update(merged: DataFrame, batch_id: int) -> None:
        valid = merged.filter(F.col("split") == "valid").join(labels, "id", "left")
        auc = auc_by_group(valid.withColumnRenamed("addicted_label", "y"), PARTITIONS, "y", "prediction")
        _overwrite_partitions(auc.select(*PARTITIONS, "n_pos", "n_neg", "auc"), auc_path, PARTITIONS)

    return update


def read_auc_store(spark: SparkSession, auc_path: str) -> DataFrame:
    df = spark.read.parquet(auc_path)
    return df.select("run_id", F.col("seed").cast("int"), F.col("fold").cast("int"), "n_pos", "n_neg", "auc")


def merge_lines(batch: DataFrame, lines_path: str, rows_path: str, quarantine_path: str) -> None:
    """Add a batch of landed lines to the line store and re-parse every file it touched."""
    spark = batch.sparkSession
    lines = batch.select("path", "line_no", "line", "landed_at").withColumn("file_key", F.sha2(F.col("path"), 256))
    if _exists(spark, lines_path):
        current = spark.read.parquet(lines_path)
        lines = lines.unionByName(_touched(current, lines, ["file_key"]).select(*lines.columns))
    first = F.min_by(F.struct("line", "landed_at"), F.struct("landed_at", "line"))
    merged = materialize(
        lines.groupBy("file_key", "path", "line_no").agg(first.alias("_l")).select(
            "file_key", "path", "line_no", "_l.line", "_l.landed_at"
        )
    )
    _overwrite_partitions(merged, lines_path, ["file_key"])
    rows, quarantine = csv_lines.scan_lines(merged.drop("file_key"))
    key = F.sha2(F.col("path"), 256)
    _overwrite_partitions(rows.withColumn("file_key", key), rows_path, ["file_key"])
    # An empty row per file makes the write replace the lines of a file that has none left.
    touched = merged.select("file_key").distinct()
    quarantine = quarantine.withColumn("file_key", key).unionByName(touched, allowMissingColumns=True)
    _overwrite_partitions(quarantine, quarantine_path, ["file_key"])


def start_landing_ingest(
    spark: SparkSession,
    landing: str,
    store_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed CSV lines into typed rows and a quarantine under `store_dir`."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)
    paths = [os.path.join(store_dir, p) for p in ("lines", "rows", "quarantine")]

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, *paths)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landing_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(store_dir, "rows"))
    return df.select(*csv_lines.ROW_COLUMNS)


def read_landing_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store_dir, "quarantine")).where("path is not null").select(
        "path", "line_no", "line", "reason"
    )
