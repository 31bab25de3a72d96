"""Merging batches of fold predictions into their store."""

import os

from pyspark.sql import functions as F

from foldwise.session import checkpoint_dir
from foldwise.streaming import ingest


def _batch(spark, *rows):
    fp = spark.createDataFrame(list(rows), "run_id string, seed int, fold int, split string, id long, prediction double, day int")
    return fp.withColumn("written_at", F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))).drop("day")


def _files(folder):
    return sum(len(names) for _, _, names in os.walk(folder.removeprefix("file:")))


def test_batches_are_merged_without_a_copy_beside_the_store(spark, tmp_path):
    path, copies = str(tmp_path / "store"), _files(checkpoint_dir(spark))
    ingest.merge_predictions(_batch(spark, ("r", 42, 0, "valid", 1, 0.1, 2), ("r", 42, 0, "valid", 2, 0.2, 2), ("r", 42, 1, "valid", 3, 0.3, 2)), path)
    # One rewritten row, one late row that is older than the stored one, and one new row.
    late = _batch(spark, ("r", 42, 0, "valid", 1, 0.9, 3), ("r", 42, 0, "valid", 2, 0.8, 1), ("r", 42, 0, "test", 7, 0.7, 1))
    touched = ingest.merge_predictions(late, path)
    first_fold = [(1, 0.9), (2, 0.2), (7, 0.7)]
    assert sorted((r.id, r.prediction) for r in touched.collect()) == first_fold
    stored = ingest.read_prediction_store(spark, path)
    assert sorted((r.id, r.prediction) for r in stored.collect()) == sorted([*first_fold, (3, 0.3)])
    assert _files(checkpoint_dir(spark)) == copies
