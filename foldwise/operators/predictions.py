"""Per-fold prediction tables: de-duplication, OOF and test scores, fold tables.

A prediction row is keyed by (run_id, seed, fold, split, id). A key written
more than once counts once: the row with the latest written_at, and among
rows tied on written_at the greatest prediction (NaN greatest), which is what
a store that upserts by key ends up holding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["run_id", "seed", "fold", "split", "id"]


#: Prediction rows that one task holds by key, in less than 1 GB of memory.
ROWS_PER_TASK = 250_000


def latest_predictions(fp: DataFrame, deal: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per prediction key: the latest written (ties: greatest prediction).

    Rows are dealt by the columns `deal`, which the key decides, into more
    tasks the more rows there are. Dealt by id, this one shuffle also serves
    means per id and joins by id that follow. Maxima of numbers need no sort.
    """
    tasks = max(fp.sparkSession.sparkContext.defaultParallelism, -(-fp.count() // ROWS_PER_TASK))
    keys = [*KEY, *[c for c in deal if c not in KEY]]
    return (
        fp.repartition(tasks, *deal)
        .groupBy(*keys, "written_at")
        .agg(F.max("prediction").alias("prediction"))
        .groupBy(*keys)
        .agg(F.max_by("prediction", "written_at").alias("prediction"), F.max("written_at").alias("written_at"))
    )


def oof_scores(fp: DataFrame, runs=None) -> DataFrame:
    """(run_id, id, prediction, n_models): mean over a run's valid rows per id."""
    valid = latest_predictions(_runs(fp, runs).filter(F.col("split") == "valid"))
    return valid.groupBy("run_id", "id").agg(
        F.avg("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_models")
    )


def test_scores(fp: DataFrame, runs=None) -> DataFrame:
    """(run_id, id, prediction, n_models): mean over a run's test rows per id."""
    test = latest_predictions(_runs(fp, runs).filter(F.col("split") == "test"))
    return test.groupBy("run_id", "id").agg(
        F.avg("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_models")
    )


def run_fold_table(fp: DataFrame, run_id: str, seed: int = 42) -> DataFrame:
    """(id, fold) from a run's validation rows for one seed."""
    return (
        fp.filter((F.col("run_id") == run_id) & (F.col("seed") == seed) & (F.col("split") == "valid"))
        .select("id", "fold")
        .distinct()
    )


def _runs(fp: DataFrame, runs) -> DataFrame:
    if runs is None:
        return fp
    if isinstance(runs, str):
        runs = [runs]
    return fp.filter(F.col("run_id").isin(list(runs)))
