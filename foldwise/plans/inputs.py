"""Table access and default parameters shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.operators.labels import kept_rows
from foldwise.operators.predictions import latest_predictions, run_fold_table
from foldwise.session import materialize
from foldwise.sources.tables import read_table

# Runs used as defaults by the jobs that read one or two runs.
BEST_RUN = "20260813T101620Z-gbt-final-v3-80612a1"
IMPUTED_RUN = "20260816T034455Z-gbt-dev-imputed-5e2f7d0"
LATENT_RUN = "20260816T061122Z-gbt-dev-latent-5e2f7d0"
CAT_DEV_RUN = "20260807T071924Z-cat-dev-77d2b19"
GBT_DEV_RUN = "20260809T021753Z-gbt-dev-77d2b19"
FOLD_SEED = 42
N_FOLDS = 5


class Tables:
    """Lazy handles on the tables of one data folder.

    Keyword arguments replace a table by a DataFrame, so the same jobs can
    score predictions that were just made instead of the saved ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "overrides":
            raise AttributeError(name)
        if name in self.__dict__.get("overrides", {}):
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    # Derived inputs used by many branches of a job are computed once into
    # the checkpoint folder and reused.
    def kept_train(self) -> DataFrame:
        if "_kept" not in self.__dict__:
            self.__dict__["_kept"] = materialize(kept_rows(self.phone_train))
        return self.__dict__["_kept"]

    def labels(self) -> DataFrame:
        return self.kept_train().select(spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL))

    def prediction_rows(self) -> int:
        """Number of saved prediction rows, by which jobs over them choose their number of tasks."""
        if "_rows" not in self.__dict__:
            self.__dict__["_rows"] = self.fold_predictions.count()
        return self.__dict__["_rows"]

    def predictions(self) -> DataFrame:
        if "_pred" not in self.__dict__:
            self.__dict__["_pred"] = latest_predictions(self.fold_predictions)
        return self.__dict__["_pred"]

    def scores(self, split: str, runs=None) -> DataFrame:
        """(run_id, id, prediction, n_models): mean over a run's rows of one split ('valid' or 'test')."""
        if runs is None:
            rows = self.predictions().filter(F.col("split") == split)
        else:
            # A few runs: filter the scan first so only their rows are read and de-duplicated.
            wanted = [runs] if isinstance(runs, str) else list(runs)
            raw = self.fold_predictions.filter(F.col("run_id").isin(wanted) & (F.col("split") == split))
            rows = latest_predictions(raw)
        return rows.groupBy("run_id", "id").agg(
            F.avg("prediction").alias("prediction"), F.count(F.lit(1)).alias("n_models")
        )

    def folds(self, run_id: str = BEST_RUN, seed: int = FOLD_SEED) -> DataFrame:
        return run_fold_table(self.fold_predictions, run_id, seed)

    def train_test_rows(self) -> DataFrame:
        """phone_train and phone_test rows as stored, with split and a NULL test label."""
        train = self.phone_train.select(F.lit("train").alias("split"), *spec.TRAIN_COLUMNS)
        test = self.phone_test.select(
            F.lit("test").alias("split"), *spec.TEST_COLUMNS, F.lit(None).cast("int").alias(spec.LABEL)
        )
        return train.unionByName(test)
