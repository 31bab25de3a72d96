"""Reading the project's Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "phone_train",
    "phone_test",
    "phone_template",
    "model_runs",
    "fold_predictions",
    "recon_cells",
    "latent_rows",
    "upload_lines",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan `<data_dir>/<name>.parquet`; filters and projections applied
    later are pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))
