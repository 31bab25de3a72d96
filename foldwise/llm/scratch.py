"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from foldwise.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet below spark.checkpoint.dir and read it back.

    Later branches of a job then read only the columns they need, and a lost
    executor costs a re-read. The folder belongs to the cluster's checkpoints
    and is cleared with them.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
