"""Attaching one-row aggregates (totals, counts) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one"


def attach(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregates to every row of `df`.

    Each aggregate has exactly one row, so it is broadcast and joined on a
    constant key; the row count of `df` never changes.
    """
    out = df.withColumn(_KEY, F.lit(1))
    for r in one_row:
        out = out.join(F.broadcast(r.withColumn(_KEY, F.lit(1))), _KEY, "inner")
    return out.drop(_KEY)
