"""The label rule: which train ids carry a usable label.

Exact repeated rows collapse to one; an id still left with several different
rows (an id reused by another person), or with a label other than 0 or 1, is
dropped. Done in one aggregation keyed by id: an id is kept when the minimum
and maximum of its whole row agree, which is true exactly when all its rows
are equal (NULL equals NULL and NaN equals NaN here). Partial aggregation
keeps a hot id from reaching one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise import spec


def kept_rows(train: DataFrame) -> DataFrame:
    """One row per kept train id: the id's row with all its columns."""
    cols = [c for c in train.columns if c != spec.ID]
    row = F.struct(*cols)
    per_id = train.groupBy(spec.ID).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    kept = per_id.filter(F.col("_lo") == F.col("_hi")).select(spec.ID, "_lo.*")
    return kept.filter(F.col(spec.LABEL).isin(0, 1))


def kept_labels(train: DataFrame) -> DataFrame:
    """(id, addicted_label) for every kept train id."""
    return kept_rows(train.select(spec.ID, *[c for c in train.columns if c != spec.ID])).select(
        spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows."""
    return df.dropDuplicates()
