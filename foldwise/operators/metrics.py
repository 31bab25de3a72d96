"""Grouped ranking metrics: exact ROC-AUC, average ranks, correlations.

AUC is the Mann-Whitney statistic computed from counts: rows are collapsed to
(group, score) with positive and negative counts, and
AUC = sum(pos * (2 * neg_below + neg_tied)) / (2 * P * N). The rows are dealt in
ranges of (group, score): negatives below a score are counted inside its range,
and those of the earlier ranges are added once per range. Counts stay integers
until the final division, so the value is exact and ties count one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import is_finite
from foldwise.operators.ranking import average_rank


#: Ranges of scores per core: some more than cores, so that they spread evenly.
RANGES_PER_CORE = 4
#: Rows that one range may stand for, so that a task's memory does not grow with the table.
ROWS_PER_RANGE = 500_000


def _product(a: Column, b: Column) -> Column:
    """Product of two counts, which outgrows 64 bits from a few billion rows of each class on."""
    return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")


def auc_by_group(
    scored: DataFrame,
    groups: list[str],
    label: str = "y",
    score: str = "score",
    rows: int = 0,
) -> DataFrame:
    """Per group: n_pos, n_neg, auc.

    Rows whose label is not 0 or 1 are ignored but keep their group listed.
    `rows` says about how many rows there are: large tables are dealt in ranges
    of bounded size, others in a few ranges per core. auc is NULL for a group with one class or any NaN or infinite score on a
    labelled row.
    """
    y = F.col(label)
    few, many = RANGES_PER_CORE * scored.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_RANGE)
    ranges = max(few, many)
    keys = [*groups, score]
    if many > few:
        # Otherwise the session's number of shuffle partitions decides how many scores one task collects.
        scored = scored.withColumn("_part", F.pmod(F.hash(score), F.lit(ranges))).repartition(ranges, *groups, "_part")
        keys.append("_part")
    per_score = scored.groupBy(*keys).agg(
        F.count_if(y == 1).cast("long").alias("_pos"),
        F.count_if(y == 0).cast("long").alias("_neg"),
    )
    # Non-finite scores only matter as a reason for a NULL AUC, so they are ordered last.
    order = F.when(is_finite(score), F.col(score)).otherwise(F.lit(float("inf")))
    ranged = per_score.withColumn("_o", order).repartitionByRange(ranges, *groups, "_o").withColumn("_range", F.spark_partition_id())
    if many > few:
        # The same holds for the ranges that one task sorts.
        ranged = ranged.repartition(ranges, *groups, "_range")
    earlier = Window.partitionBy(*groups, "_range").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    used = (F.col("_pos") + F.col("_neg")) > 0
    inside = ranged.withColumn("_below", below).groupBy(*groups, "_range").agg(
        F.sum("_pos").alias("_pos"),
        F.sum("_neg").alias("_neg"),
        F.count_if(used & ~is_finite(score)).alias("_bad"),
        F.sum(_product(F.col("_pos"), F.lit(2) * F.col("_below") + F.col("_neg"))).alias("_u2"),
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    out = inside.withColumn("_below", below).groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum("_bad").alias("_bad"),
        (F.sum("_u2") + F.sum(_product(F.col("_pos"), F.lit(2) * F.col("_below")))).alias("_u2"),
    )
    denom = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & (F.col("_bad") == 0)
    return out.select(
        *groups,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when(ok, F.coalesce(F.col("_u2"), F.lit(0)).cast("double") / denom).alias("auc"),
    )


def pearson(x: str, y: str):
    """Pearson correlation built from population moments; NULL for a constant side."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pearson_checked(x: str, y: str, eps: float = 0.0):
    """Pearson that is NULL for n < 2, a constant side or a NaN value."""
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    bad = F.count_if(F.isnan(x) | F.isnan(y)) > 0
    return F.when(
        (F.count(F.lit(1)) >= 2) & ~bad & (sx > F.lit(eps)) & (sy > F.lit(eps)),
        F.try_divide(F.covar_pop(x, y), sx * sy),
    )


def with_average_ranks(df: DataFrame, groups: list[str], columns: list[str]) -> DataFrame:
    """Add `<c>_rank` for each column: average 1-based rank within the group."""
    out = df
    for c in columns:
        out = average_rank(out, groups, c, out=f"{c}_rank")
    return out
