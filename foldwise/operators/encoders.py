"""Fold-local encoders: statistics and vocabularies fitted on training parts.

Fold f's training part is every row whose own fold is not f. Instead of
copying rows k - 1 times, each encoder first aggregates by the row's own fold
(partial state: counts, sums, distinct values with counts) and only then
expands that small state to the folds it trains, so all k folds are fitted
in one job and the row-level data is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import finite_or_null
from foldwise.operators.ranking import running_totals

ROW_FOLD = "_row_fold"


def train_folds(k: int, row_fold: str = ROW_FOLD):
    """Array of the folds a row of fold `row_fold` trains (every fold but its own).

    A row with a NULL fold (such as a test row) trains every fold.
    """
    folds = F.sequence(F.lit(0), F.lit(k - 1))
    return F.filter(folds, lambda f: F.col(row_fold).isNull() | (f != F.col(row_fold)))


def long_numeric(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Unpivot numeric columns to (keep..., column_name, x) with non-finite values as NULL."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
        ).alias("_v"),
    ).select(*keep, "_v.column_name", finite_or_null("_v.x").alias("x"))


def _fold_grid(rows: DataFrame, columns: list[str], k: int) -> DataFrame:
    """Every (fold, column_name), also those without a value."""
    folds = rows.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    return folds.withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in columns])))


def numeric_stats(rows: DataFrame, columns: list[str], k: int, row_fold: str = ROW_FOLD) -> DataFrame:
    """(fold, column_name, n, mean, std, median) over each fold's training part.

    Finite values only; std is the population std; std below 1e-6 or
    undefined becomes 1, an undefined mean or median 0. Means and variances
    are merged from per-fold partials with the parallel-variance formula;
    the median is exact, from running counts over distinct values.
    """
    long = long_numeric(rows, columns, [row_fold]).filter(F.col("x").isNotNull())
    parts = long.groupBy(row_fold, "column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("x").alias("_mean"), F.var_pop("x").alias("_var")
    )
    parts = parts.withColumn("fold", F.explode(train_folds(k, row_fold)))
    tot = parts.groupBy("fold", "column_name").agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("mean")
    )
    m2 = parts.join(tot.select("fold", "column_name", F.col("mean").alias("_tmean")), ["fold", "column_name"])
    m2 = m2.groupBy("fold", "column_name").agg(
        F.sum(F.col("_n") * F.col("_var") + F.col("_n") * F.pow(F.col("_mean") - F.col("_tmean"), 2)).alias("_m2")
    )
    medians = exact_medians(long, k, row_fold)
    out = _fold_grid(rows, columns, k).join(tot, ["fold", "column_name"], "left").join(m2, ["fold", "column_name"], "left").join(
        medians, ["fold", "column_name"], "left"
    )
    std = F.sqrt(F.col("_m2") / F.col("n"))
    return out.select(
        "fold",
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
        F.when(std >= F.lit(1e-6), std).otherwise(F.lit(1.0)).alias("std"),
        F.coalesce(F.col("median"), F.lit(0.0)).alias("median"),
    )


def value_counts_by_fold(long: DataFrame, k: int, row_fold: str = ROW_FOLD) -> DataFrame:
    """(fold, column_name, x, c): count of each value in each fold's training part."""
    per = long.groupBy(row_fold, "column_name", "x").agg(F.count(F.lit(1)).alias("_c"))
    per = per.withColumn("fold", F.explode(train_folds(k, row_fold)))
    return per.groupBy("fold", "column_name", "x").agg(F.sum("_c").alias("c"))


def exact_medians(long: DataFrame, k: int, row_fold: str = ROW_FOLD) -> DataFrame:
    """(fold, column_name, median): mean of the two middle values for even n."""
    counts = value_counts_by_fold(long, k, row_fold)
    ranked = running_totals(counts, ["fold", "column_name"], ["x"], ["c"])
    n = ranked.groupBy("fold", "column_name").agg(F.sum("c").alias("_n"))
    ranked = ranked.join(n, ["fold", "column_name"])
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1

    def covers(pos):
        return (F.col("c_before") < pos) & (pos <= F.col("c_before") + F.col("c"))

    return ranked.groupBy("fold", "column_name").agg(
        ((F.max(F.when(covers(lo_pos), F.col("x"))) + F.max(F.when(covers(hi_pos), F.col("x")))) / 2).alias(
            "median"
        )
    )


def approx_medians(rows: DataFrame, columns: list[str], k: int, accuracy: int = 10000, row_fold: str = ROW_FOLD) -> DataFrame:
    """(fold, column_name, n, median_approx) from a mergeable quantile sketch.

    Each row feeds the sketches of the folds it trains; memory per group is
    bounded by the accuracy, not by the group size. The rank error is at
    most n / accuracy.
    """
    long = long_numeric(rows, columns, [row_fold]).filter(F.col("x").isNotNull())
    long = long.withColumn("fold", F.explode(train_folds(k, row_fold)))
    found = long.groupBy("fold", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", 0.5, accuracy).alias("median_approx")
    )
    return (
        _fold_grid(rows, columns, k)
        .join(found, ["fold", "column_name"], "left")
        .select("fold", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "median_approx")
    )


def level_table(rows: DataFrame, columns: list[str], k: int, row_fold: str = ROW_FOLD, missing=None) -> DataFrame:
    """(fold, column_name, level): distinct levels of each fold's training part.

    `missing` is an optional predicate on the level that excludes it.
    """
    long = rows.select(
        row_fold,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])).alias(
            "_v"
        ),
    ).select(row_fold, "_v.column_name", "_v.level")
    if missing is not None:
        long = long.filter(~missing(F.col("level")))
    per = long.distinct().withColumn("fold", F.explode(train_folds(k, row_fold)))
    return per.select("fold", "column_name", "level").distinct()


def sorted_codes(levels: DataFrame, offset: int, out: str = "code") -> DataFrame:
    """Codes offset, offset + 1, ... for the levels of each (fold, column)
    sorted by code point. Category levels are few per column, so the window
    over one (fold, column) holds its vocabulary only."""
    w = Window.partitionBy("fold", "column_name").orderBy("level")
    return levels.withColumn(out, (F.row_number().over(w) - 1 + offset).cast("int"))
