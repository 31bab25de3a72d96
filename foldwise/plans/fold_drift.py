"""How each fold's validation part differs from its training part, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import fill_categorical, finite_or_null, is_finite
from foldwise.plans.inputs import BEST_RUN, Tables
from foldwise.session import materialize


def _totals(rows: DataFrame) -> DataFrame:
    """(seed, folds, column_name, level, total, n): sums and counts of numbers, row counts of text levels.

    `folds` lists the folds that validate on a row's id: nearly always one, so
    this small table yields every fold's two parts without copying rows per fold.
    """
    keys = ["seed", "folds"]
    sums = [F.struct(F.lit(c).alias("column_name"), F.sum(finite_or_null(c)).alias("total"), F.count_if(is_finite(c)).alias("n")) for c in spec.RAW_NUMERIC]
    numbers = rows.groupBy(*keys).agg(F.array(*sums).alias("_s")).select(*keys, F.explode("_s").alias("_s"))
    numbers = numbers.select(*keys, "_s.column_name", F.lit(None).cast("string").alias("level"), F.coalesce("_s.total", F.lit(0.0)).alias("total"), "_s.n")
    filled = rows.select(*keys, *[fill_categorical(c).alias(c) for c in spec.RAW_CATEGORICAL])
    levels = filled.unpivot(keys, spec.RAW_CATEGORICAL, "column_name", "level").groupBy(*keys, "column_name", "level")
    levels = levels.agg(F.count(F.lit(1)).cast("double").alias("total"), F.lit(0).cast("long").alias("n"))
    size = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("level"), F.lit(0.0).alias("total"), "n"
    )
    return materialize(numbers.unionByName(levels).unionByName(size))


def fold_drift(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN) -> DataFrame:
    """Means of the raw columns in the training and the validation part of each fold of a run.

    Numbers are averaged over finite values. A text column has one row per
    level, whose mean is the level's share of the rows. Repeated rows count as
    often as they are stored; labels are not read.
    """
    t = Tables(spark, data_dir)
    valid = t.fold_predictions.filter((F.col("run_id") == run_id) & (F.col("split") == "valid")).select("seed", "fold", spec.ID)
    folds_of_id = valid.groupBy("seed", spec.ID).agg(F.array_sort(F.collect_set("fold")).alias("folds"))
    totals = _totals(t.phone_train.join(folds_of_id, spec.ID))

    grid = materialize(valid.select("seed", "fold").distinct())
    inside = F.array_contains("folds", F.col("fold"))
    parts = totals.join(grid, "seed").groupBy("seed", "fold", "column_name", "level").agg(
        *[
            F.sum(F.when(side, F.col(c)).otherwise(F.lit(0))).alias(f"{part}_{c}")
            for part, side in (("valid", inside), ("train", ~inside))
            for c in ("total", "n")
        ]
    )
    parts = materialize(parts)
    sizes = parts.filter(F.col("column_name").isNull()).select(
        "seed", "fold", F.col("valid_n").alias("_valid_rows"), F.col("train_n").alias("_train_rows")
    )
    texts = parts.filter(F.col("level").isNotNull()).join(sizes, ["seed", "fold"])
    texts = texts.withColumn("valid_n", F.col("_valid_rows")).withColumn("train_n", F.col("_train_rows"))
    # Every fold lists all numeric columns, even if none of its ids is in the train table.
    numbers = grid.withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in spec.RAW_NUMERIC])))
    numbers = numbers.join(parts.filter(F.col("level").isNull()), ["seed", "fold", "column_name"], "left")
    columns = ["seed", "fold", "column_name", "level", "train_total", "train_n", "valid_total", "valid_n"]
    out = numbers.select(*columns).unionByName(texts.select(*columns))
    train, held = (F.try_divide(F.col(f"{p}_total"), F.col(f"{p}_n")) for p in ("train", "valid"))
    return out.select(
        "seed", "fold", "column_name", "level", train.alias("train_mean"), held.alias("valid_mean"), F.abs(train - held).alias("abs_diff")
    )


_NUMERIC_MEANS = " UNION ALL ".join(
    f"""SELECT seed, fold, '{c}' AS column_name, CAST(NULL AS VARCHAR) AS level,
       avg({c}) FILTER (WHERE NOT held AND isfinite({c})) AS train_mean, avg({c}) FILTER (WHERE held AND isfinite({c})) AS valid_mean
FROM parts GROUP BY seed, fold"""
    for c in spec.RAW_NUMERIC
)
_TEXT_LEVELS = " UNION ALL ".join(
    f"""SELECT seed, fold, held, '{c}' AS column_name,
       CASE WHEN {c} IS NULL OR list_contains({spec.NA_TOKENS!r}, {c}) THEN '{spec.MISSING_TOKEN}' ELSE {c} END AS level FROM parts"""
    for c in spec.RAW_CATEGORICAL
)

# The same result in SQL (DuckDB dialect), used by the tests: both parts of every fold written out row by row.
FOLD_DRIFT_SQL = f"""
WITH valid AS (
  SELECT DISTINCT seed, fold, id FROM fold_predictions
  WHERE run_id = '{BEST_RUN}' AND split = 'valid'
),
parts AS (
  SELECT f.seed, f.fold, v.id IS NOT NULL AS held, p.*
  FROM (SELECT DISTINCT seed, fold FROM valid) f
  JOIN (SELECT DISTINCT seed, id FROM valid) s ON s.seed = f.seed
  JOIN phone_train p ON p.id = s.id
  LEFT JOIN valid v ON v.seed = f.seed AND v.fold = f.fold AND v.id = s.id
),
texts AS ({_TEXT_LEVELS}),
sizes AS (SELECT seed, fold, count(*) FILTER (WHERE held) AS nv, count(*) FILTER (WHERE NOT held) AS nt FROM parts GROUP BY ALL),
means AS (
  {_NUMERIC_MEANS}
  UNION ALL
  SELECT seed, fold, column_name, level, count(*) FILTER (WHERE NOT held) / nullif(any_value(nt), 0),
         count(*) FILTER (WHERE held) / nullif(any_value(nv), 0)
  FROM texts JOIN sizes USING (seed, fold) GROUP BY seed, fold, column_name, level
)
SELECT *, abs(train_mean - valid_mean) AS abs_diff FROM means
"""
