"""Split and fold-local encoder jobs.

Folds are read from a saved run (its validation rows for one seed) or made
by stratified_folds. Encoders are fitted per fold on training parts only,
all folds in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import cat_missing, fill_categorical, num_missing
from foldwise.operators import encoders as enc
from foldwise.operators import splits
from foldwise.operators.encoders import ROW_FOLD
from foldwise.operators.ranking import row_rank
from foldwise.plans.inputs import BEST_RUN, FOLD_SEED, N_FOLDS, Tables


class FoldError(ValueError):
    """Raised when fold tables and data disagree."""


def train_with_folds(t: Tables, run_id: str = BEST_RUN, seed: int = FOLD_SEED) -> DataFrame:
    """phone_train rows as stored whose id has a fold, with that fold as _row_fold."""
    folds = t.folds(run_id, seed).withColumnRenamed("fold", ROW_FOLD)
    return t.phone_train.join(folds, spec.ID, "inner")


def kept_with_folds(t: Tables, run_id: str = BEST_RUN, seed: int = FOLD_SEED) -> DataFrame:
    """Kept train ids (label rule) with their fold, one row each."""
    folds = t.folds(run_id, seed).withColumnRenamed("fold", ROW_FOLD)
    return t.kept_train().join(folds, spec.ID, "inner")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = N_FOLDS, seeds=(42, 43, 44)) -> DataFrame:
    """A seeded class-balanced fold for every kept train id, for several seeds."""
    t = Tables(spark, data_dir)
    return splits.stratified_folds(t.labels(), k, seeds)


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """An exact-size class-preserving sample of kept train ids."""
    t = Tables(spark, data_dir)
    return splits.stratified_sample(t.labels(), fraction, seed)


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = FOLD_SEED, k: int = N_FOLDS) -> DataFrame:
    """A stratified inner holdout inside each fold's training part (rows as stored)."""
    t = Tables(spark, data_dir)
    rows = train_with_folds(t).join(t.labels().select(spec.ID), spec.ID, "left_semi")
    parts = rows.select(spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL), ROW_FOLD).withColumn(
        "fold", F.explode(enc.train_folds(k))
    )
    return splits.holdout_flags(parts.drop(ROW_FOLD), fraction, seed, "fold")


def fold_rows(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Training and validation rows of every fold; refuses fold ids absent from train."""
    t = Tables(spark, data_dir)
    folds = t.folds()
    absent = folds.join(t.phone_train.select(spec.ID), spec.ID, "left_anti").limit(5).collect()
    if absent:
        raise FoldError(f"fold ids missing from train: {[r[spec.ID] for r in absent]}")
    rows = train_with_folds(t).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    role = F.when(F.col("fold") == F.col(ROW_FOLD), F.lit("valid")).otherwise(F.lit("train"))
    return rows.select(F.col("fold").cast("int").alias("fold"), role.alias("role"), *spec.TRAIN_COLUMNS)


def fold_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs sharing seed, fold count and sample fraction must agree on every id's fold."""
    t = Tables(spark, data_dir)
    valid = t.predictions().filter(F.col("split") == "valid")
    ft = valid.groupBy("run_id", "seed", "id").agg(F.min("fold").alias("fold"))
    runs = t.model_runs.select("run_id", "n_splits", "sample_fraction", "started_at")
    rs = valid.select("run_id", "seed").distinct().join(runs, "run_id", "left")
    refs = rs.groupBy("seed", "n_splits", "sample_fraction").agg(
        F.min_by("run_id", F.struct("started_at", "run_id")).alias("reference_run")
    ).select(
        F.col("seed").alias("_s"), F.col("n_splits").alias("_k"), F.col("sample_fraction").alias("_f"), "reference_run"
    )
    on = (
        (F.col("seed") == F.col("_s"))
        & F.col("n_splits").eqNullSafe(F.col("_k"))
        & F.col("sample_fraction").eqNullSafe(F.col("_f"))
    )
    pairs = rs.join(refs, on, "left").select("run_id", "seed", "reference_run")
    here = ft.join(pairs, ["run_id", "seed"])
    ref = ft.select(
        F.col("run_id").alias("reference_run"), "seed", "id", F.col("fold").alias("ref_fold")
    ).join(pairs, ["reference_run", "seed"])
    both = here.join(ref, ["run_id", "seed", "reference_run", "id"], "full_outer")
    stats = both.groupBy("run_id", "seed", "reference_run").agg(
        F.count_if(F.col("ref_fold").isNull()).alias("only_here"),
        F.count_if(F.col("fold").isNull()).alias("only_reference"),
        F.count_if(F.col("fold").isNotNull() & F.col("ref_fold").isNotNull() & (F.col("fold") != F.col("ref_fold"))).alias(
            "disagree"
        ),
    )
    return pairs.join(stats, ["run_id", "seed", "reference_run"], "left").select(
        "run_id",
        "seed",
        "reference_run",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["only_here", "only_reference", "disagree"]],
    )


def ordinal_encode(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold: codes 0..m-1 for the sorted filled levels of the training part, m for unseen."""
    t = Tables(spark, data_dir)
    rows = train_with_folds(t).select(ROW_FOLD, *[fill_categorical(c).alias(c) for c in spec.RAW_CATEGORICAL])
    levels = enc.level_table(rows, spec.RAW_CATEGORICAL, k)
    coded = enc.sorted_codes(levels, 0)
    unseen = coded.groupBy("fold", "column_name").agg(F.count(F.lit(1)).cast("int").alias("code")).select(
        "fold", "column_name", F.lit(None).cast("string").alias("level"), "code"
    )
    return coded.select("fold", "column_name", "level", "code").unionByName(unseen)


def fold_numeric_stats(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold and numeric column: n, mean, population std and exact median of the training part."""
    t = Tables(spark, data_dir)
    return enc.numeric_stats(train_with_folds(t), spec.RAW_NUMERIC, k)


def approx_fold_medians(spark: SparkSession, data_dir: str, k: int = N_FOLDS, accuracy: int = 10000) -> DataFrame:
    """Per fold and numeric column: a sketch median within a stated rank error."""
    t = Tables(spark, data_dir)
    return enc.approx_medians(train_with_folds(t), spec.RAW_NUMERIC, k, accuracy)


def _fold_scoped_rows(t: Tables, k: int) -> DataFrame:
    """Validation rows of each fold (split 'valid') and all test rows once per fold (split 'test')."""
    train = train_with_folds(t).select(
        F.col(ROW_FOLD).alias("fold"), F.lit("valid").alias("split"), spec.ID, *spec.RAW_COLUMNS
    )
    test = t.phone_test.select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"), F.lit("test").alias("split"), spec.ID, *spec.RAW_COLUMNS
    )
    return train.unionByName(test)


def standardize(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """z-scores of validation and test values with each fold's training statistics."""
    t = Tables(spark, data_dir)
    stats = enc.numeric_stats(train_with_folds(t), spec.RAW_NUMERIC, k)
    rows = _fold_scoped_rows(t, k)
    long = rows.select(
        "fold",
        "split",
        spec.ID,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in spec.RAW_NUMERIC])
        ).alias("_v"),
    ).select("fold", "split", spec.ID, "_v.column_name", "_v.x")
    # Statistics have one row per (fold, numeric column): a fixed small size.
    joined = long.join(F.broadcast(stats.select("fold", "column_name", "mean", "std")), ["fold", "column_name"])
    observed = ~num_missing("x")
    return joined.select(
        F.col("fold").cast("int").alias("fold"),
        "split",
        spec.ID,
        "column_name",
        observed.alias("observed"),
        F.when(observed, (F.col("x") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0)).alias("z"),
    )


def category_vocab(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold: missing 0, unseen 1, sorted training levels from 2; with vocabulary size."""
    t = Tables(spark, data_dir)
    rows = train_with_folds(t).select(ROW_FOLD, *spec.RAW_CATEGORICAL)
    levels = enc.level_table(rows, spec.RAW_CATEGORICAL, k, missing=cat_missing)
    coded = enc.sorted_codes(levels, 2)
    size = coded.groupBy("fold", "column_name").agg((F.count(F.lit(1)) + 2).cast("int").alias("vocab_size"))
    return coded.join(size, ["fold", "column_name"]).select("fold", "column_name", "level", "code", "vocab_size")


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def exact_value_vocab(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold: codes for every exact value of every raw column, fitted on the
    training part plus all test rows (missing 0, unseen 1, values from 2)."""
    t = Tables(spark, data_dir)
    train = train_with_folds(t).select(ROW_FOLD, *spec.RAW_COLUMNS)
    test = t.phone_test.select(F.lit(None).cast("int").alias(ROW_FOLD), *spec.RAW_COLUMNS)
    rows = train.unionByName(test)
    num = rows.select(
        ROW_FOLD,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in spec.RAW_NUMERIC])).alias("_v"),
    ).select(ROW_FOLD, "_v.column_name", "_v.x").filter(~num_missing("x"))
    num_vals = num.distinct().withColumn("fold", F.explode(enc.train_folds(k))).select("fold", "column_name", "x").distinct()
    num_codes = row_rank(num_vals, ["fold", "column_name"], ["x"], out="_r")
    text = rows.select(
        ROW_FOLD,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _trim_ws(F.col(c)).alias("level")) for c in spec.RAW_CATEGORICAL])
        ).alias("_v"),
    ).select(ROW_FOLD, "_v.column_name", "_v.level").filter(~cat_missing("level"))
    text_vals = text.distinct().withColumn("fold", F.explode(enc.train_folds(k))).select("fold", "column_name", "level").distinct()
    text_codes = enc.sorted_codes(text_vals, 0, "_r")
    both = num_codes.select(
        "fold", "column_name", F.col("x").alias("num_value"), F.lit(None).cast("string").alias("text_value"), "_r"
    ).unionByName(
        text_codes.select("fold", "column_name", F.lit(None).cast("double").alias("num_value"), F.col("level").alias("text_value"), "_r")
    )
    card = both.groupBy("fold", "column_name").agg((F.count(F.lit(1)) + 2).alias("cardinality"))
    return both.join(card, ["fold", "column_name"]).select(
        F.col("fold").cast("int").alias("fold"),
        "column_name",
        "num_value",
        "text_value",
        (F.col("_r") + 2).cast("long").alias("code"),
        F.col("cardinality").cast("long").alias("cardinality"),
    )


def impute_missing_only(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Fold-local median imputation of core5: observed values kept, missing ones filled."""
    t = Tables(spark, data_dir)
    stats = enc.numeric_stats(train_with_folds(t), spec.CORE5, k)
    medians = stats.groupBy("fold").pivot("column_name", spec.CORE5).agg(F.first("median"))
    train = train_with_folds(t).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).select(
        "fold", F.when(F.col("fold") == F.col(ROW_FOLD), F.lit("valid")).otherwise(F.lit("train")).alias("role"), spec.ID, *spec.CORE5
    )
    test = t.phone_test.select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"), F.lit("test").alias("role"), spec.ID, *spec.CORE5
    )
    med = medians.select("fold", *[F.col(c).alias(f"_med_{c}") for c in spec.CORE5])
    # One row per fold: a fixed small size.
    rows = train.unionByName(test).join(F.broadcast(med), "fold")
    out = [F.col("fold").cast("int").alias("fold"), "role", spec.ID]
    for c in spec.CORE5:
        miss = num_missing(c)
        out.append(F.when(miss, F.col(f"_med_{c}")).otherwise(F.col(c)).alias(f"imputed_{c}"))
        out.append(miss.cast("tinyint").alias(f"{c}_is_imputed"))
    return rows.select(*out)


# The same result in SQL (DuckDB dialect), used by the tests: per-fold training statistics.
FOLD_NUMERIC_STATS_SQL = """
WITH folds AS (
  SELECT DISTINCT id, fold AS row_fold FROM fold_predictions
  WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1' AND seed = 42 AND split = 'valid'
),
rows AS (SELECT t.*, f.row_fold FROM phone_train t JOIN folds f USING (id)),
long AS (
  UNPIVOT (SELECT row_fold, age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours,
                  sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time FROM rows)
  ON COLUMNS(* EXCLUDE (row_fold)) INTO NAME column_name VALUE x
),
grid AS (
  SELECT f.range AS fold, c.column_name FROM range(0, 5) f,
    (SELECT unnest(['age', 'daily_screen_time_hours', 'social_media_hours', 'gaming_hours', 'work_study_hours',
                    'sleep_hours', 'notifications_per_day', 'app_opens_per_day', 'weekend_screen_time']) AS column_name) c
),
vals AS (
  SELECT g.fold, g.column_name, l.x FROM grid g JOIN long l
    ON l.column_name = g.column_name AND l.row_fold <> g.fold AND isfinite(l.x)
),
stats AS (
  SELECT fold, column_name, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd, quantile_cont(x, 0.5) AS median
  FROM vals GROUP BY fold, column_name
)
SELECT CAST(g.fold AS INTEGER) AS fold, g.column_name, CAST(coalesce(n, 0) AS BIGINT) AS n,
       coalesce(mean, 0.0) AS mean, CASE WHEN sd >= 1e-6 THEN sd ELSE 1.0 END AS std, coalesce(median, 0.0) AS median
FROM grid g LEFT JOIN stats USING (fold, column_name)
"""

_FOLDS_SQL = """
WITH folds AS (
  SELECT DISTINCT id, fold AS row_fold FROM fold_predictions
  WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1' AND seed = 42 AND split = 'valid'
),
rows AS (SELECT t.*, f.row_fold FROM phone_train t JOIN folds f USING (id))
"""

_NA_LIST = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',"
    " 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# The same result in SQL (DuckDB dialect), used by the tests: per-fold category codes (0 missing, 1 unseen).
CATEGORY_VOCAB_SQL = _FOLDS_SQL + """,
long AS (
  SELECT row_fold, 'gender' AS column_name, gender AS level FROM rows
  UNION ALL SELECT row_fold, 'stress_level', stress_level FROM rows
  UNION ALL SELECT row_fold, 'academic_work_impact', academic_work_impact FROM rows
),
levels AS (
  SELECT DISTINCT f.range AS fold, l.column_name, l.level FROM long l, range(0, 5) f
  WHERE l.row_fold <> f.range AND l.level IS NOT NULL AND l.level NOT IN """ + _NA_LIST + """
)
SELECT CAST(fold AS INTEGER) AS fold, column_name, level,
       CAST(row_number() OVER (PARTITION BY fold, column_name ORDER BY level COLLATE "C") + 1 AS INTEGER) AS code,
       CAST(count(*) OVER (PARTITION BY fold, column_name) + 2 AS INTEGER) AS vocab_size
FROM levels
"""

# The same result in SQL (DuckDB dialect), used by the tests: fold-local median imputation of core5.
IMPUTE_MISSING_ONLY_SQL = _FOLDS_SQL + """,
grid AS (SELECT range AS fold FROM range(0, 5)),
med AS (
  SELECT g.fold,
    quantile_cont(r.daily_screen_time_hours, 0.5) FILTER (WHERE isfinite(r.daily_screen_time_hours)) AS m1,
    quantile_cont(r.weekend_screen_time, 0.5) FILTER (WHERE isfinite(r.weekend_screen_time)) AS m2,
    quantile_cont(r.social_media_hours, 0.5) FILTER (WHERE isfinite(r.social_media_hours)) AS m3,
    quantile_cont(r.work_study_hours, 0.5) FILTER (WHERE isfinite(r.work_study_hours)) AS m4,
    quantile_cont(r.gaming_hours, 0.5) FILTER (WHERE isfinite(r.gaming_hours)) AS m5
  FROM grid g JOIN rows r ON r.row_fold <> g.fold GROUP BY g.fold
),
scoped AS (
  SELECT g.fold, CASE WHEN r.row_fold = g.fold THEN 'valid' ELSE 'train' END AS role, r.id,
         r.daily_screen_time_hours AS a, r.weekend_screen_time AS b, r.social_media_hours AS c,
         r.work_study_hours AS d, r.gaming_hours AS e
  FROM grid g, rows r
  UNION ALL
  SELECT g.fold, 'test', t.id, t.daily_screen_time_hours, t.weekend_screen_time, t.social_media_hours,
         t.work_study_hours, t.gaming_hours
  FROM grid g, phone_test t
)
SELECT CAST(s.fold AS INTEGER) AS fold, role, id,
  CASE WHEN a IS NULL OR isnan(a) THEN coalesce(m1, 0.0) ELSE a END AS imputed_daily_screen_time_hours,
  CAST(CASE WHEN a IS NULL OR isnan(a) THEN 1 ELSE 0 END AS TINYINT) AS daily_screen_time_hours_is_imputed,
  CASE WHEN b IS NULL OR isnan(b) THEN coalesce(m2, 0.0) ELSE b END AS imputed_weekend_screen_time,
  CAST(CASE WHEN b IS NULL OR isnan(b) THEN 1 ELSE 0 END AS TINYINT) AS weekend_screen_time_is_imputed,
  CASE WHEN c IS NULL OR isnan(c) THEN coalesce(m3, 0.0) ELSE c END AS imputed_social_media_hours,
  CAST(CASE WHEN c IS NULL OR isnan(c) THEN 1 ELSE 0 END AS TINYINT) AS social_media_hours_is_imputed,
  CASE WHEN d IS NULL OR isnan(d) THEN coalesce(m4, 0.0) ELSE d END AS imputed_work_study_hours,
  CAST(CASE WHEN d IS NULL OR isnan(d) THEN 1 ELSE 0 END AS TINYINT) AS work_study_hours_is_imputed,
  CASE WHEN e IS NULL OR isnan(e) THEN coalesce(m5, 0.0) ELSE e END AS imputed_gaming_hours,
  CAST(CASE WHEN e IS NULL OR isnan(e) THEN 1 ELSE 0 END AS TINYINT) AS gaming_hours_is_imputed
FROM scoped s JOIN med m USING (fold)
"""

# The same result in SQL (DuckDB dialect), used by the tests: validation and test values standardised per fold.
STANDARDIZE_SQL = """
WITH stats AS (""" + FOLD_NUMERIC_STATS_SQL + """),
folds AS (
  SELECT DISTINCT id, fold AS row_fold FROM fold_predictions
  WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1' AND seed = 42 AND split = 'valid'
),
scoped AS (
  SELECT f.row_fold AS fold, 'valid' AS split, t.id, t.age, t.daily_screen_time_hours, t.social_media_hours,
         t.gaming_hours, t.work_study_hours, t.sleep_hours, t.notifications_per_day, t.app_opens_per_day,
         t.weekend_screen_time
  FROM phone_train t JOIN folds f USING (id)
  UNION ALL
  SELECT g.range, 'test', t.id, t.age, t.daily_screen_time_hours, t.social_media_hours, t.gaming_hours,
         t.work_study_hours, t.sleep_hours, t.notifications_per_day, t.app_opens_per_day, t.weekend_screen_time
  FROM range(0, 5) g, phone_test t
),
filled AS (SELECT fold, split, id, coalesce(COLUMNS(* EXCLUDE (fold, split, id)), 'nan'::DOUBLE) FROM scoped),
long AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (fold, split, id)) INTO NAME column_name VALUE x)
SELECT CAST(l.fold AS INTEGER) AS fold, l.split, l.id, l.column_name,
       (l.x IS NOT NULL AND NOT isnan(l.x)) AS observed,
       CASE WHEN l.x IS NOT NULL AND NOT isnan(l.x) THEN (l.x - s.mean) / s.std ELSE 0.0 END AS z
FROM long l JOIN stats s ON s.fold = l.fold AND s.column_name = l.column_name
"""

# The same result in SQL (DuckDB dialect), used by the tests: per-fold ordinal codes of filled levels.
ORDINAL_ENCODE_SQL = _FOLDS_SQL + """,
long AS (
  SELECT row_fold, 'gender' AS column_name, gender AS level FROM rows
  UNION ALL SELECT row_fold, 'stress_level', stress_level FROM rows
  UNION ALL SELECT row_fold, 'academic_work_impact', academic_work_impact FROM rows
),
filled AS (
  SELECT row_fold, column_name,
         CASE WHEN level IS NULL OR level IN """ + _NA_LIST + """ THEN '__MISSING__' ELSE level END AS level FROM long
),
levels AS (SELECT DISTINCT f.range AS fold, l.column_name, l.level FROM filled l, range(0, 5) f WHERE l.row_fold <> f.range),
coded AS (
  SELECT fold, column_name, level,
         CAST(row_number() OVER (PARTITION BY fold, column_name ORDER BY level COLLATE "C") - 1 AS INTEGER) AS code
  FROM levels
)
SELECT CAST(fold AS INTEGER) AS fold, column_name, level, code FROM coded
UNION ALL
SELECT CAST(fold AS INTEGER), column_name, NULL, CAST(count(*) AS INTEGER) FROM coded GROUP BY fold, column_name
"""
