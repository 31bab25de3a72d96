"""Profiling jobs for the data validation report.

Each profile is one pass over train and test with conditional aggregates,
then a small unpivot; only the aggregated rows are ever ranked or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import fill_categorical, finite_or_null, is_finite, is_missing
from foldwise.operators.scalars import attach
from foldwise.plans.inputs import Tables
from foldwise.sources.fingerprints import table_fingerprint

N_BINS = 40


def _splits(t: Tables) -> DataFrame:
    """Train and test rows with a split column (test has a NULL label)."""
    return t.train_test_rows()


def _column_order():
    """(column_name, position) in raw column order, for tie-breaks."""
    return F.array_position(F.array(*[F.lit(c) for c in spec.RAW_COLUMNS]), F.col("column_name"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per stored label value in train, NULL as its own value."""
    t = Tables(spark, data_dir)
    counts = t.phone_train.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = t.phone_train.agg(F.count(F.lit(1)).alias("_total"))
    return attach(counts, total).select(
        spec.LABEL, "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def _missing_long(rows: DataFrame) -> DataFrame:
    aggs = [F.count_if(is_missing(c)).alias(c) for c in spec.RAW_COLUMNS]
    wide = rows.groupBy("split").agg(*aggs)
    return wide.unpivot("split", spec.RAW_COLUMNS, "column_name", "missing")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count per raw column and split, ranked from most to least missing."""
    t = Tables(spark, data_dir)
    long = _missing_long(_splits(t))
    w = Window.partitionBy("split").orderBy(F.col("missing").desc(), _column_order())
    return long.select(
        "split", "column_name", F.col("missing").cast("long").alias("missing"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def _means(rows: DataFrame) -> DataFrame:
    wide = rows.groupBy("split").agg(*[F.avg(finite_or_null(c)).alias(c) for c in spec.RAW_NUMERIC])
    return wide.unpivot("split", spec.RAW_NUMERIC, "column_name", "mean")


def mean_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test means over finite values and their gap, largest gap first."""
    t = Tables(spark, data_dir)
    long = _means(_splits(t))
    wide = long.groupBy("column_name").agg(
        F.max(F.when(F.col("split") == "train", F.col("mean"))).alias("train_mean"),
        F.max(F.when(F.col("split") == "test", F.col("mean"))).alias("test_mean"),
    )
    wide = wide.withColumn("abs_diff", F.abs(F.col("train_mean") - F.col("test_mean")))
    w = Window.orderBy(F.col("abs_diff").desc_nulls_last(), _column_order())
    return wide.select(
        "column_name", "train_mean", "test_mean", "abs_diff", F.row_number().over(w).cast("int").alias("rank")
    )


def _levels(rows: DataFrame) -> DataFrame:
    filled = rows.select("split", *[fill_categorical(c).alias(c) for c in spec.RAW_CATEGORICAL])
    long = filled.unpivot("split", spec.RAW_CATEGORICAL, "column_name", "level")
    return long.groupBy("split", "column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts per categorical column and split; missing is the level __MISSING__."""
    t = Tables(spark, data_dir)
    return _levels(_splits(t))


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = N_BINS) -> DataFrame:
    """Equal-width histograms of every numeric raw column per split.

    min and max come from one aggregation; each value then gets its bin by
    arithmetic and bins are counted by a grouped aggregation, so no value
    list is ever gathered.
    """
    t = Tables(spark, data_dir)
    long = _splits(t).select(
        "split",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in spec.RAW_NUMERIC])
        ).alias("v"),
    ).select("split", "v.column_name", "v.x").filter(is_finite("x"))
    stats = long.groupBy("split", "column_name").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    same = F.col("_max") == F.col("_min")
    stats = stats.select(
        "split",
        "column_name",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        (F.when(same, F.lit(1.0)).otherwise(F.col("_max") - F.col("_min")) / F.lit(float(bins))).alias("w"),
    )
    binned = long.join(F.broadcast(stats), ["split", "column_name"]).select(
        "split",
        "column_name",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("split", "column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, ["split", "column_name", "bin"], "left").select(
        "split",
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def data_validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All numbers of the data validation report as (metric, split, column_name, level, value).

    With `out_dir`, the report table and the fingerprints of the input tables
    it was computed from are written there.
    """
    t = Tables(spark, data_dir)
    if out_dir is not None:
        report = data_validation_report(spark, data_dir)
        report.write.mode("errorifexists").parquet(f"{out_dir}/report")
        fps = None
        for name in ["phone_train", "phone_test"]:
            part = table_fingerprint(getattr(t, name)).select(F.lit(name).alias("table_name"), "*")
            fps = part if fps is None else fps.unionByName(part)
        fps.write.mode("errorifexists").parquet(f"{out_dir}/input_fingerprints")
        return spark.read.parquet(f"{out_dir}/report")
    rows = _splits(t)
    null_s = F.lit(None).cast("string")

    def shape(df, metric, split, column, level, value):
        return df.select(
            F.lit(metric).alias("metric"),
            split.alias("split"),
            column.alias("column_name"),
            level.alias("level"),
            value.cast("double").alias("value"),
        )

    n_rows = rows.groupBy("split").agg(F.count(F.lit(1)).alias("v"))
    labels = t.phone_train.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("v"))
    pos = t.phone_train.filter(F.col(spec.LABEL).isin(0, 1)).agg(F.avg(F.col(spec.LABEL).cast("double")).alias("v"))
    missing = _missing_long(rows)
    means = _means(rows)
    gaps = means.groupBy("column_name").agg(
        F.abs(
            F.max(F.when(F.col("split") == "train", F.col("mean")))
            - F.max(F.when(F.col("split") == "test", F.col("mean")))
        ).alias("v")
    )
    levels = _levels(rows)
    parts = [
        shape(n_rows, "rows", F.col("split"), null_s, null_s, F.col("v")),
        shape(labels, "label_count", F.lit("train"), null_s, F.col(spec.LABEL).cast("string"), F.col("v")),
        shape(pos, "positive_rate", F.lit("train"), null_s, null_s, F.col("v")),
        shape(missing, "missing", F.col("split"), F.col("column_name"), null_s, F.col("missing")),
        shape(means, "mean", F.col("split"), F.col("column_name"), null_s, F.col("mean")),
        shape(gaps, "mean_gap", F.lit("both"), F.col("column_name"), null_s, F.col("v")),
        shape(levels, "level_count", F.col("split"), F.col("column_name"), F.col("level"), F.col("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same result in SQL (DuckDB dialect), used by the tests: rows and share per stored label value.
CLASS_BALANCE_SQL = """
SELECT addicted_label, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM phone_train) AS share
FROM phone_train GROUP BY addicted_label
"""

_NA = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"

# The same result in SQL (DuckDB dialect), used by the tests: missing counts ranked per split.
MISSING_PROFILE_SQL = """
WITH rows AS (
  SELECT 'train' AS split, age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours,
         sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time, gender, stress_level,
         academic_work_impact FROM phone_train
  UNION ALL
  SELECT 'test', age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours,
         sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time, gender, stress_level,
         academic_work_impact FROM phone_test
),
counts AS (
  SELECT split,
    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
    count(*) FILTER (WHERE daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours)) AS daily_screen_time_hours,
    count(*) FILTER (WHERE social_media_hours IS NULL OR isnan(social_media_hours)) AS social_media_hours,
    count(*) FILTER (WHERE gaming_hours IS NULL OR isnan(gaming_hours)) AS gaming_hours,
    count(*) FILTER (WHERE work_study_hours IS NULL OR isnan(work_study_hours)) AS work_study_hours,
    count(*) FILTER (WHERE sleep_hours IS NULL OR isnan(sleep_hours)) AS sleep_hours,
    count(*) FILTER (WHERE notifications_per_day IS NULL OR isnan(notifications_per_day)) AS notifications_per_day,
    count(*) FILTER (WHERE app_opens_per_day IS NULL OR isnan(app_opens_per_day)) AS app_opens_per_day,
    count(*) FILTER (WHERE weekend_screen_time IS NULL OR isnan(weekend_screen_time)) AS weekend_screen_time,
    count(*) FILTER (WHERE gender IS NULL OR gender IN """ + _NA + """) AS gender,
    count(*) FILTER (WHERE stress_level IS NULL OR stress_level IN """ + _NA + """) AS stress_level,
    count(*) FILTER (WHERE academic_work_impact IS NULL OR academic_work_impact IN """ + _NA + """) AS academic_work_impact
  FROM rows GROUP BY split
),
long AS (
  UNPIVOT counts ON age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours, sleep_hours,
    notifications_per_day, app_opens_per_day, weekend_screen_time, gender, stress_level, academic_work_impact
  INTO NAME column_name VALUE missing
)
SELECT split, column_name, CAST(missing AS BIGINT) AS missing,
       CAST(row_number() OVER (PARTITION BY split ORDER BY missing DESC, list_position(
         ['age', 'daily_screen_time_hours', 'social_media_hours', 'gaming_hours', 'work_study_hours', 'sleep_hours',
          'notifications_per_day', 'app_opens_per_day', 'weekend_screen_time', 'gender', 'stress_level',
          'academic_work_impact'], column_name)) AS INTEGER) AS rank
FROM long
"""

# The same result in SQL (DuckDB dialect), used by the tests: level counts with missing as its own level.
CATEGORY_FREQUENCIES_SQL = """
WITH rows AS (
  SELECT 'train' AS split, gender, stress_level, academic_work_impact FROM phone_train
  UNION ALL SELECT 'test', gender, stress_level, academic_work_impact FROM phone_test
),
long AS (
  SELECT split, 'gender' AS column_name, gender AS v FROM rows
  UNION ALL SELECT split, 'stress_level', stress_level FROM rows
  UNION ALL SELECT split, 'academic_work_impact', academic_work_impact FROM rows
)
SELECT split, column_name, CASE WHEN v IS NULL OR v IN """ + _NA + """ THEN '__MISSING__' ELSE v END AS level,
       CAST(count(*) AS BIGINT) AS rows
FROM long GROUP BY ALL
"""

# The same result in SQL (DuckDB dialect), used by the tests: train and test means over finite values.
MEAN_DRIFT_SQL = """
WITH rows AS (
  SELECT 'train' AS split, age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours,
         sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time FROM phone_train
  UNION ALL
  SELECT 'test', age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours,
         sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time FROM phone_test
),
long AS (UNPIVOT rows ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE x),
means AS (
  SELECT column_name, avg(x) FILTER (WHERE split = 'train' AND isfinite(x)) AS train_mean,
         avg(x) FILTER (WHERE split = 'test' AND isfinite(x)) AS test_mean
  FROM long GROUP BY column_name
)
SELECT column_name, train_mean, test_mean, abs(train_mean - test_mean) AS abs_diff,
       CAST(row_number() OVER (ORDER BY abs(train_mean - test_mean) DESC NULLS LAST, list_position(
         ['age', 'daily_screen_time_hours', 'social_media_hours', 'gaming_hours', 'work_study_hours', 'sleep_hours',
          'notifications_per_day', 'app_opens_per_day', 'weekend_screen_time'], column_name)) AS INTEGER) AS rank
FROM means
"""
