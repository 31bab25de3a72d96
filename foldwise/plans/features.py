"""Row-wise feature jobs: each is one projection over train and test rows.

No job here shuffles: features depend only on the row itself, so Spark fuses
the scan and every expression into one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions import features as fx
from foldwise.functions.columns import bits_int, bits_string, fill_categorical, safe_divide as safe_div
from foldwise.plans.inputs import Tables


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).train_test_rows()


def _project(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select("split", spec.ID, *[e.alias(n) for n, e in exprs.items()])


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """social_media_hours / gaming_hours under the safe-divide rule."""
    return _project(_rows(spark, data_dir), {"quotient": safe_div("social_media_hours", "gaming_hours")})


def missingness_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flags, count, ratio and pattern over the raw columns."""
    return _project(_rows(spark, data_dir), fx.missingness_columns())


def fill_categorical_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categoricals with missing values replaced by __MISSING__."""
    return _project(_rows(spark, data_dir), {c: fill_categorical(c) for c in spec.RAW_CATEGORICAL})


def behavioral_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entertainment, known and unaccounted usage hours."""
    return _project(_rows(spark, data_dir), fx.behavioral_totals())


def behavioral_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven usage ratios under the safe-divide rule."""
    return _project(_rows(spark, data_dir), fx.behavioral_ratios())


def behavioral_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend minus daily screen time, notifications minus app opens."""
    return _project(_rows(spark, data_dir), fx.behavioral_deltas())


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the notification and app-open counts."""
    return _project(_rows(spark, data_dir), fx.log_counts())


def categorical_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise joins of the filled categorical columns."""
    return _project(_rows(spark, data_dir), fx.categorical_interactions())


def presence_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """core5 presence per row: bit string, packed integer, observed count."""
    flags = fx.presence_flags(spec.CORE5)
    return _project(
        _rows(spark, data_dir),
        {
            "pattern": bits_string(flags),
            "pattern_bits": bits_int(flags),
            "observed": sum((f.cast("int") for f in flags), F.lit(0)).cast("int"),
        },
    )


def feature_rows(spark: SparkSession, data_dir: str, groups=None, exclude=()) -> DataFrame:
    """Train and test rows with the chosen feature groups (all by default)."""
    rows = _rows(spark, data_dir)
    return fx.build_features(rows, groups, exclude)


def select_features(
    spark: SparkSession,
    data_dir: str,
    groups=tuple(spec.BEST_RECIPE_GROUPS),
    exclude=tuple(spec.BEST_RECIPE_EXCLUDE),
) -> DataFrame:
    """The built feature table narrowed to `groups` minus `exclude` (the best recipe by default)."""
    cols = spec.feature_columns(groups, exclude)
    full = feature_rows(spark, data_dir)
    return full.select("split", spec.ID, spec.LABEL, *cols)


# The same result in SQL (DuckDB dialect), used by the tests: the core5 presence pattern of every row.
PRESENCE_PATTERN_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, daily_screen_time_hours AS a, weekend_screen_time AS b, social_media_hours AS c,
         work_study_hours AS d, gaming_hours AS e FROM phone_train
  UNION ALL
  SELECT 'test', id, daily_screen_time_hours, weekend_screen_time, social_media_hours, work_study_hours, gaming_hours
  FROM phone_test
),
flags AS (
  SELECT split, id,
         CASE WHEN a IS NULL OR isnan(a) THEN 0 ELSE 1 END AS fa, CASE WHEN b IS NULL OR isnan(b) THEN 0 ELSE 1 END AS fb,
         CASE WHEN c IS NULL OR isnan(c) THEN 0 ELSE 1 END AS fc, CASE WHEN d IS NULL OR isnan(d) THEN 0 ELSE 1 END AS fd,
         CASE WHEN e IS NULL OR isnan(e) THEN 0 ELSE 1 END AS fe
  FROM rows
)
SELECT split, id, concat(fa, fb, fc, fd, fe) AS pattern,
       CAST(16 * fa + 8 * fb + 4 * fc + 2 * fd + fe AS INTEGER) AS pattern_bits,
       CAST(fa + fb + fc + fd + fe AS INTEGER) AS observed
FROM flags
"""

# The same result in SQL (DuckDB dialect), used by the tests: social / gaming under the safe-divide rule.
SAFE_DIVIDE_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, social_media_hours AS n, gaming_hours AS d FROM phone_train
  UNION ALL SELECT 'test', id, social_media_hours, gaming_hours FROM phone_test
)
SELECT split, id,
       CASE WHEN n IS NULL OR isnan(n) OR d IS NULL OR isnan(d) OR abs(d) < 1e-12 THEN NULL
            WHEN isnan(n / d) THEN NULL ELSE n / d END AS quotient
FROM rows
"""

# The same result in SQL (DuckDB dialect), used by the tests: ln(1 + count) of the two count columns.
LOG_COUNTS_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, notifications_per_day AS a, app_opens_per_day AS b FROM phone_train
  UNION ALL SELECT 'test', id, notifications_per_day, app_opens_per_day FROM phone_test
)
SELECT split, id,
       CASE WHEN a IS NULL OR isnan(a) OR a <= -1 THEN NULL ELSE ln(1 + a) END AS log_notifications,
       CASE WHEN b IS NULL OR isnan(b) OR b <= -1 THEN NULL ELSE ln(1 + b) END AS log_app_opens
FROM rows
"""

_NA_LIST = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',"
    " 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# The same result in SQL (DuckDB dialect), used by the tests: filled categoricals.
FILL_CATEGORICAL_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, gender, stress_level, academic_work_impact FROM phone_train
  UNION ALL SELECT 'test', id, gender, stress_level, academic_work_impact FROM phone_test
)
SELECT split, id,
  CASE WHEN gender IS NULL OR gender IN """ + _NA_LIST + """ THEN '__MISSING__' ELSE gender END AS gender,
  CASE WHEN stress_level IS NULL OR stress_level IN """ + _NA_LIST + """ THEN '__MISSING__' ELSE stress_level END AS stress_level,
  CASE WHEN academic_work_impact IS NULL OR academic_work_impact IN """ + _NA_LIST + """ THEN '__MISSING__'
       ELSE academic_work_impact END AS academic_work_impact
FROM rows
"""

# The same result in SQL (DuckDB dialect), used by the tests: pairwise joins of filled categoricals.
CATEGORICAL_INTERACTIONS_SQL = """
WITH f AS (""" + FILL_CATEGORICAL_SQL + """)
SELECT split, id, gender || '_' || stress_level AS gender_x_stress, gender || '_' || academic_work_impact AS gender_x_impact,
       stress_level || '_' || academic_work_impact AS stress_x_impact
FROM f
"""

# The same result in SQL (DuckDB dialect), used by the tests: weekend minus daily, notifications minus opens.
BEHAVIORAL_DELTAS_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, weekend_screen_time AS w, daily_screen_time_hours AS d, notifications_per_day AS n,
         app_opens_per_day AS o FROM phone_train
  UNION ALL SELECT 'test', id, weekend_screen_time, daily_screen_time_hours, notifications_per_day, app_opens_per_day
  FROM phone_test
),
clean AS (
  SELECT split, id, CASE WHEN isnan(w) THEN NULL ELSE w END AS w, CASE WHEN isnan(d) THEN NULL ELSE d END AS d,
         CASE WHEN isnan(n) THEN NULL ELSE n END AS n, CASE WHEN isnan(o) THEN NULL ELSE o END AS o FROM rows
)
SELECT split, id, CASE WHEN isnan(w - d) THEN NULL ELSE w - d END AS weekend_minus_daily,
       CASE WHEN isnan(n - o) THEN NULL ELSE n - o END AS notifications_minus_opens
FROM clean
"""

# The same result in SQL (DuckDB dialect), used by the tests: entertainment, known and unaccounted hours.
BEHAVIORAL_TOTALS_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, social_media_hours AS s, gaming_hours AS g, work_study_hours AS w,
         daily_screen_time_hours AS d FROM phone_train
  UNION ALL SELECT 'test', id, social_media_hours, gaming_hours, work_study_hours, daily_screen_time_hours FROM phone_test
),
clean AS (
  SELECT split, id, CASE WHEN isnan(s) THEN NULL ELSE s END AS s, CASE WHEN isnan(g) THEN NULL ELSE g END AS g,
         CASE WHEN isnan(w) THEN NULL ELSE w END AS w, CASE WHEN isnan(d) THEN NULL ELSE d END AS d FROM rows
)
SELECT split, id,
  CASE WHEN isnan(s + g) THEN NULL ELSE s + g END AS entertainment_hours,
  CASE WHEN isnan(w - (s + g)) THEN NULL ELSE w - (s + g) END AS work_minus_entertainment,
  CASE WHEN isnan(s + g + w) THEN NULL ELSE s + g + w END AS known_usage_hours,
  CASE WHEN isnan(d - (s + g + w)) THEN NULL ELSE d - (s + g + w) END AS unaccounted_screen_time
FROM clean
"""


# The same result in SQL (DuckDB dialect), used by the tests: missing flags, count, ratio and pattern.
MISSINGNESS_FEATURES_SQL = """
WITH rows AS (
  SELECT 'train' AS split, id, age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours, sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time, gender, stress_level, academic_work_impact FROM phone_train
  UNION ALL SELECT 'test', id, age, daily_screen_time_hours, social_media_hours, gaming_hours, work_study_hours, sleep_hours, notifications_per_day, app_opens_per_day, weekend_screen_time, gender, stress_level, academic_work_impact FROM phone_test
)
SELECT split, id,
  CAST(CASE WHEN (age IS NULL OR isnan(age)) THEN 1 ELSE 0 END AS TINYINT) AS age_is_missing,
  CAST(CASE WHEN (daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours)) THEN 1 ELSE 0 END AS TINYINT) AS daily_screen_time_hours_is_missing,
  CAST(CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 1 ELSE 0 END AS TINYINT) AS social_media_hours_is_missing,
  CAST(CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 1 ELSE 0 END AS TINYINT) AS gaming_hours_is_missing,
  CAST(CASE WHEN (work_study_hours IS NULL OR isnan(work_study_hours)) THEN 1 ELSE 0 END AS TINYINT) AS work_study_hours_is_missing,
  CAST(CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 1 ELSE 0 END AS TINYINT) AS sleep_hours_is_missing,
  CAST(CASE WHEN (notifications_per_day IS NULL OR isnan(notifications_per_day)) THEN 1 ELSE 0 END AS TINYINT) AS notifications_per_day_is_missing,
  CAST(CASE WHEN (app_opens_per_day IS NULL OR isnan(app_opens_per_day)) THEN 1 ELSE 0 END AS TINYINT) AS app_opens_per_day_is_missing,
  CAST(CASE WHEN (weekend_screen_time IS NULL OR isnan(weekend_screen_time)) THEN 1 ELSE 0 END AS TINYINT) AS weekend_screen_time_is_missing,
  CAST(CASE WHEN (gender IS NULL OR gender IN """ + _NA_LIST + """) THEN 1 ELSE 0 END AS TINYINT) AS gender_is_missing,
  CAST(CASE WHEN (stress_level IS NULL OR stress_level IN """ + _NA_LIST + """) THEN 1 ELSE 0 END AS TINYINT) AS stress_level_is_missing,
  CAST(CASE WHEN (academic_work_impact IS NULL OR academic_work_impact IN """ + _NA_LIST + """) THEN 1 ELSE 0 END AS TINYINT) AS academic_work_impact_is_missing,
  CAST(CASE WHEN (age IS NULL OR isnan(age)) THEN 1 ELSE 0 END + CASE WHEN (daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours)) THEN 1 ELSE 0 END + CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 1 ELSE 0 END + CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 1 ELSE 0 END + CASE WHEN (work_study_hours IS NULL OR isnan(work_study_hours)) THEN 1 ELSE 0 END + CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 1 ELSE 0 END + CASE WHEN (notifications_per_day IS NULL OR isnan(notifications_per_day)) THEN 1 ELSE 0 END + CASE WHEN (app_opens_per_day IS NULL OR isnan(app_opens_per_day)) THEN 1 ELSE 0 END + CASE WHEN (weekend_screen_time IS NULL OR isnan(weekend_screen_time)) THEN 1 ELSE 0 END + CASE WHEN (gender IS NULL OR gender IN """ + _NA_LIST + """) THEN 1 ELSE 0 END + CASE WHEN (stress_level IS NULL OR stress_level IN """ + _NA_LIST + """) THEN 1 ELSE 0 END + CASE WHEN (academic_work_impact IS NULL OR academic_work_impact IN """ + _NA_LIST + """) THEN 1 ELSE 0 END AS SMALLINT) AS missing_count,
  (CASE WHEN (age IS NULL OR isnan(age)) THEN 1 ELSE 0 END + CASE WHEN (daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours)) THEN 1 ELSE 0 END + CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 1 ELSE 0 END + CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 1 ELSE 0 END + CASE WHEN (work_study_hours IS NULL OR isnan(work_study_hours)) THEN 1 ELSE 0 END + CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 1 ELSE 0 END + CASE WHEN (notifications_per_day IS NULL OR isnan(notifications_per_day)) THEN 1 ELSE 0 END + CASE WHEN (app_opens_per_day IS NULL OR isnan(app_opens_per_day)) THEN 1 ELSE 0 END + CASE WHEN (weekend_screen_time IS NULL OR isnan(weekend_screen_time)) THEN 1 ELSE 0 END + CASE WHEN (gender IS NULL OR gender IN """ + _NA_LIST + """) THEN 1 ELSE 0 END + CASE WHEN (stress_level IS NULL OR stress_level IN """ + _NA_LIST + """) THEN 1 ELSE 0 END + CASE WHEN (academic_work_impact IS NULL OR academic_work_impact IN """ + _NA_LIST + """) THEN 1 ELSE 0 END) / 12.0 AS missing_ratio,
  concat_ws('|', CASE WHEN (age IS NULL OR isnan(age)) THEN 'age' END, CASE WHEN (daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours)) THEN 'daily_screen_time_hours' END, CASE WHEN (social_media_hours IS NULL OR isnan(social_media_hours)) THEN 'social_media_hours' END, CASE WHEN (gaming_hours IS NULL OR isnan(gaming_hours)) THEN 'gaming_hours' END, CASE WHEN (work_study_hours IS NULL OR isnan(work_study_hours)) THEN 'work_study_hours' END, CASE WHEN (sleep_hours IS NULL OR isnan(sleep_hours)) THEN 'sleep_hours' END, CASE WHEN (notifications_per_day IS NULL OR isnan(notifications_per_day)) THEN 'notifications_per_day' END, CASE WHEN (app_opens_per_day IS NULL OR isnan(app_opens_per_day)) THEN 'app_opens_per_day' END, CASE WHEN (weekend_screen_time IS NULL OR isnan(weekend_screen_time)) THEN 'weekend_screen_time' END, CASE WHEN (gender IS NULL OR gender IN """ + _NA_LIST + """) THEN 'gender' END, CASE WHEN (stress_level IS NULL OR stress_level IN """ + _NA_LIST + """) THEN 'stress_level' END, CASE WHEN (academic_work_impact IS NULL OR academic_work_impact IN """ + _NA_LIST + """) THEN 'academic_work_impact' END) AS missing_pattern
FROM rows
"""
