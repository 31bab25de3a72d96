"""Row-wise features on hand-made rows, including odd values."""

import math

import pytest
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions import features as fx
from foldwise.functions.columns import safe_divide

NAN = float("nan")
INF = float("inf")


def _raw(spark, rows):
    schema = ", ".join(
        [f"{spec.ID} long"]
        + [f"{c} double" for c in spec.RAW_NUMERIC]
        + [f"{c} string" for c in spec.RAW_CATEGORICAL]
        + [f"{spec.LABEL} int"]
    )
    return spark.createDataFrame(rows, schema)


def _row(i, **kw):
    base = dict(zip(spec.RAW_NUMERIC, [20.0, 4.0, 2.0, 1.0, 5.0, 8.0, 100.0, 50.0, 6.0]))
    base.update({"gender": "Male", "stress_level": "Low", "academic_work_impact": "No"})
    base.update(kw)
    return tuple([i] + [base[c] for c in spec.RAW_COLUMNS] + [1])


def test_safe_divide_rules(spark):
    df = spark.createDataFrame(
        [(4.0, 2.0), (2.0, 0.0), (None, 1.0), (NAN, 1.0), (INF, 2.0), (1.0, INF), (INF, INF), (-1.0, 1e-13)],
        "n double, d double",
    )
    got = [r.q for r in df.select(safe_divide("n", "d").alias("q")).collect()]
    assert got[0] == 2.0
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == INF and got[5] == 0.0
    assert got[6] is None and got[7] is None


def test_totals_missingness_and_interactions(spark):
    df = _raw(
        spark,
        [
            _row(1, social_media_hours=2.0, gaming_hours=1.0, work_study_hours=5.0, daily_screen_time_hours=4.0),
            _row(2, daily_screen_time_hours=NAN, gender=None, sleep_hours=7.0, stress_level="High"),
            _row(3, gender="", academic_work_impact="nan", notifications_per_day=-1.0),
        ],
    )
    out = {r.id: r for r in fx.build_features(df).collect()}
    r1 = out[1]
    assert (r1.entertainment_hours, r1.work_minus_entertainment, r1.known_usage_hours, r1.unaccounted_screen_time) == (
        3.0, 2.0, 8.0, -4.0,
    )
    r2 = out[2]
    assert r2.missing_pattern == "daily_screen_time_hours|gender"
    assert r2.missing_count == 2 and r2.missing_ratio == pytest.approx(2 / 12)
    assert r2.gender_x_stress == "__MISSING___High"
    assert r2.daily_screen_time_hours is None and r2.screen_to_sleep_ratio is None
    r3 = out[3]
    assert r3.gender == "__MISSING__" and r3.academic_work_impact == "__MISSING__"
    assert r3.log_notifications is None
    assert r3.log_app_opens == pytest.approx(math.log1p(50.0))


def test_feature_columns_and_refusals():
    cols = spec.feature_columns(spec.BEST_RECIPE_GROUPS, spec.BEST_RECIPE_EXCLUDE)
    assert len(cols) == 34 and "missing_pattern" not in cols
    assert len(spec.feature_columns()) == 45
    with pytest.raises(ValueError):
        spec.feature_columns(["raw", "nope"])
    with pytest.raises(ValueError):
        spec.feature_columns([])
    with pytest.raises(ValueError):
        spec.feature_columns(["raw"], ["log_app_opens"])


def test_features_ignore_the_label(spark):
    a = _raw(spark, [_row(1)])
    b = a.withColumn(spec.LABEL, F.lit(0))
    fa = fx.build_features(a).drop(spec.LABEL).collect()
    fb = fx.build_features(b).drop(spec.LABEL).collect()
    assert fa == fb
