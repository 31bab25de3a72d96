"""Splits, holdouts and fold-local encoders against direct computation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.operators import encoders as enc
from foldwise.operators import splits


def _labels(spark, n_pos, n_neg, start=0):
    rows = [(start + i, 1) for i in range(n_pos)] + [(start + n_pos + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, f"{spec.ID} long, {spec.LABEL} int")


def test_stratified_folds_are_balanced_and_deterministic(spark):
    labels = _labels(spark, 37, 23)
    a = splits.stratified_folds(labels, 5, [42, 43]).toPandas()
    b = splits.stratified_folds(labels.repartition(7), 5, [42, 43]).toPandas()
    key = ["seed", "id"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))
    for (seed, y), g in a.groupby(["seed", spec.LABEL]):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
    s42 = a[a.seed == 42].set_index("id").fold
    s43 = a[a.seed == 43].set_index("id").fold
    assert (s42 != s43.loc[s42.index]).any()


def test_stratified_folds_refusals(spark):
    with pytest.raises(splits.SplitError):
        splits.stratified_folds(_labels(spark, 10, 0), 5)
    with pytest.raises(splits.SplitError):
        splits.stratified_folds(_labels(spark, 2, 1), 5)
    with pytest.raises(splits.SplitError):
        splits.stratified_folds(_labels(spark, 5, 5), 1)


def test_stratified_sample_quotas(spark):
    labels = _labels(spark, 7, 4)
    out = splits.stratified_sample(labels, 0.5, 42).toPandas()
    # round(5.5) is 6 (half to even); 6 * 7 / 11 = 3.82 and 6 * 4 / 11 = 2.18, so 4 and 2.
    assert len(out) == 6
    assert (out[spec.LABEL] == 1).sum() == 4
    assert splits.stratified_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def test_holdout_sizes_follow_the_rules(spark):
    quota, strat = splits.holdout_sizes({0: 10, 1: 10}, 0.1)
    assert strat and sum(quota.values()) == 2
    quota, strat = splits.holdout_sizes({0: 3}, 0.5)
    assert not strat and quota == {None: 2}
    rows = spark.createDataFrame(
        [(0, i, i % 2) for i in range(40)] + [(0, 5, 1)] * 3 + [(1, 100 + i, 1) for i in range(3)],
        f"fold int, {spec.ID} long, {spec.LABEL} int",
    )
    out = splits.holdout_flags(rows, 0.1, 42).toPandas()
    assert len(out) == 46
    f0 = out[out.fold == 0]
    assert f0.holdout.sum() == 4
    assert out[out.fold == 1].holdout.sum() == 1


def test_numeric_stats_match_pandas(spark):
    rng = np.random.default_rng(5)
    n = 200
    x = rng.normal(size=n).round(1)
    x[::17] = np.nan
    folds = rng.integers(0, 3, n)
    pdf = pd.DataFrame({"_row_fold": folds.astype("int32"), "age": x})
    pdf.loc[3, "age"] = np.inf
    df = spark.createDataFrame(pdf).withColumn("age", F.when(F.isnan("age"), None).otherwise(F.col("age")))
    got = enc.numeric_stats(df, ["age"], 3).toPandas().set_index("fold")
    for f in range(3):
        vals = pdf[(pdf._row_fold != f) & np.isfinite(pdf.age)].age
        assert got.loc[f, "n"] == len(vals)
        assert got.loc[f, "mean"] == pytest.approx(vals.mean())
        assert got.loc[f, "std"] == pytest.approx(vals.std(ddof=0))
        assert got.loc[f, "median"] == pytest.approx(vals.median())
