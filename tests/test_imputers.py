"""Laws of the imputer, its masks and the classifiers trained on what it produces."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.operators import learners as lrn
from foldwise.operators.splits import round_half_even
from foldwise.plans import masking
from foldwise.plans.inputs import Tables


def system(x, y):
    x = np.column_stack((np.ones(len(x)), x))
    return x.T @ x, x.T @ y, y @ y, len(x)


def test_the_holdout_decides_how_far_a_model_is_trained():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 25))
    signal = x[:, 0] * 3
    noisy = signal + rng.normal(size=40) * 10
    held = rng.normal(size=(400, 25))
    _, clean = lrn.solve_on_path(system(x, signal), system(held, held[:, 0] * 3), (0.1, 10.0, 1000.0))
    _, cautious = lrn.solve_on_path(system(x, noisy), system(held, held[:, 0] * 0), (0.1, 10.0, 1000.0))
    assert (clean, cautious) == (0.1, 1000.0)
    coef, _ = lrn.solve_on_path(system(x, signal), None, (0.1,))
    assert lrn.mean_squared_error(system(held, held[:, 0] * 3), coef) == pytest.approx(
        np.mean((held[:, 0] * 3 - np.column_stack((np.ones(400), held)) @ coef) ** 2)
    )


def test_sums_of_products_match_numpy(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"g": rng.integers(0, 3, 500), "a": rng.normal(size=500), "b": rng.normal(size=500)})
    found = lrn.gram_sums(spark.createDataFrame(frame).repartition(5), ["g"], ["a", "b"])
    for (g,), gram in found.items():
        own = frame[frame.g == g][["a", "b"]].to_numpy()
        np.testing.assert_allclose(gram, own.T @ own)


def test_levels_come_from_the_rows(spark):
    rows = spark.createDataFrame([("X ",), ("x",), ("new level",), (None,), ("rare",), ("nan",)], "gender string")
    levels = lrn.category_levels(rows, ["gender"], most=2)
    assert levels == {"gender": ["x", "new level"]}
    coded = lrn.category_indicators(rows, levels).collect()
    assert [tuple(r)[1:] for r in coded] == [(1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 1), (0, 0, 0)]


def test_balanced_draws_prefer_rarely_hidden_fields(spark):
    from foldwise.operators.masking import balanced_subset

    times = F.array(F.lit(9), F.lit(0), F.lit(0))
    first = balanced_subset(F.array(*map(F.lit, range(3))), F.lit(1), lambda i: F.get(times, i), 1, "t", F.col("id"))
    counts = {r.f[0]: r["count"] for r in spark.range(6000).select(first.alias("f")).groupBy("f").count().collect()}
    assert counts[0] / 6000 == pytest.approx(0.1 / 2.1, abs=0.012) and counts[1] / 6000 == pytest.approx(1 / 2.1, abs=0.03)


def test_holdout_bank(spark, small_dir):
    bank = masking.holdout_mask_bank(spark, small_dir).toPandas()
    kept = masking._kept(Tables(spark, small_dir), None).toPandas().set_index("id")
    observed = kept[spec.CORE5].notna()
    for fold, own in bank.groupby("fold"):
        train = kept[kept._row_fold != fold]
        wanted = max(1, round_half_even(0.1 * len(train)))
        ids = own.id.unique()
        assert set(ids) <= set(train.index) and wanted - (~observed.any(axis=1)).sum() <= len(ids) <= wanted
        assert (own.groupby("id").size() == 3).all()
        hidden = own[own.repeat == 0].hidden.map(lambda x: [int(b) for b in x])
        counts = np.array(hidden.tolist()).sum(axis=0)
        assert all(n >= min(50, observed.loc[ids, c].sum()) for n, c in zip(counts, spec.CORE5))
    assert all(observed.loc[r.id].iloc[i] for r in bank.itertuples() for i in range(5) if r.hidden[i] == "1")
    assert bank.n_hidden.min() >= 1 and bank[bank.repeat > 0].n_hidden.max() <= 3
    assert abs(bank.balanced.mean() - 0.2) <= 4 * math.sqrt(0.16 / len(bank))


def test_copies_come_from_every_compatible_row(spark, small_dir):
    rows = masking.compatible_training_set(spark, small_dir).toPandas()
    t = Tables(spark, small_dir)
    expected = masking.shift_weights(t).join(masking.sources_table(t), ["fold", "pattern"]).filter("compatible_sources > 0").toPandas()
    for fold, own in rows.groupby("fold"):
        copies = own[own.copy_id.notna()]
        assert len(copies) == round_half_even(0.2 * own.copy_id.isna().sum())
        answered = copies[spec.CORE5].notna().to_numpy()
        assert answered.tolist() == [[b == "1" for b in p] for p in copies.pattern]
        assert all(int(s, 2) & int(p, 2) == int(p, 2) for s, p in zip(copies.source_pattern, copies.pattern))
        chance = expected[expected.fold == fold]
        share = (chance.probability * (1 - chance.complete_sources / chance.compatible_sources)).sum() / chance.probability.sum()
        assert abs((copies.source_pattern != "11111").mean() - share) <= 4 * math.sqrt(share * (1 - share) / len(copies))
    labels = rows.groupby("id").addicted_label.nunique()
    assert (labels == 1).all()
