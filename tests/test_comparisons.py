"""Blend reports and promotion decisions against the single-run jobs they must agree with."""

import numpy as np
import pytest

from foldwise.plans import blending, comparisons, metrics
from foldwise.plans.inputs import BEST_RUN, IMPUTED_RUN


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def _auc(y, s):
    """Share of positive-negative pairs in which the positive scores higher; ties count one half."""
    pos, neg = np.sort(s[y == 1]), np.sort(s[y == 0])
    below = np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
    return below.sum() / (2 * len(pos) * len(neg)) if len(pos) and len(neg) else None


def test_blend_report_matches_pairwise_auc(spark, tiny_dir):
    t = metrics.Tables(spark, tiny_dir)
    got = _by(comparisons.blend_slice_report(spark, tiny_dir).collect(), "slice")
    assert [k[0] for k in sorted(got)] == sorted([*metrics.SLICES, "pattern_weighted"])
    presence = t.kept_train().select("id", "addicted_label", metrics.core_pattern().alias("pattern"))
    rows = blending.pair_scores(t, BEST_RUN, IMPUTED_RUN).filter("split = 'oof'").join(presence, "id").toPandas()
    rows["blend"] = 0.6 * rows["first"] + 0.4 * rows["second"]
    y, observed = rows["addicted_label"].to_numpy(), rows["pattern"].str.count("1").to_numpy()
    shares = t.phone_test.select(metrics.core_pattern().alias("pattern")).toPandas()["pattern"].value_counts(normalize=True)
    for scorer in ("blend", "first", "second"):
        s = rows[scorer].to_numpy()
        for name, used in [("overall", observed >= 0), ("core_complete", observed == 5), ("core_incomplete", observed < 5), ("observed_3", observed == 3)]:
            assert got[(name,)]["n"] == used.sum()
            assert got[(name,)][f"{scorer}_auc"] == pytest.approx(_auc(y[used], s[used]), abs=1e-12)
        per = {p: _auc(y[rows["pattern"] == p], s[rows["pattern"] == p]) for p in rows["pattern"].unique()}
        used = [(shares[p], a) for p, a in per.items() if a is not None and p in shares]
        expected = sum(w * a for w, a in used) / sum(w for w, _ in used)
        assert got[("pattern_weighted",)][f"{scorer}_auc"] == pytest.approx(expected, abs=1e-12)
        assert got[("pattern_weighted",)]["n"] == len(rows)


def test_promotion_agrees_with_single_run_jobs(spark, small_dir):
    base = comparisons.BASELINE_RUN
    got = comparisons.experiment_promotion(spark, small_dir).collect()
    slices = _by(metrics.slice_auc(spark, small_dir).collect(), "run_id", "slice")
    weighted = _by(metrics.pattern_weighted_auc(spark, small_dir).collect(), "run_id")
    coverage = _by(metrics.oof_summary(spark, small_dir).collect(), "run_id")
    folds = _by(metrics.roc_auc(spark, small_dir).collect(), "run_id", "seed", "fold")
    pairs = _by(metrics.prediction_correlation(spark, small_dir).collect(), "run_a", "run_b")
    runs = _by(metrics.Tables(spark, small_dir).model_runs.collect(), "run_id")
    same = ("seeds", "n_splits", "sample_fraction", "data_hash")
    scored = {k[0] for k in slices}
    comparable = {
        r for (r,), row in runs.items()
        if r != base and row["status"] == "completed" and r in scored and all(row[c] == runs[(base,)][c] for c in same)
    }
    assert {r.run_id for r in got} == comparable and len(got) == len(comparable) > 5

    def gain(table, column, *key):
        a, b = table[(r.run_id, *key)][column], table[(base, *key)][column]
        return None if a is None or b is None else pytest.approx(a - b, abs=1e-12)

    for r in got:
        assert r.auc_gain == gain(slices, "auc", "overall")
        assert r.complete_gain == gain(slices, "auc", "core_complete")
        assert r.incomplete_gain == gain(slices, "auc", "core_incomplete")
        assert r.pattern_gain == gain(weighted, "pattern_weighted_auc")
        assert r.coverage == coverage[(r.run_id,)]["coverage"]
        better = [k for k, v in folds.items() if k[0] == r.run_id and v["auc"] is not None and v["auc"] > (folds[(base, *k[1:])]["auc"] or 2)]
        assert r.folds_improved == len(better)
        pair = pairs[tuple(sorted([r.run_id, base]))]
        for c in ("pearson", "spearman"):
            assert r[c] == (None if pair[c] is None else pytest.approx(pair[c], abs=1e-9))
        masking = runs[(r.run_id,)]["masking"]
        other_masking = bool(masking and masking["enabled"]) and masking != runs[(base,)]["masking"]
        needed = [(r.auc_gain, 0.0003), (r.complete_gain, -0.0002), (r.coverage, 1.0)] + ([(r.incomplete_gain, 0.001)] if other_masking else [])
        assert r.passed == (r.folds_improved >= 3 and all(v is not None and v >= least - 1e-12 for v, least in needed))
        expected = None if r.auc_gain is None else "noise" if r.auc_gain < 0.00015 - 1e-12 else "confirm" if r.auc_gain < 0.0003 - 1e-12 else "gain"
        assert r.band == expected
