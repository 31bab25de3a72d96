"""Jobs checked against direct pandas computations on the same tables."""

import os

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import metrics


def _latest(fp):
    fp = fp.sort_values(["written_at", "prediction"])
    return fp.groupby(["run_id", "seed", "fold", "split", "id"]).tail(1)


def test_prediction_correlation_matches_pandas(spark, small_dir):
    got = metrics.prediction_correlation(spark, small_dir).toPandas().set_index(["run_a", "run_b"])
    fp = _latest(pd.read_parquet(os.path.join(small_dir, "fold_predictions.parquet")))
    runs = pd.read_parquet(os.path.join(small_dir, "model_runs.parquet"))
    oof = fp[fp.split == "valid"].groupby(["run_id", "id"]).prediction.mean().reset_index()
    oof = oof[oof.run_id.isin(set(runs[runs.status == "completed"].run_id))]
    names = sorted(oof.run_id.unique())
    assert len(got) == len(names) * (len(names) - 1) // 2
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            m = oof[oof.run_id == a].merge(oof[oof.run_id == b], on="id")
            x, y = m.prediction_x, m.prediction_y
            row = got.loc[(a, b)]
            assert row.n == len(m)
            defined = len(m) >= 2 and x.std() > 0 and y.std() > 0 and not (x.isna().any() or y.isna().any())
            if not defined:
                assert pd.isna(row.pearson)
                continue
            assert row.pearson == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
            assert row.spearman == pytest.approx(np.corrcoef(x.rank(), y.rank())[0, 1], abs=1e-9)


def test_cv_stability_fold_rows_match_roc_auc(spark, small_dir):
    cv = metrics.cv_stability(spark, small_dir).filter("level = 'fold'").select("run_id", "seed", "fold", "auc")
    ra = metrics.roc_auc(spark, small_dir).select("run_id", "seed", "fold", "auc")
    a = cv.toPandas().sort_values(["run_id", "seed", "fold"]).reset_index(drop=True)
    b = ra.toPandas().sort_values(["run_id", "seed", "fold"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_approx_fold_medians_within_rank_error(spark, small_dir):
    from foldwise.plans import folds

    got = folds.approx_fold_medians(spark, small_dir).toPandas()
    train = pd.read_parquet(os.path.join(small_dir, "phone_train.parquet"))
    fp = pd.read_parquet(os.path.join(small_dir, "fold_predictions.parquet"))
    fold_of = fp[(fp.run_id == "20260813T101620Z-gbt-final-v3-80612a1") & (fp.seed == 42) & (fp.split == "valid")]
    fold_of = fold_of[["id", "fold"]].drop_duplicates()
    rows = train.merge(fold_of, on="id")
    for r in got.itertuples():
        vals = rows[rows.fold != r.fold][r.column_name]
        vals = np.sort(vals[np.isfinite(vals)].to_numpy())
        assert r.n == len(vals)
        positions = np.nonzero(vals == r.median_approx)[0] + 1
        assert len(positions) > 0
        n = len(vals)
        assert np.min(np.abs(positions - n / 2)) <= 0.01 * n + 1
