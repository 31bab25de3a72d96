"""Properties of the tree learner and the imputer on the small tables."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions import features as fx
from foldwise.operators import learners as lrn
from foldwise.operators.metrics import auc_by_group
from foldwise.plans import training
from foldwise.plans.inputs import Tables


def test_fold_model_scores_are_probabilities_and_survive_save(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    model, numeric, cats, kept = training.fit_fold_model(t, 0)
    scored = training._validation_scores(model, kept, 0, numeric, cats)
    rows = scored.collect()
    assert rows and all(0.0 <= r.prediction <= 1.0 for r in rows)
    auc = auc_by_group(scored.withColumn("g", F.lit(0)), ["g"], spec.LABEL, "prediction").collect()[0].auc
    assert auc >= 0.85
    path = os.path.join(str(tmp_path), "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    test = fx.build_features(t.phone_test.select(spec.ID, *spec.RAW_COLUMNS), keep=(spec.ID,))
    inputs = lrn.tree_inputs(test, numeric, cats, [spec.ID])
    before = sorted((r.id, r.prediction) for r in lrn.score(model, inputs).collect())
    after = sorted((r.id, r.prediction) for r in lrn.score(loaded, inputs).collect())
    assert before == after


def test_validation_labels_do_not_change_fold_scores(spark, small_dir):
    """Flipping the labels of fold 0's own rows leaves fold 0's model unchanged."""
    t = Tables(spark, small_dir)
    model_a, numeric, cats, folds_a = training.fit_fold_model(t, 0)
    flipped = folds_a.withColumn(
        spec.LABEL, F.when(F.col("_row_fold") == 0, 1 - F.col(spec.LABEL)).otherwise(F.col(spec.LABEL))
    )
    frame = training._fold_training_frame(t, 0, flipped, numeric, cats)
    model_b = lrn.tree_pipeline(numeric, cats, "y", None, "holdout", 42).fit(frame)
    a = sorted((r.id, r.prediction) for r in training._validation_scores(model_a, folds_a, 0, numeric, cats).collect())
    b = sorted((r.id, r.prediction) for r in training._validation_scores(model_b, folds_a, 0, numeric, cats).collect())
    assert [x[1] for x in a] == pytest.approx([x[1] for x in b], abs=1e-12)


class _Fitted(Exception):
    """Ends a training run once its first model would be fitted."""


def test_a_model_is_fitted_on_saved_rows(spark, tiny_dir, monkeypatch, capsys):
    class Pipeline:
        def fit(self, rows):
            rows.explain()
            raise _Fitted

    monkeypatch.setattr(training.lrn, "tree_pipeline", lambda *_: Pipeline())
    with pytest.raises(_Fitted):
        training.oof_training(Tables(spark, tiny_dir), k=2, fold_workers=1)
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan and "Join" not in plan
