"""Tree-model jobs: one fold's fit and scores, a saved model's batch scores,
and the full out-of-fold training run with masked augmentation.

Fits are Spark ML estimators, distributed over the rows; only the loop over
(seed, fold) runs on the driver. Every score keeps its id, so predictions are
joined back by key, never by position.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions import features as fx
from foldwise.operators import learners as lrn
from foldwise.operators.encoders import ROW_FOLD
from foldwise.operators.splits import holdout_flags, stratified_folds, stratified_sample
from foldwise.plans.folds import kept_with_folds
from foldwise.plans.inputs import N_FOLDS, Tables
from foldwise.plans.masking import masked_training_features
from foldwise.session import materialize
from foldwise.sources.stores import scratch_path

SEED = 42


def recipe_columns(groups=None, exclude=None) -> tuple[list[str], list[str]]:
    cols = spec.feature_columns(groups or spec.BEST_RECIPE_GROUPS, spec.BEST_RECIPE_EXCLUDE if exclude is None else exclude)
    cats = [c for c in cols if c in spec.CATEGORICAL_FEATURES]
    return [c for c in cols if c not in cats], cats


def _fold_training_frame(t: Tables, fold: int, kept: DataFrame, numeric, cats, fraction: float = 0.1, seed: int = SEED):
    """Training part of `fold` with features and a stratified inner holdout flag."""
    train = kept.filter(F.col(ROW_FOLD) != fold)
    feats = fx.build_features(train.select(spec.ID, spec.LABEL, *spec.RAW_COLUMNS), keep=(spec.ID, spec.LABEL))
    flags = holdout_flags(
        train.select(F.lit(fold).alias("fold"), spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL)), fraction, seed
    ).select(spec.ID, "holdout")
    rows = feats.join(flags, spec.ID)
    return lrn.tree_inputs(rows, numeric, cats, [spec.ID, F.col(spec.LABEL).cast("double").alias("y"), "holdout"])


def fit_fold_model(
    t: Tables, fold: int = 0, encoding: str = "ordinal", groups=None, exclude=None, params=None, seed: int = SEED, kept: DataFrame | None = None
):
    """Fit a tree model on `fold`'s training part of `kept` (by default the kept ids with the saved run's folds)."""
    numeric, cats = recipe_columns(groups, exclude)
    kept = kept_with_folds(t) if kept is None else kept
    frame = materialize(_fold_training_frame(t, fold, kept, numeric, cats, seed=seed))
    model = lrn.tree_pipeline(numeric, cats, "y", None, "holdout", seed, params, encoding).fit(frame)
    return model, numeric, cats, kept


def _validation_scores(model, kept: DataFrame, fold: int, numeric, cats) -> DataFrame:
    valid = kept.filter(F.col(ROW_FOLD) == fold)
    feats = fx.build_features(valid.select(spec.ID, spec.LABEL, *spec.RAW_COLUMNS), keep=(spec.ID, spec.LABEL))
    inputs = lrn.tree_inputs(feats, numeric, cats, [spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL)])
    return lrn.score(model, inputs).select(spec.ID, spec.LABEL, "prediction")


def boosted_trees(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """Boosted trees on the best recipe fitted on one fold's training part, scoring its validation ids."""
    t = Tables(spark, data_dir)
    model, numeric, cats, kept = fit_fold_model(t, fold)
    return _validation_scores(model, kept, fold, numeric, cats)


def boosted_trees_categorical(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """Trees over all 45 features with string categories target-encoded on the training part."""
    t = Tables(spark, data_dir)
    model, numeric, cats, kept = fit_fold_model(t, fold, "target", spec.ALL_GROUPS, [])
    return _validation_scores(model, kept, fold, numeric, cats)


def batch_score(spark: SparkSession, data_dir: str, fold: int = 0, model_dir: str | None = None) -> DataFrame:
    """Scores of every test row from the fold model after saving and loading it back."""
    t = Tables(spark, data_dir)
    model, numeric, cats, _ = fit_fold_model(t, fold)
    path = model_dir or scratch_path(spark, "fold-model")
    model.write().overwrite().save(os.path.join(path, f"fold={fold}"))
    loaded = PipelineModel.load(os.path.join(path, f"fold={fold}"))
    feats = fx.build_features(t.phone_test.select(spec.ID, *spec.RAW_COLUMNS), keep=(spec.ID,))
    inputs = lrn.tree_inputs(feats, numeric, cats, [spec.ID])
    return lrn.score(loaded, inputs).select(spec.ID, "prediction")


def test_feature_rows(t: Tables) -> DataFrame:
    """Test rows after exact repeats collapse (an id may keep several distinct rows)."""
    return t.phone_test.dropDuplicates()


def fold_frames(t: Tables, k: int, sample_fraction: float | None, fraction: float = 0.2) -> list[tuple]:
    """Per fold: training inputs with masked copies, labelled validation inputs, and their numeric and text columns."""
    labels = t.labels()
    if sample_fraction is not None:
        labels = stratified_sample(labels, sample_fraction, SEED)
    folds = stratified_folds(labels, k, (SEED,)).select(spec.ID, F.col("fold").alias(ROW_FOLD))
    numeric, cats = recipe_columns()
    kept = materialize(t.kept_train().join(folds, spec.ID))
    train_all = masked_training_features(t, k, None, None, kept=kept, fraction=fraction, seed=SEED)
    originals = F.col("copy_id").isNull()
    train_all = materialize(train_all)
    flags = holdout_flags(
        train_all.filter(originals).select("fold", spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL)), 0.1, SEED
    ).select("fold", spec.ID, "holdout")
    train_all = train_all.join(flags, ["fold", spec.ID], "left").withColumn("holdout", F.coalesce("holdout", F.lit(False)))
    y = F.col(spec.LABEL).cast("double").alias("y")
    train = materialize(lrn.tree_inputs(train_all, numeric, cats, ["fold", y, "holdout", "weight"]))
    features = fx.build_features(kept.select(spec.ID, spec.LABEL, ROW_FOLD, *spec.RAW_COLUMNS), keep=(spec.LABEL, ROW_FOLD))
    valid = materialize(lrn.tree_inputs(features, numeric, cats, [ROW_FOLD, y]))
    return [(train.filter(F.col("fold") == f), valid.filter(F.col(ROW_FOLD) == f), numeric, cats) for f in range(k)]


def oof_training(
    t: Tables,
    k: int = N_FOLDS,
    seeds=(SEED,),
    groups=None,
    exclude=None,
    masking_fraction: float = 0.2,
    params: dict | None = None,
    sample_fraction: float | None = None,
    out_dir: str | None = None,
    fold_workers: int = 3,
) -> DataFrame:
    """Cross-validated OOF and test predictions with masked augmentation.

    For each (seed, fold), the model is fitted on that fold's training part
    plus its masked copies and scores the fold's validation ids and every
    test row; OOF scores average over seeds, test scores over all models.
    """
    spark = t.spark
    labels = t.labels()
    if sample_fraction is not None:
        labels = stratified_sample(labels, sample_fraction, SEED)
    folds = materialize(stratified_folds(labels, k, seeds))
    numeric, cats = recipe_columns(groups, exclude)
    kept_all = t.kept_train()
    test_rows = test_feature_rows(t)
    test_feats = lrn.tree_inputs(
        fx.build_features(test_rows.select(spec.ID, *spec.RAW_COLUMNS), keep=(spec.ID,)), numeric, cats, [spec.ID]
    )
    per_model = []
    for seed in seeds:
        kept = kept_all.join(
            folds.filter(F.col("seed") == seed).select(spec.ID, F.col("fold").alias(ROW_FOLD)), spec.ID
        )
        kept = materialize(kept)
        train_all = masked_training_features(t, k, groups, exclude, kept=kept, fraction=masking_fraction, seed=seed)
        train_all = materialize(train_all)

        def fit_fold(f: int, seed=seed, kept=kept, train_all=train_all) -> DataFrame:
            part = train_all.filter(F.col("fold") == f)
            flags = holdout_flags(
                part.filter(F.col("copy_id").isNull()).select("fold", spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL)),
                0.1,
                seed,
            ).select(spec.ID, "holdout")
            frame = part.join(flags, spec.ID, "left").withColumn("holdout", F.coalesce(F.col("holdout"), F.lit(False)))
            # Fitting reads the rows many times.
            frame = materialize(lrn.tree_inputs(frame, numeric, cats, [spec.ID, F.col(spec.LABEL).cast("double").alias("y"), "holdout", "weight"]))
            model = lrn.tree_pipeline(numeric, cats, "y", "weight", "holdout", seed, params).fit(frame)
            valid = kept.filter(F.col(ROW_FOLD) == f)
            vfeats = lrn.tree_inputs(
                fx.build_features(valid.select(spec.ID, *spec.RAW_COLUMNS), keep=(spec.ID,)), numeric, cats, [spec.ID]
            )
            scored_valid = lrn.score(model, vfeats).select(
                F.lit(seed).alias("seed"), F.lit(f).alias("fold"), F.lit("valid").alias("split"), spec.ID, "prediction"
            )
            scored_test = lrn.score(model, test_feats).groupBy(spec.ID).agg(F.avg("prediction").alias("prediction")).select(
                F.lit(seed).alias("seed"), F.lit(f).alias("fold"), F.lit("test").alias("split"), spec.ID, "prediction"
            )
            return materialize(scored_valid.unionByName(scored_test))

        # Folds are independent fits; a few run at once from driver threads so
        # small fits do not leave the cluster idle between their jobs.
        with ThreadPoolExecutor(max_workers=min(k, fold_workers)) as pool:
            per_model.extend(pool.map(fit_fold, range(k)))
    fold_preds = per_model[0]
    for p in per_model[1:]:
        fold_preds = fold_preds.unionByName(p)
    if out_dir is not None:
        fold_preds.write.mode("overwrite").partitionBy("seed", "fold").parquet(os.path.join(out_dir, "fold_predictions"))
        write_run_metrics(t, fold_preds, out_dir)
    oof = fold_preds.filter(F.col("split") == "valid").groupBy(spec.ID).agg(F.avg("prediction").alias("prediction"))
    oof = oof.join(labels, spec.ID).select(F.lit("oof").alias("split"), spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL), "prediction")
    test = fold_preds.filter(F.col("split") == "test").groupBy(spec.ID).agg(F.avg("prediction").alias("prediction")).select(
        F.lit("test").alias("split"), spec.ID, F.lit(None).cast("int").alias(spec.LABEL), "prediction"
    )
    out = oof.unionByName(test)
    if out_dir is not None:
        out.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    return out


def write_run_metrics(t: Tables, fold_preds: DataFrame, out_dir: str, run_id: str = "run") -> None:
    """Write oof_summary, cv_stability, slice_auc and pattern_weighted_auc of new fold predictions."""
    from foldwise.plans import metrics

    saved = fold_preds.select(
        F.lit(run_id).alias("run_id"), F.col("seed").cast("int"), F.col("fold").cast("int"), "split", spec.ID,
        "prediction", F.current_timestamp().alias("written_at"),
    )
    scored = Tables(t.spark, t.data_dir, **t.overrides | {"fold_predictions": materialize(saved)})
    for name, job in [
        ("oof_summary", metrics.oof_summary_of),
        ("cv_stability", metrics.cv_stability_of),
        ("slice_auc", metrics.slice_auc_of),
        ("pattern_weighted_auc", metrics.pattern_weighted_auc_of),
    ]:
        job(scored).write.mode("overwrite").parquet(os.path.join(out_dir, name))


def oof_training_run(spark: SparkSession, data_dir: str, k: int = N_FOLDS, seeds=(SEED,)) -> DataFrame:
    """Out-of-fold tree training on the best recipe with 20% core5 masking."""
    return oof_training(Tables(spark, data_dir), k, seeds)
