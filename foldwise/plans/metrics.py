"""Evaluation jobs over saved fold predictions.

Every job here reads the per-fold prediction table once, keeps one row per
prediction key, attaches kept labels by id and computes grouped metrics with
runs, seeds, folds and slices as grouping columns, so one Spark job covers
every run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import is_finite, nan_to_null, num_observed
from foldwise.functions.features import presence_flags
from foldwise.functions.columns import bits_string
from foldwise.operators.metrics import auc_by_group, pearson_checked, with_average_ranks
from foldwise.operators.ranking import average_rank
from foldwise.session import materialize
from foldwise.operators.scalars import attach
from foldwise.plans.inputs import Tables

SLICES = [
    "overall",
    "core_complete",
    "core_incomplete",
    "top3_incomplete",
    "observed_0",
    "observed_1",
    "observed_2",
    "observed_3",
    "observed_4",
    "observed_5",
]


def observed_count() -> F.Column:
    return sum((num_observed(c).cast("int") for c in spec.CORE5), F.lit(0))


def core_pattern() -> F.Column:
    return bits_string(presence_flags(spec.CORE5))


def fixed_score_slice_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How ranking quality falls as core fields go missing.

    Scores each kept train id with the fixed expression
    coalesce(daily, 7) + 2 * coalesce(social, 2) and reports, for each number
    of observed core fields 0..5, the ids and the AUC of that score.
    """
    t = Tables(spark, data_dir)
    rows = t.kept_train().select(
        F.col(spec.LABEL).alias("y"),
        (
            F.coalesce(nan_to_null(F.col("daily_screen_time_hours")), F.lit(7.0))
            + F.lit(2.0) * F.coalesce(nan_to_null(F.col("social_media_hours")), F.lit(2.0))
        ).alias("score"),
        observed_count().alias("observed"),
    )
    per = auc_by_group(rows, ["observed"], "y", "score")
    levels = spark.range(0, len(spec.CORE5) + 1).select(F.col("id").cast("int").alias("observed"))
    return (
        levels.join(per, "observed", "left")
        .select(
            "observed",
            F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long").alias("n"),
            "auc",
        )
        .orderBy("observed")
    )


def _valid_labelled(t: Tables) -> DataFrame:
    """Validation prediction rows with the id's kept label (NULL when dropped)."""
    valid = t.predictions().filter(F.col("split") == "valid")
    return valid.join(t.labels(), "id", "left").withColumnRenamed(spec.LABEL, "y")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC for every (run, seed, fold) of validation predictions."""
    t = Tables(spark, data_dir)
    rows = _valid_labelled(t)
    return auc_by_group(rows, ["run_id", "seed", "fold"], "y", "prediction", t.prediction_rows())


def _oof_labelled(t: Tables) -> DataFrame:
    """Kept ids with an OOF score: run_id, id, y, prediction."""
    oof = t.scores("valid")
    return oof.join(t.labels(), "id", "inner").select(
        "run_id", "id", F.col(spec.LABEL).alias("y"), "prediction"
    )


def _valid_runs(t: Tables) -> DataFrame:
    return t.fold_predictions.filter(F.col("split") == "valid").select("run_id").distinct()


def oof_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: OOF AUC, coverage of kept train ids and the spread of OOF scores."""
    return oof_summary_of(Tables(spark, data_dir))


def oof_summary_of(t: Tables) -> DataFrame:
    oof = _oof_labelled(t)
    total = t.labels().agg(F.count(F.lit(1)).alias("_total"))
    stats = oof.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_finite("prediction")).alias("_bad"),
        F.min("prediction").alias("min"),
        F.max("prediction").alias("max"),
        F.avg("prediction").alias("mean"),
        F.stddev_pop("prediction").alias("std"),
    )
    auc = auc_by_group(oof, ["run_id"], "y", "prediction", t.prediction_rows()).select("run_id", "auc")
    out = attach(_valid_runs(t).join(stats, "run_id", "left").join(auc, "run_id", "left"), total)
    ok = F.coalesce(F.col("n"), F.lit(0)) > 0
    ok = ok & (F.col("_bad") == 0)

    def metric(c):
        return F.when(ok, F.col(c) if isinstance(c, str) else c)

    return out.select(
        "run_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("refused")).alias("status"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        metric(F.col("n") / F.col("_total")).alias("coverage"),
        metric("auc").alias("auc"),
        metric("min").alias("min"),
        metric("max").alias("max"),
        metric("mean").alias("mean"),
        metric("std").alias("std"),
    )


def average_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OOF score per train id and one test score per test id for every run."""
    t = Tables(spark, data_dir)
    oof = t.scores("valid").withColumn("split", F.lit("oof"))
    test = t.scores("test").withColumn("split", F.lit("test"))
    cols = ["run_id", "split", "id", "prediction", "n_models"]
    return oof.select(*cols).unionByName(test.select(*cols))


def _fold_and_seed_auc(t: Tables):
    """AUC per (run, seed, fold) and per (run, seed) from one grouped pass.

    Each validation row is tagged with its fold and with -1 (the whole
    seed), so both levels come out of a single AUC aggregation.
    """
    rows = _valid_labelled(t).withColumn("_level", F.explode(F.array(F.col("fold"), F.lit(-1))))
    both = auc_by_group(rows, ["run_id", "seed", "_level"], "y", "prediction", t.prediction_rows())
    both = materialize(both)
    fold = both.filter(F.col("_level") >= 0).select("run_id", "seed", F.col("_level").alias("fold"), "auc")
    seed = both.filter(F.col("_level") < 0).select("run_id", "seed", "auc")
    return fold, seed


def cv_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of AUC across folds and seeds for every run."""
    return cv_stability_of(Tables(spark, data_dir))


def cv_stability_of(t: Tables) -> DataFrame:
    fold, seed = _fold_and_seed_auc(t)
    seed_stats = fold.groupBy("run_id", "seed").agg(
        F.avg("auc").alias("mean_auc"),
        F.stddev_samp("auc").alias("std_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
    )
    null = F.lit(None).cast("double")
    null_int = F.lit(None).cast("int")
    fold_rows = fold.select(
        "run_id", F.lit("fold").alias("level"), "seed", "fold", "auc",
        null.alias("mean_auc"), null.alias("std_auc"), null.alias("min_auc"), null.alias("max_auc"),
    )
    seed_rows = seed.join(seed_stats, ["run_id", "seed"], "left").select(
        "run_id", F.lit("seed").alias("level"), "seed", null_int.alias("fold"), "auc",
        "mean_auc", "std_auc", "min_auc", "max_auc",
    )
    seeds_rows = seed.groupBy("run_id").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc")
    ).select(
        "run_id", F.lit("seeds").alias("level"), null_int.alias("seed"), null_int.alias("fold"),
        null.alias("auc"), "mean_auc", "std_auc", null.alias("min_auc"), null.alias("max_auc"),
    )
    folds_rows = fold.groupBy("run_id").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc")
    ).select(
        "run_id", F.lit("folds").alias("level"), null_int.alias("seed"), null_int.alias("fold"),
        null.alias("auc"), "mean_auc", "std_auc", null.alias("min_auc"), null.alias("max_auc"),
    )
    return fold_rows.unionByName(seed_rows).unionByName(seeds_rows).unionByName(folds_rows)


def _oof_with_presence(t: Tables) -> DataFrame:
    """Kept ids with an OOF score plus the core5 presence of their train row."""
    presence = t.kept_train().select(
        "id", observed_count().alias("observed"), core_pattern().alias("pattern")
    )
    return _oof_labelled(t).join(presence, "id", "inner")


def slice_tags() -> F.Column:
    obs = F.col("observed")
    top3_missing = F.substring(F.col("pattern"), 1, 3) != F.lit("111")
    return F.array_compact(
        F.array(
            F.lit("overall"),
            F.when(obs == 5, F.lit("core_complete")).otherwise(F.lit("core_incomplete")),
            F.when(top3_missing, F.lit("top3_incomplete")),
            F.concat(F.lit("observed_"), obs.cast("string")),
        )
    )


def slice_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """OOF AUC and rows per core5 missingness slice for every run; all slices listed."""
    return slice_auc_of(Tables(spark, data_dir))


def slice_auc_of(t: Tables) -> DataFrame:
    rows = _oof_with_presence(t).withColumn("slice", F.explode(slice_tags()))
    per = auc_by_group(rows, ["run_id", "slice"], "y", "prediction", t.prediction_rows())
    grid = _valid_runs(t).withColumn("slice", F.explode(F.array(*[F.lit(s) for s in SLICES])))
    return grid.join(per, ["run_id", "slice"], "left").select(
        "run_id",
        "slice",
        F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long").alias("n"),
        "auc",
    )


def test_pattern_weights(t: Tables) -> DataFrame:
    test = t.phone_test.select(core_pattern().alias("pattern"))
    counts = test.groupBy("pattern").agg(F.count(F.lit(1)).alias("_rows"))
    total = test.agg(F.count(F.lit(1)).alias("_total"))
    return attach(counts, total).select("pattern", (F.col("_rows") / F.col("_total")).alias("weight"))


def _pattern_weighted(t: Tables, rows: DataFrame, groups: list[str]) -> DataFrame:
    per = auc_by_group(rows, [*groups, "pattern"], "y", "prediction", t.prediction_rows())
    used = per.join(test_pattern_weights(t), "pattern", "inner").filter(F.col("auc").isNotNull() & (F.col("weight") > 0))
    return used.groupBy(*groups).agg(
        (F.sum(F.col("weight") * F.col("auc")) / F.sum("weight")).alias("pattern_weighted_auc"),
        F.count(F.lit(1)).cast("int").alias("patterns_used"),
    )


def pattern_weighted_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """OOF AUC per core5 presence pattern averaged with test pattern shares, per run."""
    return pattern_weighted_auc_of(Tables(spark, data_dir))


def pattern_weighted_auc_of(t: Tables) -> DataFrame:
    pw = _pattern_weighted(t, _oof_with_presence(t), ["run_id"])
    return _valid_runs(t).join(pw, "run_id", "left").select(
        "run_id",
        "pattern_weighted_auc",
        F.coalesce(F.col("patterns_used"), F.lit(0)).cast("int").alias("patterns_used"),
    )


def blend_slice_metrics(t: Tables, blended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """slice_auc and pattern_weighted_auc rows of a blended run's OOF predictions."""
    presence = t.kept_train().select("id", observed_count().alias("observed"), core_pattern().alias("pattern"))
    oof = blended.filter(F.col("split") == "oof").select(
        F.lit("blend").alias("run_id"), "id", F.col(spec.LABEL).alias("y"), "prediction"
    ).join(presence, "id")
    rows = oof.withColumn("slice", F.explode(slice_tags()))
    per = auc_by_group(rows, ["run_id", "slice"], "y", "prediction", t.prediction_rows())
    grid = oof.select("run_id").distinct().withColumn("slice", F.explode(F.array(*[F.lit(s) for s in SLICES])))
    slices = grid.join(per, ["run_id", "slice"], "left").select(
        "slice", F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long").alias("n"), "auc"
    )
    weighted = _pattern_weighted(t, oof, ["run_id"]).drop("run_id")
    return slices, weighted


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of OOF scores for every pair of completed runs.

    The pair table is keyed by id and holds at most one row per pair of runs,
    so its size is bounded by the square of the (small, fixed) number of runs
    times the ids.
    """
    t = Tables(spark, data_dir)
    completed = t.model_runs.filter(F.col("status") == "completed").select("run_id")
    oof = t.scores("valid").join(completed, "run_id", "left_semi").select(
        "run_id", "id", "prediction"
    )
    finite_oof = oof.filter(~F.isnan("prediction"))
    ranked = materialize(average_rank(finite_oof, ["run_id"], "prediction", "r"))
    sizes = finite_oof.groupBy("run_id").agg(F.count(F.lit(1)).alias("_size"))
    a = oof.join(ranked.select("run_id", "id", "r"), ["run_id", "id"], "left").select(
        F.col("run_id").alias("run_a"), "id", F.col("prediction").alias("x"), F.col("r").alias("rx")
    )
    b = a.select(F.col("run_a").alias("run_b"), "id", F.col("x").alias("y"), F.col("rx").alias("ry"))
    pairs = materialize(a.join(b, "id").filter(F.col("run_a") < F.col("run_b")))
    base = pairs.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n"),
        pearson_checked("x", "y").alias("pearson"),
        F.count_if(F.isnan("x") | F.isnan("y")).alias("_nan"),
        pearson_checked("rx", "ry").alias("_sp_full"),
    )
    sa = sizes.select(F.col("run_id").alias("run_a"), F.col("_size").alias("_na"))
    sb = sizes.select(F.col("run_id").alias("run_b"), F.col("_size").alias("_nb"))
    base = base.join(sa, "run_a", "left").join(sb, "run_b", "left")
    # Ranks over each run's own ids equal ranks over the common ids when both
    # runs scored exactly the common ids; only other pairs are ranked again.
    full = (F.col("n") == F.col("_na")) & (F.col("n") == F.col("_nb"))
    partial = base.filter(~full).select("run_a", "run_b")
    finite = pairs.join(partial, ["run_a", "run_b"], "left_semi").filter(~F.isnan("x") & ~F.isnan("y"))
    reranked = with_average_ranks(finite.select("run_a", "run_b", "id", "x", "y"), ["run_a", "run_b"], ["x", "y"])
    spear = reranked.groupBy("run_a", "run_b").agg(pearson_checked("x_rank", "y_rank").alias("_sp_part"))
    base = base.join(spear, ["run_a", "run_b"], "left").withColumn(
        "_sp", F.when(full, F.col("_sp_full")).otherwise(F.col("_sp_part"))
    )
    run_pairs = (
        _valid_runs(t).join(completed, "run_id", "left_semi")
    )
    ra = run_pairs.select(F.col("run_id").alias("run_a"))
    rb = run_pairs.select(F.col("run_id").alias("run_b"))
    # All pairs of completed runs: a join of two tables of at most a few dozen run ids.
    grid = ra.join(rb, F.col("run_a") < F.col("run_b"))
    out = grid.join(base, ["run_a", "run_b"], "left")
    return out.select(
        "run_a",
        "run_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "pearson",
        F.when(F.col("_nan") == 0, F.col("_sp")).alias("spearman"),
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each run's OOF scores, from logits."""
    t = Tables(spark, data_dir)
    oof = _oof_labelled(t)
    p, y = F.col("prediction"), F.col("y")
    z = F.log(F.try_divide(p, F.lit(1.0) - p))
    formula = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    inf = F.lit(float("inf"))
    loss = (
        F.when(p == 0, F.when(y == 0, F.lit(0.0)).otherwise(inf))
        .when(p == 1, F.when(y == 1, F.lit(0.0)).otherwise(inf))
        .otherwise(formula)
    )
    return oof.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count_if(F.isnan(p)) == 0, F.avg(loss)).alias("log_loss"),
    )


def classification_gate(
    spark: SparkSession,
    data_dir: str,
    full_auc: float = 0.968,
    probe_auc: float = 0.965,
    n_splits: int = 5,
    tol: float = 1e-12,
) -> DataFrame:
    """Gate each run's OOF result: smoke never passes, one-fold probes need
    probe_auc, full runs need complete coverage, full_auc and n_splits folds."""
    return classification_gate_of(Tables(spark, data_dir), full_auc, probe_auc, n_splits, tol)


def classification_gate_of(
    t: Tables, full_auc: float = 0.968, probe_auc: float = 0.965, n_splits: int = 5, tol: float = 1e-12
) -> DataFrame:
    valid = t.predictions().filter(F.col("split") == "valid")
    folds = valid.groupBy("run_id").agg(F.count_distinct("fold").cast("int").alias("folds"))
    oof = _oof_labelled(t)
    auc = auc_by_group(oof, ["run_id"], "y", "prediction", t.prediction_rows()).select(
        "run_id", (F.col("n_pos") + F.col("n_neg")).alias("_n"), "auc"
    )
    total = t.labels().agg(F.count(F.lit(1)).alias("_total"))
    runs = t.model_runs.select("run_id", "profile")
    out = attach(folds.join(runs, "run_id", "left").join(auc, "run_id", "left"), total)
    mode = (
        F.when(F.col("profile") == "smoke", F.lit("smoke"))
        .when(F.col("folds") == 1, F.lit("probe"))
        .otherwise(F.lit("full"))
    )
    coverage = F.coalesce(F.col("_n"), F.lit(0)) / F.col("_total")
    auc_c = F.col("auc")
    passed = (
        F.when(mode == "smoke", F.lit(False))
        .when(mode == "probe", F.coalesce(auc_c >= F.lit(probe_auc - tol), F.lit(False)))
        .otherwise(
            F.coalesce(
                (coverage >= F.lit(1 - tol)) & (auc_c >= F.lit(full_auc - tol)) & (F.col("folds") == n_splits),
                F.lit(False),
            )
        )
    )
    return out.select("run_id", mode.alias("mode"), "folds", coverage.alias("coverage"), "auc", passed.alias("passed"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment ledger recomputed from saved predictions, one row per run."""
    t = Tables(spark, data_dir)
    rows = _oof_with_presence(t)
    tags = F.array(
        F.lit("overall"),
        F.when(F.col("observed") == 5, F.lit("core_complete")).otherwise(F.lit("core_incomplete")),
        F.concat(F.lit("pattern:"), F.col("pattern")),
    )
    per = materialize(auc_by_group(rows.withColumn("_tag", F.explode(tags)), ["run_id", "_tag"], "y", "prediction", t.prediction_rows()))
    overall = per.filter(F.col("_tag") == "overall").select(
        "run_id", (F.col("n_pos") + F.col("n_neg")).alias("n_oof"), F.col("auc").alias("oof_auc")
    )
    core = per.groupBy("run_id").agg(
        F.max(F.when(F.col("_tag") == "core_complete", F.col("auc"))).alias("core_complete_auc"),
        F.max(F.when(F.col("_tag") == "core_incomplete", F.col("auc"))).alias("core_incomplete_auc"),
    )
    by_pattern = per.filter(F.col("_tag").startswith("pattern:")).select(
        "run_id", F.substring(F.col("_tag"), 9, 5).alias("pattern"), "auc"
    )
    used = by_pattern.join(test_pattern_weights(t), "pattern").filter(F.col("auc").isNotNull() & (F.col("weight") > 0))
    pw = used.groupBy("run_id").agg((F.sum(F.col("weight") * F.col("auc")) / F.sum("weight")).alias("pattern_weighted_auc"))
    fold, seed = _fold_and_seed_auc(t)
    seed_stats = seed.groupBy("run_id").agg(
        F.avg("auc").alias("seed_auc_mean"), F.stddev_pop("auc").alias("seed_auc_std")
    )
    fold_stats = fold.groupBy("run_id").agg(
        F.avg("auc").alias("fold_auc_mean"), F.stddev_pop("auc").alias("fold_auc_std")
    )
    runs = t.model_runs.select("run_id", "model", "profile", "status").join(
        t.fold_predictions.select("run_id").distinct(), "run_id", "left_semi"
    )
    out = (
        runs.join(overall, "run_id", "left")
        .join(core, "run_id", "left")
        .join(pw, "run_id", "left")
        .join(seed_stats, "run_id", "left")
        .join(fold_stats, "run_id", "left")
    )
    return out.select(
        "run_id", "model", "profile", "status",
        F.coalesce(F.col("n_oof"), F.lit(0)).cast("long").alias("n_oof"),
        "oof_auc", "core_complete_auc", "core_incomplete_auc", "pattern_weighted_auc",
        "seed_auc_mean", "seed_auc_std", "fold_auc_mean", "fold_auc_std",
    )


# The same result in SQL (DuckDB dialect), used by the tests: the exact per-fold AUC: latest row per
# prediction key, the label rule, then the Mann-Whitney statistic from
# average ranks of labelled rows.
ROC_AUC_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
rows AS (SELECT DISTINCT * FROM phone_train),
labels AS (
  SELECT id, any_value(addicted_label) AS y FROM rows GROUP BY id
  HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1)
),
v AS (
  SELECT l.run_id, l.seed, l.fold, l.prediction AS s, lab.y
  FROM latest l LEFT JOIN labels lab USING (id) WHERE l.split = 'valid'
),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id, seed, fold ORDER BY s)
             + rank() OVER (PARTITION BY run_id, seed, fold ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, seed, fold, s) - 1) / 2.0 AS r
  FROM v WHERE y IS NOT NULL
),
stats AS (
  SELECT run_id, seed, fold,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS n,
         sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY run_id, seed, fold
),
groups AS (SELECT DISTINCT run_id, seed, fold FROM v)
SELECT g.run_id, g.seed, g.fold,
       CAST(coalesce(p, 0) AS BIGINT) AS n_pos, CAST(coalesce(n, 0) AS BIGINT) AS n_neg,
       CASE WHEN p > 0 AND n > 0 AND bad = 0
            THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM groups g LEFT JOIN stats USING (run_id, seed, fold)
"""

# The same result in SQL (DuckDB dialect), used by the tests: the fixed-score AUC by number of observed core fields.
FIXED_SCORE_SLICE_AUC_SQL = """
WITH rows AS (SELECT DISTINCT * FROM phone_train),
kept AS (
  SELECT * FROM rows WHERE id IN (
    SELECT id FROM rows GROUP BY id HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1))
),
v AS (
  SELECT addicted_label AS y,
         coalesce(CASE WHEN isnan(daily_screen_time_hours) THEN NULL ELSE daily_screen_time_hours END, 7.0)
         + 2.0 * coalesce(CASE WHEN isnan(social_media_hours) THEN NULL ELSE social_media_hours END, 2.0) AS s,
         (CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN 0 ELSE 1 END
          + CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN 0 ELSE 1 END
          + CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN 0 ELSE 1 END
          + CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN 0 ELSE 1 END
          + CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN 0 ELSE 1 END) AS observed
  FROM kept
),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY observed ORDER BY s) + rank() OVER (PARTITION BY observed ORDER BY s)
             + count(*) OVER (PARTITION BY observed, s) - 1) / 2.0 AS r FROM v
),
stats AS (
  SELECT observed, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY observed
)
SELECT CAST(o.observed AS INTEGER) AS observed, CAST(coalesce(p + n, 0) AS BIGINT) AS n,
       CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM (SELECT range AS observed FROM range(0, 6)) o LEFT JOIN stats USING (observed)
ORDER BY observed
"""

# The same result in SQL (DuckDB dialect), used by the tests: per-run OOF and test scores averaged over folds and seeds.
AVERAGE_PREDICTIONS_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
)
SELECT run_id, CASE WHEN split = 'valid' THEN 'oof' ELSE 'test' END AS split, id,
       avg(prediction) AS prediction, CAST(count(*) AS BIGINT) AS n_models
FROM latest GROUP BY run_id, split, id
"""

LATEST_AND_LABELS_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
rows AS (SELECT DISTINCT * FROM phone_train),
kept AS (
  SELECT * FROM rows WHERE id IN (
    SELECT id FROM rows GROUP BY id HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1))
),
oof AS (
  SELECT l.run_id, l.id, avg(l.prediction) AS s, any_value(k.addicted_label) AS y,
         any_value(
           (CASE WHEN k.daily_screen_time_hours IS NULL OR isnan(k.daily_screen_time_hours) THEN 0 ELSE 1 END)
           + (CASE WHEN k.weekend_screen_time IS NULL OR isnan(k.weekend_screen_time) THEN 0 ELSE 1 END)
           + (CASE WHEN k.social_media_hours IS NULL OR isnan(k.social_media_hours) THEN 0 ELSE 1 END)
           + (CASE WHEN k.work_study_hours IS NULL OR isnan(k.work_study_hours) THEN 0 ELSE 1 END)
           + (CASE WHEN k.gaming_hours IS NULL OR isnan(k.gaming_hours) THEN 0 ELSE 1 END)) AS observed,
         any_value(
           (k.daily_screen_time_hours IS NULL OR isnan(k.daily_screen_time_hours))
           OR (k.weekend_screen_time IS NULL OR isnan(k.weekend_screen_time))
           OR (k.social_media_hours IS NULL OR isnan(k.social_media_hours))) AS top3_missing
  FROM latest l JOIN kept k USING (id) WHERE l.split = 'valid' GROUP BY l.run_id, l.id
)
"""

# The same result in SQL (DuckDB dialect), used by the tests: OOF AUC and rows per core5 slice.
SLICE_AUC_SQL = LATEST_AND_LABELS_SQL + """,
tagged AS (
  SELECT run_id, y, s, 'overall' AS slice FROM oof
  UNION ALL SELECT run_id, y, s, CASE WHEN observed = 5 THEN 'core_complete' ELSE 'core_incomplete' END FROM oof
  UNION ALL SELECT run_id, y, s, 'top3_incomplete' FROM oof WHERE top3_missing
  UNION ALL SELECT run_id, y, s, 'observed_' || observed FROM oof
),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id, slice ORDER BY s) + rank() OVER (PARTITION BY run_id, slice ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, slice, s) - 1) / 2.0 AS r FROM tagged
),
stats AS (
  SELECT run_id, slice, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY run_id, slice
),
runs AS (SELECT DISTINCT run_id FROM fold_predictions WHERE split = 'valid'),
grid AS (
  SELECT run_id, slice FROM runs, (VALUES ('overall'), ('core_complete'), ('core_incomplete'), ('top3_incomplete'),
    ('observed_0'), ('observed_1'), ('observed_2'), ('observed_3'), ('observed_4'), ('observed_5')) v(slice)
)
SELECT g.run_id, g.slice, CAST(coalesce(p + n, 0) AS BIGINT) AS n,
       CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM grid g LEFT JOIN stats USING (run_id, slice)
"""

# The same result in SQL (DuckDB dialect), used by the tests: mean cross-entropy of OOF scores.
LOG_LOSS_SQL = LATEST_AND_LABELS_SQL + """
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE isnan(s)) = 0 THEN avg(
         CASE WHEN s = 0 THEN CASE WHEN y = 0 THEN 0.0 ELSE 'inf'::DOUBLE END
              WHEN s = 1 THEN CASE WHEN y = 1 THEN 0.0 ELSE 'inf'::DOUBLE END
              ELSE greatest(ln(s / (1 - s)), 0) - ln(s / (1 - s)) * y + ln(1 + exp(-abs(ln(s / (1 - s)))))
         END) END AS log_loss
FROM oof GROUP BY run_id
"""

# The same result in SQL (DuckDB dialect), used by the tests: per-run OOF summary.
OOF_SUMMARY_SQL = LATEST_AND_LABELS_SQL + """,
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id ORDER BY s) + rank() OVER (PARTITION BY run_id ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, s) - 1) / 2.0 AS r FROM oof
),
stats AS (
  SELECT run_id, count(*) AS n, sum(y) AS p, sum(1 - y) AS nn, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad,
         min(s) AS mn, max(s) AS mx, avg(s) AS mean, stddev_pop(s) AS sd
  FROM ranked GROUP BY run_id
),
runs AS (SELECT DISTINCT run_id FROM fold_predictions WHERE split = 'valid'),
total AS (SELECT count(*) AS k FROM kept)
SELECT r.run_id,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN 'ok' ELSE 'refused' END AS status,
       CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN n / CAST(k AS DOUBLE) END AS coverage,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 AND p > 0 AND nn > 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * nn) END AS auc,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN mn END AS min,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN mx END AS max,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN mean END AS mean,
       CASE WHEN coalesce(n, 0) > 0 AND bad = 0 THEN sd END AS std
FROM runs r LEFT JOIN stats USING (run_id), total
"""

# The same result in SQL (DuckDB dialect), used by the tests: pattern AUCs weighted by test pattern shares.
PATTERN_WEIGHTED_AUC_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
rows AS (SELECT DISTINCT * FROM phone_train),
kept AS (
  SELECT * FROM rows WHERE id IN (
    SELECT id FROM rows GROUP BY id HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1))
),
pat AS (
  SELECT id, addicted_label AS y, concat(
    CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN '0' ELSE '1' END,
    CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN '0' ELSE '1' END,
    CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN '0' ELSE '1' END,
    CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN '0' ELSE '1' END,
    CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN '0' ELSE '1' END) AS pattern
  FROM kept
),
oof AS (
  SELECT l.run_id, l.id, avg(l.prediction) AS s FROM latest l WHERE l.split = 'valid' GROUP BY l.run_id, l.id
),
v AS (SELECT o.run_id, o.s, p.y, p.pattern FROM oof o JOIN pat p USING (id)),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id, pattern ORDER BY s) + rank() OVER (PARTITION BY run_id, pattern ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, pattern, s) - 1) / 2.0 AS r FROM v
),
per AS (
  SELECT run_id, pattern, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY run_id, pattern
),
auc AS (
  SELECT run_id, pattern, (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) AS auc FROM per
  WHERE p > 0 AND n > 0 AND bad = 0
),
tp AS (
  SELECT concat(
    CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN '0' ELSE '1' END,
    CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN '0' ELSE '1' END,
    CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN '0' ELSE '1' END,
    CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN '0' ELSE '1' END,
    CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN '0' ELSE '1' END) AS pattern
  FROM phone_test
),
w AS (SELECT pattern, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM tp) AS weight FROM tp GROUP BY pattern),
agg AS (
  SELECT run_id, sum(weight * auc) / sum(weight) AS pattern_weighted_auc, count(*) AS used
  FROM auc JOIN w USING (pattern) WHERE weight > 0 GROUP BY run_id
),
runs AS (SELECT DISTINCT run_id FROM fold_predictions WHERE split = 'valid')
SELECT r.run_id, pattern_weighted_auc, CAST(coalesce(used, 0) AS INTEGER) AS patterns_used
FROM runs r LEFT JOIN agg USING (run_id)
"""

_VALID_LABELLED_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
rows AS (SELECT DISTINCT * FROM phone_train),
labels AS (
  SELECT id, any_value(addicted_label) AS y FROM rows GROUP BY id
  HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1)
),
v AS (SELECT l.run_id, l.seed, l.fold, l.id, l.prediction AS s, lab.y FROM latest l JOIN labels lab USING (id)
      WHERE l.split = 'valid')
"""

# The same result in SQL (DuckDB dialect), used by the tests: AUC spread across folds and seeds.
CV_STABILITY_SQL = _VALID_LABELLED_SQL + """,
tagged AS (SELECT run_id, seed, fold AS lvl, s, y FROM v UNION ALL SELECT run_id, seed, -1, s, y FROM v),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id, seed, lvl ORDER BY s) + rank() OVER (PARTITION BY run_id, seed, lvl ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, seed, lvl, s) - 1) / 2.0 AS r FROM tagged
),
per AS (
  SELECT run_id, seed, lvl, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad FROM ranked GROUP BY run_id, seed, lvl
),
auc AS (
  SELECT run_id, seed, lvl, CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
  FROM per
),
groups AS (
  SELECT DISTINCT run_id, seed, fold FROM latest WHERE split = 'valid'
),
fold_auc AS (
  SELECT g.run_id, g.seed, g.fold, a.auc FROM groups g LEFT JOIN auc a ON a.run_id = g.run_id AND a.seed = g.seed AND a.lvl = g.fold
),
seed_auc AS (
  SELECT g.run_id, g.seed, a.auc FROM (SELECT DISTINCT run_id, seed FROM groups) g
  LEFT JOIN auc a ON a.run_id = g.run_id AND a.seed = g.seed AND a.lvl = -1
)
SELECT run_id, 'fold' AS level, seed, fold, auc, NULL::DOUBLE AS mean_auc, NULL::DOUBLE AS std_auc,
       NULL::DOUBLE AS min_auc, NULL::DOUBLE AS max_auc FROM fold_auc
UNION ALL
SELECT s.run_id, 'seed', s.seed, NULL::INTEGER, s.auc, avg(f.auc), stddev_samp(f.auc), min(f.auc), max(f.auc)
FROM seed_auc s JOIN fold_auc f USING (run_id, seed) GROUP BY s.run_id, s.seed, s.auc
UNION ALL
SELECT run_id, 'seeds', NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE, avg(auc), stddev_pop(auc), NULL::DOUBLE, NULL::DOUBLE
FROM seed_auc GROUP BY run_id
UNION ALL
SELECT run_id, 'folds', NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE, avg(auc), stddev_pop(auc), NULL::DOUBLE, NULL::DOUBLE
FROM fold_auc GROUP BY run_id
"""

# The same result in SQL (DuckDB dialect), used by the tests: the OOF gate per run.
CLASSIFICATION_GATE_SQL = _VALID_LABELLED_SQL + """,
nf AS (SELECT run_id, count(DISTINCT fold) AS folds FROM latest WHERE split = 'valid' GROUP BY run_id),
oof AS (SELECT run_id, id, avg(s) AS s, any_value(y) AS y FROM v GROUP BY run_id, id),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY run_id ORDER BY s) + rank() OVER (PARTITION BY run_id ORDER BY s)
             + count(*) OVER (PARTITION BY run_id, s) - 1) / 2.0 AS r FROM oof
),
per AS (
  SELECT run_id, count(*) AS m, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad FROM ranked GROUP BY run_id
),
total AS (SELECT count(*) AS k FROM labels),
g AS (
  SELECT nf.run_id, CAST(nf.folds AS INTEGER) AS folds, mr.profile,
         coalesce(per.m, 0) / CAST(total.k AS DOUBLE) AS coverage,
         CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
  FROM nf LEFT JOIN model_runs mr USING (run_id) LEFT JOIN per USING (run_id), total
)
SELECT run_id,
       CASE WHEN profile = 'smoke' THEN 'smoke' WHEN folds = 1 THEN 'probe' ELSE 'full' END AS mode,
       folds, coverage, auc,
       CASE WHEN profile = 'smoke' THEN false
            WHEN folds = 1 THEN coalesce(auc >= 0.965 - 1e-12, false)
            ELSE coalesce(coverage >= 1 - 1e-12 AND auc >= 0.968 - 1e-12 AND folds = 5, false) END AS passed
FROM g
"""
