"""Comparisons between saved runs: by seed, across missingness groups, against a blend and against a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.operators.metrics import auc_by_group, pearson_checked, with_average_ranks
from foldwise.operators.scalars import attach
from foldwise.plans.blending import pair_scores
from foldwise.plans.inputs import BEST_RUN, IMPUTED_RUN, Tables
from foldwise.plans.metrics import (
    LATEST_AND_LABELS_SQL,
    SLICES,
    core_pattern,
    observed_count,
    oof_summary_of,
    slice_tags,
    test_pattern_weights,
)
from foldwise.session import materialize

BASELINE_RUN = "20260811T093041Z-gbt-dev-masked20-90ab4de"
PRESENCE_GROUPS = ("low", "mid", "complete")
PATTERN_TAG = "pattern:"

#: What a run must gain over the baseline to replace it.
CONFIRM_GAIN = 0.00015
LEAST_GAIN = 0.0003
LEAST_FOLDS = 3
LEAST_COMPLETE_GAIN = -0.0002
LEAST_MASKED_GAIN = 0.001
TOLERANCE = 1e-12


def _labelled_presence(t: Tables) -> DataFrame:
    """Kept train ids with label y, number of observed core fields and presence pattern."""
    return t.kept_train().select(
        spec.ID, F.col(spec.LABEL).alias("y"), observed_count().alias("observed"), core_pattern().alias("pattern")
    )


def slice_auc_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """OOF AUC and rows per core5 missingness slice for every seed of every run; all slices listed."""
    t = Tables(spark, data_dir)
    valid = t.predictions().filter(F.col("split") == "valid")
    scores = valid.groupBy("run_id", "seed", spec.ID).agg(F.avg("prediction").alias("prediction"))
    rows = scores.join(_labelled_presence(t), spec.ID).withColumn("slice", F.explode(slice_tags()))
    per = auc_by_group(rows, ["run_id", "seed", "slice"], "y", "prediction", t.prediction_rows())
    seeds = t.fold_predictions.filter(F.col("split") == "valid").select("run_id", "seed").distinct()
    grid = seeds.withColumn("slice", F.explode(F.array(*[F.lit(s) for s in SLICES])))
    return grid.join(per, ["run_id", "seed", "slice"], "left").select(
        "run_id", "seed", "slice", F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long").alias("n"), "auc"
    )


def cross_slice_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of positives of one missingness group against negatives of another, for every run.

    A run whose scores shift with missingness ranks well inside each group but
    poorly between them. Groups are 0 to 2 (low), 3 or 4 (mid) and all 5
    (complete) observed core fields.
    """
    t = Tables(spark, data_dir)
    own = F.when(F.col("observed") <= 2, "low").when(F.col("observed") <= 4, "mid").otherwise("complete")
    rows = t.scores("valid").join(_labelled_presence(t), spec.ID).select("run_id", "y", "prediction", own.alias("_own"))
    # A row takes part in three comparisons: its own group against each of the three.
    rows = rows.withColumn("_other", F.explode(F.array(*[F.lit(g) for g in PRESENCE_GROUPS])))
    positive = F.when(F.col("y") == 1, F.col("_own")).otherwise(F.col("_other"))
    negative = F.when(F.col("y") == 1, F.col("_other")).otherwise(F.col("_own"))
    keys = ["run_id", "positive_group", "negative_group"]
    tagged = rows.select("run_id", positive.alias("positive_group"), negative.alias("negative_group"), "y", "prediction")
    per = auc_by_group(tagged, keys, "y", "prediction", t.prediction_rows())
    grid = t.fold_predictions.filter(F.col("split") == "valid").select("run_id").distinct()
    for side in keys[1:]:
        grid = grid.withColumn(side, F.explode(F.array(*[F.lit(g) for g in PRESENCE_GROUPS])))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_pos", "n_neg")]
    return grid.join(per, keys, "left").select(*keys, *counts, "auc")


def _slice_and_pattern_auc(t: Tables, rows: DataFrame, run: str) -> DataFrame:
    """AUC of every `run` per missingness slice and, tagged with PATTERN_TAG, per presence pattern."""
    tags = F.concat(slice_tags(), F.array(F.concat(F.lit(PATTERN_TAG), F.col("pattern"))))
    return materialize(auc_by_group(rows.withColumn("slice", F.explode(tags)), [run, "slice"], "y", "prediction", t.prediction_rows()))


def _weighted_by_pattern(t: Tables, per: DataFrame, run: str) -> DataFrame:
    """Mean of the pattern AUCs of every `run`, weighted by the patterns' shares of the test rows."""
    patterns = per.filter(F.col("slice").startswith(PATTERN_TAG) & F.col("auc").isNotNull())
    patterns = patterns.withColumn("pattern", F.substring("slice", len(PATTERN_TAG) + 1, len(spec.CORE5)))
    used = patterns.join(test_pattern_weights(t), "pattern")
    return used.groupBy(run).agg((F.sum(F.col("weight") * F.col("auc")) / F.sum("weight")).alias("auc"))


def blend_slice_report(
    spark: SparkSession, data_dir: str, first: str = BEST_RUN, second: str = IMPUTED_RUN, first_weight: float = 0.6
) -> DataFrame:
    """AUC of a probability blend and of both its runs per missingness slice and averaged over test patterns.

    All three are measured on the labelled ids that both runs scored.
    """
    t = Tables(spark, data_dir)
    pairs = pair_scores(t, first, second).filter(F.col("split") == "oof").join(_labelled_presence(t), spec.ID)
    w = F.lit(first_weight)
    blend = w * F.col("first") + (F.lit(1.0) - w) * F.col("second")
    scores = {"blend": blend, "first": F.col("first"), "second": F.col("second")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("scorer"), s.alias("prediction")) for name, s in scores.items()]))
    rows = pairs.select("y", "observed", "pattern", each.alias("_s")).select("y", "observed", "pattern", "_s.*")
    per = _slice_and_pattern_auc(t, rows, "scorer")
    counted = per.select("scorer", "slice", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc")
    total = counted.filter((F.col("slice") == "overall") & (F.col("scorer") == "blend")).select("n")
    weighted = _weighted_by_pattern(t, per, "scorer").select(
        "scorer", F.lit("pattern_weighted").alias("slice"), F.lit(None).cast("long").alias("n"), "auc"
    )
    wide = counted.filter(~F.col("slice").startswith(PATTERN_TAG)).unionByName(weighted).groupBy("slice").agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("scorer") == s, F.col("auc"))).alias(f"{s}_auc") for s in scores]
    )
    grid = spark.createDataFrame([(s,) for s in [*SLICES, "pattern_weighted"]], "slice string")
    # Without a usable pattern the weighted row is missing above, but its ids still count.
    out = grid.join(wide, "slice", "left").join(total.withColumnRenamed("n", "_total"), F.col("slice") == "pattern_weighted", "left")
    n = F.coalesce("n", "_total", F.lit(0)).cast("long").alias("n")
    return out.select("slice", n, *[f"{s}_auc" for s in scores])


def comparable_runs(runs: DataFrame, baseline: str) -> DataFrame:
    """Completed runs on the baseline's seeds, folds, sample and data; `needs_masked_gain` marks those with other masking."""
    same = ["seeds", "n_splits", "sample_fraction", "data_hash"]
    base = runs.filter(F.col("run_id") == baseline).select(*[F.col(c).alias(f"_{c}") for c in [*same, "masking"]])
    others = runs.filter((F.col("run_id") != baseline) & (F.col("status") == "completed"))
    condition = F.lit(True)
    for c in same:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    changed = F.coalesce(F.col("masking.enabled"), F.lit(False)) & ~F.col("masking").eqNullSafe(F.col("_masking"))
    return attach(others, base).filter(condition).select("run_id", changed.alias("needs_masked_gain"))


def _correlation_with(scores: DataFrame, baseline: str) -> DataFrame:
    """Pearson and Spearman correlation of every run's scores with the baseline's on their common ids."""
    base = scores.filter(F.col("run_id") == baseline).select(spec.ID, F.col("prediction").alias("y"))
    pairs = scores.filter(F.col("run_id") != baseline).select("run_id", spec.ID, F.col("prediction").alias("x")).join(base, spec.ID)
    pairs = materialize(pairs)
    linear = pairs.groupBy("run_id").agg(
        pearson_checked("x", "y").alias("pearson"), F.count_if(F.isnan("x") | F.isnan("y")).alias("_nan")
    )
    ranked = with_average_ranks(pairs.filter(~F.isnan("x") & ~F.isnan("y")), ["run_id"], ["x", "y"])
    ranks = ranked.groupBy("run_id").agg(pearson_checked("x_rank", "y_rank").alias("_ranked"))
    return linear.join(ranks, "run_id", "left").select("run_id", "pearson", F.when(F.col("_nan") == 0, F.col("_ranked")).alias("spearman"))


def experiment_promotion(spark: SparkSession, data_dir: str, baseline: str = BASELINE_RUN) -> DataFrame:
    """Whether each comparable run is good enough to replace the baseline, with everything the decision rests on.

    A run passes if it gains enough AUC, improves enough folds, loses nothing
    on complete rows and covers every labelled id; one trained with other
    masking must also gain on incomplete rows. A missing value fails.
    """
    stored = Tables(spark, data_dir)
    runs = materialize(comparable_runs(stored.model_runs, baseline))
    names = [r.run_id for r in runs.collect()]  # one per experiment
    wanted = stored.fold_predictions.filter(F.col("run_id").isin([*names, baseline]) & (F.col("split") == "valid"))
    t = Tables(spark, data_dir, fold_predictions=wanted)
    t.__dict__["_pred"] = materialize(t.predictions())

    labelled = _labelled_presence(t)
    scores = materialize(t.scores("valid"))
    per = _slice_and_pattern_auc(t, scores.join(labelled, spec.ID), "run_id")
    measures = per.groupBy("run_id").agg(
        *[
            F.max(F.when(F.col("slice") == s, F.col("auc"))).alias(name)
            for s, name in (("overall", "auc"), ("core_complete", "complete"), ("core_incomplete", "incomplete"))
        ]
    ).join(_weighted_by_pattern(t, per, "run_id").withColumnRenamed("auc", "pattern"), "run_id", "left")
    gained = ["auc", "complete", "incomplete", "pattern"]
    base = measures.filter(F.col("run_id") == baseline).select(*[F.col(c).alias(f"_{c}") for c in gained])

    by_fold = t.predictions().join(labelled.select(spec.ID, "y"), spec.ID)
    by_fold = materialize(auc_by_group(by_fold, ["run_id", "seed", "fold"], "y", "prediction", t.prediction_rows()).select("run_id", "seed", "fold", "auc"))
    base_folds = by_fold.filter(F.col("run_id") == baseline).select("seed", "fold", F.col("auc").alias("_auc"))
    improved = by_fold.join(base_folds, ["seed", "fold"]).groupBy("run_id").agg(F.count_if(F.col("auc") > F.col("_auc")).alias("folds_improved"))

    present = t.fold_predictions.select("run_id").distinct()
    out = runs.join(present, "run_id", "left_semi").join(measures, "run_id", "left").join(improved, "run_id", "left")
    out = out.join(oof_summary_of(t).select("run_id", "coverage"), "run_id", "left").join(_correlation_with(scores, baseline), "run_id", "left")
    # One row at most; an outer join keeps the candidates when the baseline has no labelled scores.
    out = out.join(base, F.lit(True), "left").select(
        "run_id", "needs_masked_gain", *[(F.col(c) - F.col(f"_{c}")).alias(f"{c}_gain") for c in gained],
        F.coalesce("folds_improved", F.lit(0)).cast("int").alias("folds_improved"), "coverage", "pearson", "spearman",
    )

    def reaches(column: str, least: float) -> F.Column:
        return F.coalesce(F.col(column) >= F.lit(least - TOLERANCE), F.lit(False))

    band = F.when(reaches("auc_gain", LEAST_GAIN), "gain").when(reaches("auc_gain", CONFIRM_GAIN), "confirm")
    band = F.when(F.col("auc_gain").isNotNull(), band.otherwise("noise"))
    passed = (
        reaches("auc_gain", LEAST_GAIN)
        & (F.col("folds_improved") >= LEAST_FOLDS)
        & reaches("complete_gain", LEAST_COMPLETE_GAIN)
        & reaches("coverage", 1.0)
        & (~F.col("needs_masked_gain") | reaches("incomplete_gain", LEAST_MASKED_GAIN))
    )
    return out.select(
        "run_id", "auc_gain", "folds_improved", "complete_gain", "incomplete_gain", "pattern_gain", "coverage",
        "pearson", "spearman", band.alias("band"), passed.alias("passed"),
    )


# The same result in SQL (DuckDB dialect), used by the tests: AUC and rows per run, seed and missingness slice.
SLICE_AUC_BY_SEED_SQL = LATEST_AND_LABELS_SQL + """,
seeded AS (
  SELECT l.run_id, l.seed, l.id, avg(l.prediction) AS s FROM latest l WHERE l.split = 'valid' GROUP BY ALL
),
facts AS (SELECT DISTINCT id, y, observed, top3_missing FROM oof),
scored AS (SELECT * FROM seeded JOIN facts USING (id)),
tagged AS (
  SELECT run_id, seed, y, s, 'overall' AS slice FROM scored
  UNION ALL SELECT run_id, seed, y, s, CASE WHEN observed = 5 THEN 'core_complete' ELSE 'core_incomplete' END FROM scored
  UNION ALL SELECT run_id, seed, y, s, 'top3_incomplete' FROM scored WHERE top3_missing
  UNION ALL SELECT run_id, seed, y, s, 'observed_' || observed FROM scored
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, seed, slice ORDER BY s)
            + (count(*) OVER (PARTITION BY run_id, seed, slice, s) - 1) / 2.0 AS r FROM tagged
),
stats AS (
  SELECT run_id, seed, slice, sum(y) AS p, sum(1 - y) AS n, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs,
         sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY ALL
),
grid AS (
  SELECT run_id, seed, slice FROM (SELECT DISTINCT run_id, seed FROM seeded),
    (VALUES ('overall'), ('core_complete'), ('core_incomplete'), ('top3_incomplete'),
     ('observed_0'), ('observed_1'), ('observed_2'), ('observed_3'), ('observed_4'), ('observed_5')) v(slice)
)
SELECT g.run_id, g.seed, g.slice, CAST(coalesce(p + n, 0) AS BIGINT) AS n,
       CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM grid g LEFT JOIN stats USING (run_id, seed, slice)
"""

# The same result in SQL (DuckDB dialect), used by the tests: each pair of groups ranked by itself.
CROSS_SLICE_AUC_SQL = LATEST_AND_LABELS_SQL + """,
grouped AS (
  SELECT run_id, y, s, CASE WHEN observed <= 2 THEN 'low' WHEN observed <= 4 THEN 'mid' ELSE 'complete' END AS g FROM oof
),
grid AS (
  SELECT run_id, a.g AS positive_group, b.g AS negative_group
  FROM (SELECT DISTINCT run_id FROM fold_predictions WHERE split = 'valid'),
       (VALUES ('low'), ('mid'), ('complete')) a(g), (VALUES ('low'), ('mid'), ('complete')) b(g)
),
used AS (
  SELECT d.run_id, positive_group, negative_group, y, s
  FROM grid d JOIN grouped r ON r.run_id = d.run_id
   AND ((y = 1 AND r.g = positive_group) OR (y = 0 AND r.g = negative_group))
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, positive_group, negative_group ORDER BY s)
            + (count(*) OVER (PARTITION BY run_id, positive_group, negative_group, s) - 1) / 2.0 AS r FROM used
),
stats AS (
  SELECT run_id, positive_group, negative_group, sum(y) AS p, sum(1 - y) AS n,
         sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs, sum(CASE WHEN isfinite(s) THEN 0 ELSE 1 END) AS bad
  FROM ranked GROUP BY ALL
)
SELECT run_id, positive_group, negative_group, CAST(coalesce(p, 0) AS BIGINT) AS n_pos, CAST(coalesce(n, 0) AS BIGINT) AS n_neg,
       CASE WHEN p > 0 AND n > 0 AND bad = 0 THEN (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM grid LEFT JOIN stats USING (run_id, positive_group, negative_group)
"""
