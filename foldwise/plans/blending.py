"""Aligning and blending two runs' scores.

Runs are paired by id with joins (never by position). Ranks for rank blends
are average ranks over the common ids, computed once with bucketed running
counts and reused for every weight of the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import is_finite
from foldwise.operators.metrics import auc_by_group, pearson_checked
from foldwise.operators.predictions import latest_predictions
from foldwise.operators.ranking import average_rank
from foldwise.operators.scalars import attach
from foldwise.session import materialize
from foldwise.plans.inputs import BEST_RUN, CAT_DEV_RUN, GBT_DEV_RUN, IMPUTED_RUN, LATENT_RUN, Tables

METHODS = ["probability", "rank"]


class AlignmentError(ValueError):
    """Raised when two id sets that must match do not."""


def _scores(t: Tables, run_id: str, split: str) -> DataFrame:
    s = t.scores("valid" if split == "oof" else "test", run_id)
    return s.select(spec.ID, "prediction")


def align_predictions(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN) -> DataFrame:
    """A run's test scores attached to the distinct test ids; refuses unequal
    id sets and non-finite scores."""
    t = Tables(spark, data_dir)
    base = t.phone_test.select(spec.ID).distinct()
    scores = materialize(_scores(t, run_id, "test"))
    missing = base.join(scores, spec.ID, "left_anti").orderBy(spec.ID).limit(5).collect()
    extra = scores.join(base, spec.ID, "left_anti").orderBy(spec.ID).limit(5).collect()
    if missing or extra:
        raise AlignmentError(
            f"id sets differ: missing {[r[0] for r in missing]}, extra {[r[0] for r in extra]}"
        )
    bad = scores.filter(~is_finite("prediction")).limit(5).collect()
    if bad:
        raise AlignmentError(f"non-finite scores for ids {[r[0] for r in bad]}")
    return base.join(scores, spec.ID, "inner")


def pair_scores(t: Tables, first: str, second: str, how: str = "inner") -> DataFrame:
    """(split, id, first, second) for OOF and test: each run's mean score per id.

    One scan reads both runs (the run filter is pushed into it), one
    aggregation averages per (run, split, id) and a conditional aggregation
    puts the two runs side by side, so no join is needed. With how='inner'
    only ids scored by both runs are kept.
    """
    rows = t.fold_predictions.filter(F.col("run_id").isin([first, second]))
    means = latest_predictions(rows).groupBy("run_id", "split", spec.ID).agg(F.avg("prediction").alias("_p"))
    wide = means.groupBy("split", spec.ID).agg(
        F.max(F.when(F.col("run_id") == first, F.col("_p"))).alias("first"),
        F.max(F.when(F.col("run_id") == second, F.col("_p"))).alias("second"),
        F.count_if(F.col("run_id") == first).alias("_has_first"),
        F.count_if(F.col("run_id") == second).alias("_has_second"),
    )
    if how == "inner":
        wide = wide.filter((F.col("_has_first") > 0) & (F.col("_has_second") > 0))
    split = F.when(F.col("split") == "valid", F.lit("oof")).otherwise(F.lit("test"))
    return wide.select(split.alias("split"), spec.ID, "first", "second")


def align_runs(spark: SparkSession, data_dir: str, first: str = BEST_RUN, second: str = LATENT_RUN) -> DataFrame:
    """Two runs' OOF and test scores side by side, keeping ids only one run scored."""
    t = Tables(spark, data_dir)
    pairs = pair_scores(t, first, second, "full_outer")
    labels = t.labels()
    lab = F.when(F.col("split") == "oof", F.col(spec.LABEL))
    return pairs.join(labels, spec.ID, "left").select(
        "split", spec.ID, lab.cast("int").alias(spec.LABEL), "first", "second"
    )


def probability_blend(
    spark: SparkSession, data_dir: str, first: str = BEST_RUN, second: str = IMPUTED_RUN, first_weight: float = 0.6
) -> DataFrame:
    """w * first + (1 - w) * second on ids both runs scored, OOF and test."""
    t = Tables(spark, data_dir)
    pairs = pair_scores(t, first, second)
    w = F.lit(first_weight)
    return pairs.select("split", spec.ID, (w * F.col("first") + (F.lit(1.0) - w) * F.col("second")).alias("prediction"))


def with_percentile_ranks(pairs: DataFrame, groups: list[str]) -> DataFrame:
    """Add first_rank and second_rank: average rank / n within each group."""
    n = pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    r = average_rank(pairs, groups, "first", "_r1")
    r = average_rank(r, groups, "second", "_r2")
    r = r.join(n, groups)
    return r.withColumn("first_rank", F.col("_r1") / F.col("_n")).withColumn(
        "second_rank", F.col("_r2") / F.col("_n")
    ).drop("_r1", "_r2", "_n")


def rank_blend(
    spark: SparkSession, data_dir: str, first: str = CAT_DEV_RUN, second: str = GBT_DEV_RUN, first_weight: float = 0.4
) -> DataFrame:
    """Blend of percentile ranks, taken within OOF and within test separately."""
    t = Tables(spark, data_dir)
    pairs = pair_scores(t, first, second)
    ranked = with_percentile_ranks(pairs, ["split"])
    w = F.lit(first_weight)
    return ranked.select(
        "split", spec.ID, "first_rank", "second_rank",
        (w * F.col("first_rank") + (F.lit(1.0) - w) * F.col("second_rank")).alias("prediction"),
    )


def weight_grid(step: float = 0.05) -> list[float]:
    n = int(round(1 / step))
    return sorted({round(min(1.0, i * step), 10) for i in range(n + 1)})


def _oof_pairs(t: Tables, first: str, second: str) -> DataFrame:
    oof = pair_scores(t, first, second).filter(F.col("split") == "oof").drop("split")
    return oof.join(t.labels(), spec.ID).withColumnRenamed(spec.LABEL, "y")


def search_table(oof: DataFrame, weights: list[float], methods=tuple(METHODS)) -> DataFrame:
    """(method, first_weight, auc, best) for every grid point over OOF pairs.

    Ranks are taken once; the grid is a literal array exploded per row, so
    rows grow by the fixed grid size and AUC runs once grouped by grid point.
    """
    ranked = with_percentile_ranks(oof.withColumn("_g", F.lit(0)), ["_g"]).drop("_g")
    grid = F.array(
        *[F.struct(F.lit(m).alias("method"), F.lit(float(w)).alias("first_weight")) for m in methods for w in weights]
    )
    rows = ranked.select("y", "first", "second", "first_rank", "second_rank", F.explode(grid).alias("_p"))
    w = F.col("_p.first_weight")
    score = F.when(
        F.col("_p.method") == "probability", w * F.col("first") + (F.lit(1.0) - w) * F.col("second")
    ).otherwise(w * F.col("first_rank") + (F.lit(1.0) - w) * F.col("second_rank"))
    scored = rows.select(F.col("_p.method").alias("method"), w.alias("first_weight"), "y", score.alias("score"))
    auc = auc_by_group(scored, ["method", "first_weight"], "y", "score").select("method", "first_weight", "auc")
    order = Window.orderBy(
        F.col("auc").desc_nulls_last(), F.col("first_weight").asc(), F.when(F.col("method") == "probability", 0).otherwise(1)
    )
    return auc.withColumn("best", F.row_number().over(order) == 1)


def blend_search(
    spark: SparkSession, data_dir: str, first: str = BEST_RUN, second: str = IMPUTED_RUN, step: float = 0.05
) -> DataFrame:
    """AUC of every (method, weight) blend on OOF scores; marks the single best."""
    t = Tables(spark, data_dir)
    return search_table(_oof_pairs(t, first, second), weight_grid(step))


def blend_fixed(
    spark: SparkSession,
    data_dir: str,
    first: str = CAT_DEV_RUN,
    second: str = GBT_DEV_RUN,
    method: str = "rank",
    first_weight: float = 0.4,
) -> DataFrame:
    """One given blend: its OOF AUC, each run's own AUC and their Pearson correlation."""
    if method not in METHODS:
        raise ValueError(f"unknown blend method {method!r}")
    if not 0.0 <= first_weight <= 1.0:
        raise ValueError("first_weight must lie in [0, 1]")
    t = Tables(spark, data_dir)
    oof = materialize(_oof_pairs(t, first, second))
    blend = search_table(oof, [first_weight], [method]).select("auc")
    g = oof.withColumn("_g", F.lit(0))
    a1 = auc_by_group(g, ["_g"], "y", "first").select(F.col("auc").alias("first_auc"))
    a2 = auc_by_group(g, ["_g"], "y", "second").select(F.col("auc").alias("second_auc"))
    stats = oof.agg(F.count(F.lit(1)).alias("n"), pearson_checked("first", "second").alias("pearson"))
    return (
        attach(stats, blend, a1, a2)
        .select(
            F.lit(method).alias("method"),
            F.lit(float(first_weight)).alias("first_weight"),
            "n",
            "auc",
            "first_auc",
            "second_auc",
            "pearson",
        )
    )


class RunStateError(ValueError):
    """Raised when a run is not in the state an operation needs."""


def require_completed(t: Tables, runs: list[str]) -> None:
    rows = t.model_runs.filter(F.col("run_id").isin(runs)).select("run_id", "status").collect()
    status = {r.run_id: r.status for r in rows}
    bad = [r for r in runs if status.get(r) != "completed"]
    if bad:
        raise RunStateError(f"runs not completed: {bad}")


def blended_rows(t: Tables, first: str, second: str, step: float = 0.05, method=None, first_weight=None) -> DataFrame:
    """Blend chosen on OOF (or fixed) applied to OOF and test scores.

    Only the winning (method, weight) reaches the driver; the rows stay in Spark.
    """
    pairs = materialize(_oof_pairs(t, first, second))
    if method is None:
        best = search_table(pairs, weight_grid(step)).filter("best").collect()[0]
        method, first_weight = best["method"], float(best["first_weight"])
    oof = pairs.select(spec.ID, "first", "second", F.col("y").alias(spec.LABEL))
    oof = oof.withColumn("split", F.lit("oof"))
    test = pair_scores(t, first, second).filter(F.col("split") == "test").withColumn(spec.LABEL, F.lit(None).cast("int"))
    rows = oof.unionByName(test)
    w = F.lit(first_weight)
    if method == "rank":
        rows = with_percentile_ranks(rows, ["split"])
        pred = w * F.col("first_rank") + (F.lit(1.0) - w) * F.col("second_rank")
    else:
        pred = w * F.col("first") + (F.lit(1.0) - w) * F.col("second")
    return rows.select(
        "split", spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL), pred.alias("prediction"),
        F.lit(method).alias("method"), F.lit(float(first_weight)).alias("first_weight"),
    )


def blend_runs(
    spark: SparkSession, data_dir: str, first: str = BEST_RUN, second: str = IMPUTED_RUN, step: float = 0.05,
    out_dir: str | None = None,
) -> DataFrame:
    """Best two-run blend chosen on OOF, applied to OOF and test scores.

    With `out_dir`, the blended run is saved there: its OOF and test
    predictions and its slice and pattern-weighted AUC.
    """
    t = Tables(spark, data_dir)
    require_completed(t, [first, second])
    rows = blended_rows(t, first, second, step)
    if out_dir is None:
        return rows
    from foldwise.plans.metrics import blend_slice_metrics

    materialized = materialize(rows)
    materialized.write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    slices, weighted = blend_slice_metrics(t, materialized)
    slices.write.mode("errorifexists").parquet(f"{out_dir}/slice_auc")
    weighted.write.mode("errorifexists").parquet(f"{out_dir}/pattern_weighted_auc")
    return materialized


# The same result in SQL (DuckDB dialect), used by the tests: the 0.6 / 0.4 probability blend.
PROBABILITY_BLEND_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
s AS (
  SELECT run_id, CASE WHEN split = 'valid' THEN 'oof' ELSE 'test' END AS split, id, avg(prediction) AS p
  FROM latest GROUP BY ALL
),
a AS (SELECT split, id, p FROM s WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1'),
b AS (SELECT split, id, p FROM s WHERE run_id = '20260816T034455Z-gbt-dev-imputed-5e2f7d0')
SELECT a.split, a.id, 0.6 * a.p + (1 - 0.6) * b.p AS prediction FROM a JOIN b USING (split, id)
"""

# The same result in SQL (DuckDB dialect), used by the tests: the 0.4 / 0.6 rank blend within each split.
RANK_BLEND_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
s AS (
  SELECT run_id, CASE WHEN split = 'valid' THEN 'oof' ELSE 'test' END AS split, id, avg(prediction) AS p
  FROM latest GROUP BY ALL
),
pairs AS (
  SELECT a.split, a.id, a.p AS x, b.p AS y
  FROM (SELECT * FROM s WHERE run_id = '20260807T071924Z-cat-dev-77d2b19') a
  JOIN (SELECT * FROM s WHERE run_id = '20260809T021753Z-gbt-dev-77d2b19') b USING (split, id)
),
ranked AS (
  SELECT split, id,
    (rank() OVER (PARTITION BY split ORDER BY x) + rank() OVER (PARTITION BY split ORDER BY x)
     + count(*) OVER (PARTITION BY split, x) - 1) / 2.0 / count(*) OVER (PARTITION BY split) AS first_rank,
    (rank() OVER (PARTITION BY split ORDER BY y) + rank() OVER (PARTITION BY split ORDER BY y)
     + count(*) OVER (PARTITION BY split, y) - 1) / 2.0 / count(*) OVER (PARTITION BY split) AS second_rank
  FROM pairs
)
SELECT split, id, first_rank, second_rank, 0.4 * first_rank + (1 - 0.4) * second_rank AS prediction FROM ranked
"""

# The same result in SQL (DuckDB dialect), used by the tests: two runs side by side with kept labels.
ALIGN_RUNS_SQL = """
WITH latest AS (
  SELECT run_id, seed, fold, split, id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seed, fold, split, id
                                 ORDER BY written_at DESC, prediction DESC) AS rn
    FROM fold_predictions) WHERE rn = 1
),
s AS (
  SELECT run_id, CASE WHEN split = 'valid' THEN 'oof' ELSE 'test' END AS split, id, avg(prediction) AS p
  FROM latest WHERE run_id IN ('20260813T101620Z-gbt-final-v3-80612a1', '20260816T061122Z-gbt-dev-latent-5e2f7d0')
  GROUP BY ALL
),
rows AS (SELECT DISTINCT * FROM phone_train),
labels AS (
  SELECT id, any_value(addicted_label) AS y FROM rows GROUP BY id
  HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1)
),
w AS (
  SELECT split, id,
         max(p) FILTER (WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1') AS first,
         max(p) FILTER (WHERE run_id = '20260816T061122Z-gbt-dev-latent-5e2f7d0') AS second
  FROM s GROUP BY split, id
)
SELECT w.split, w.id, CAST(CASE WHEN w.split = 'oof' THEN l.y END AS INTEGER) AS addicted_label, first, second
FROM w LEFT JOIN labels l USING (id)
"""
