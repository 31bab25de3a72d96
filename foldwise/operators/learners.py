"""Learners: distributed tree ensembles from Spark ML and closed-form ridge
models fitted from aggregated normal equations.

Trees: missing numerics are given a sentinel below every real value (the
missing flags stay as features, so a split can isolate them), categoricals
get fold-local codes from StringIndexer (sorted levels, one extra code for
unseen levels) or target statistics from TargetEncoder, and early stopping
uses an inner holdout through GBTClassifier's validation indicator.

Ridge: X'X and X'y for every group (fold, field) come from one pass with a
matrix of sums per task; only the small per-group systems reach the driver,
where numpy solves them. Predictions are then plain
column arithmetic with the coefficients as literals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import cat_missing, fill_categorical, finite_or_null

SENTINEL = -1.0e9

DEFAULT_TREE_PARAMS = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "maxBins": 64, "minInstancesPerNode": 5}


def tree_inputs(df: DataFrame, numeric: list[str], categorical: list[str], keep: list[str]) -> DataFrame:
    """Numeric features with missing or infinite values at a sentinel, categoricals filled."""
    return df.select(
        *keep,
        *[F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(SENTINEL)).alias(c) for c in numeric],
        *[fill_categorical(c).alias(c) for c in categorical],
    )


def tree_pipeline(
    numeric: list[str],
    categorical: list[str],
    label: str = "y",
    weight: str | None = None,
    holdout: str | None = None,
    seed: int = 42,
    params: dict | None = None,
    encoding: str = "ordinal",
) -> Pipeline:
    """StringIndexer (or TargetEncoder) + VectorAssembler + GBTClassifier.

    Trees split encoded text as numbers, so a column may have more levels than a tree has bins.
    """
    stages = []
    coded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__code", handleInvalid="keep", stringOrderType="alphabetAsc"))
        coded.append(f"{c}__code")
    if encoding == "target" and categorical:
        stages.append(
            TargetEncoder(
                inputCols=coded, outputCols=[f"{c}__te" for c in coded], labelCol=label,
                handleInvalid="keep", targetType="binary", smoothing=10.0,
            )
        )
        coded = [f"{c}__te" for c in coded]
    if coded:
        # A computed column carries no list of levels.
        plain = ", ".join(f"`{c}` + 0.0D AS `{c}__number`" for c in coded)
        stages.append(SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"))
        coded = [f"{c}__number" for c in coded]
    stages.append(VectorAssembler(inputCols=numeric + coded, outputCol="features", handleInvalid="keep"))
    p = dict(DEFAULT_TREE_PARAMS)
    p.update(params or {})
    gbt = GBTClassifier(featuresCol="features", labelCol=label, seed=seed, **p)
    if weight:
        gbt.setWeightCol(weight)
    if holdout:
        gbt.setValidationIndicatorCol(holdout)
    stages.append(gbt)
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame, out: str = "prediction") -> DataFrame:
    """Replace Spark ML's output columns with the probability of label 1."""
    p = vector_to_array(F.col("probability")).getItem(1)
    drop = [c for c in ["features", "rawPrediction", "probability", "prediction"] if c in scored.columns]
    coded = [c for c in scored.columns if c.endswith(("__code", "__te", "__number"))]
    return scored.withColumn("_p", p).drop(*drop, *coded).withColumnRenamed("_p", out)


def score(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    return positive_probability(model.transform(df), out)


def gram_sums(rows: DataFrame, groups: list[str], columns: list[str]) -> dict[tuple, np.ndarray]:
    """{group key: X'X} of numeric columns. Each task adds up one matrix per group; the few matrices are then merged."""
    size = len(columns)
    types = dict(rows.select(*groups).dtypes)
    schema = ", ".join(f"`{g}` {types[g]}" for g in groups) + ", gram array<double>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for frame in batches:
            values = frame[columns].to_numpy(dtype=float)
            for key, own in frame.groupby(groups).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                part = values[own]
                sums[key] = sums.get(key, 0.0) + part.T @ part
        yield pd.DataFrame([[*key, total.ravel()] for key, total in sums.items()], columns=[*groups, "gram"])

    def merged(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, np.sum(np.stack(frame["gram"]), axis=0)]], columns=[*groups, "gram"])

    parts = rows.select(*groups, *columns).mapInPandas(partial, schema)
    found = parts.groupBy(*groups).applyInPandas(merged, schema).collect()
    return {tuple(r[g] for g in groups): np.reshape(r["gram"], (size, size)) for r in found}


def ridge_systems(rows: DataFrame, groups: list[str], features: list[str], target: str) -> dict:
    """{group key: (X'X, X'y, y'y, n)} with an intercept column first, from one pass over the rows."""
    columns = [F.lit(1.0).alias("_x0"), *(F.col(f).cast("double").alias(f"_x{i + 1}") for i, f in enumerate(features))]
    names = [f"_x{i}" for i in range(len(columns))] + ["_y"]
    grams = gram_sums(rows.select(*groups, *columns, F.col(target).cast("double").alias("_y")), groups, names)
    return {key: (g[:-1, :-1], g[:-1, -1], g[-1, -1], g[0, 0]) for key, g in grams.items()}


def solve_ridge(system: tuple, l2: float = 1.0) -> np.ndarray:
    """Coefficients of one system, with the intercept unpenalised."""
    a, b = system[:2]
    penalty = np.eye(len(b)) * l2
    penalty[0, 0] = 0.0
    return np.linalg.lstsq(a + penalty, b, rcond=None)[0]


def mean_squared_error(system: tuple, coef: np.ndarray) -> float:
    """The error of coefficients on the rows behind a system's sums."""
    a, b, yy, n = system
    return float(max(yy - 2 * coef @ b + coef @ a @ coef, 0.0) / n)


def solve_on_path(fit: tuple, holdout: tuple | None, penalties: Sequence[float]) -> tuple[np.ndarray, float]:
    """Coefficients from the rows in `fit` with the penalty that does best on those in `holdout`, and that penalty.

    A strong penalty stands for a short training. Everything follows from
    sums, so the path costs no further pass over the rows. Equal errors go to
    the stronger penalty; without held-out rows the first one is taken.
    """
    if holdout is None:
        return solve_ridge(fit, penalties[0]), penalties[0]
    path = [(solve_ridge(fit, l2), l2) for l2 in sorted(penalties, reverse=True)]
    return min(path, key=lambda step: mean_squared_error(holdout, step[0]))


def grouped_linear(coefs: dict, groups: list[str], features: list[str]) -> Column:
    """The linear combination of `features` with the coefficients of the row's group, intercept first; NULL for other groups.

    Coefficients are array literals, so the expression stays short however many features there are.
    """
    weights = F.lit(None).cast("array<double>")
    for key, coef in coefs.items():
        own = reduce(Column.__and__, [F.col(g) == F.lit(v) for g, v in zip(groups, key)])
        weights = F.when(own, F.array(*[F.lit(float(w)) for w in coef])).otherwise(weights)
    terms = F.zip_with(F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features]), weights, lambda x, w: x * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def standardized_inputs(df: DataFrame, stats: DataFrame, columns: list[str], hidden: Column | None = None) -> DataFrame:
    """Add z_<c> (0 when unavailable) and a_<c> (1 when available) for each column.

    `stats` is (fold, column_name, mean, std) and is joined by fold; a
    column is available when observed, finite and not in the `hidden` array
    of column names.
    """
    wide = stats.groupBy("fold").pivot("column_name", columns).agg(F.first(F.struct("mean", "std")))
    # One row per fold: a fixed small size.
    joined = df.join(F.broadcast(wide.select("fold", *[F.col(c).alias(f"_s_{c}") for c in columns])), "fold")
    out = joined
    for c in columns:
        avail = finite_or_null(F.col(c)).isNotNull()
        if hidden is not None:
            avail = avail & ~F.coalesce(F.array_contains(hidden, F.lit(c)), F.lit(False))
        z = (F.col(c) - F.col(f"_s_{c}.mean")) / F.col(f"_s_{c}.std")
        out = out.withColumn(f"z_{c}", F.when(avail, z).otherwise(F.lit(0.0))).withColumn(
            f"a_{c}", avail.cast("double")
        )
    return out.drop(*[f"_s_{c}" for c in columns])


def _level(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def category_levels(rows: DataFrame, columns: list[str], most: int = 20) -> dict[str, list[str]]:
    """The most frequent levels of each text column, whatever their case and outer white space."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.when(~cat_missing(c), _level(c)).alias("level")) for c in columns]))
    counts = rows.select(pairs.alias("p")).select("p.*").filter("level IS NOT NULL").groupBy("name", "level").count()
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("count"), "level"))
    found = counts.withColumn("place", place).filter(F.col("place") <= most).orderBy("name", "place").collect()
    return {c: [r.level for r in found if r.name == c] for c in columns}


def indicator_names(levels: dict[str, list[str]]) -> list[str]:
    return [f"is_{c}_{i}" for c, own in levels.items() for i in range(len(own) + 1)]


def category_indicators(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """One 0/1 column per level, and one for all levels of a column that are not listed."""
    found = {}
    for c, own in levels.items():
        for i, level in enumerate(own):
            found[f"is_{c}_{i}"] = _level(c) == level
        found[f"is_{c}_{len(own)}"] = ~cat_missing(c) & ~_level(c).isin(own)
    return df.withColumns({name: F.coalesce(test.cast("double"), F.lit(0.0)) for name, test in found.items()})


__all__ = [
    "tree_inputs",
    "tree_pipeline",
    "score",
    "ridge_systems",
    "solve_ridge",
    "grouped_linear",
    "standardized_inputs",
    "category_indicators",
    "category_levels",
]
