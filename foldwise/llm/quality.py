"""Text quality by a naive Bayes support vector machine.

A text's features say which short runs of bytes and which repetitions it holds.
Each is scaled by how much more often good texts have it than bad ones (the log
ratio of the class counts), and a linear hinge-loss model is fitted on them by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import NOT_SPACE, split_words, text_slices
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

FEATURE_BITS = 17
#: At most this many labelled documents are fitted on, chosen by a hash of their ids.
TRAIN_ROWS = 12_000
EPOCHS = 12
COST = 1.0


@dataclass
class QualityModel:
    """Feature weights, and the slope and intercept that turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        margin = np.array([self.weights[x].sum() / np.sqrt(max(len(x), 1)) for x in features], dtype=np.float64)
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text: runs of 2 and 3 bytes, and words that follow themselves once, twice or more often."""
    texts = texts.fill_null("")
    words = split_words(texts, NOT_SPACE)
    same = np.zeros(len(words.hashes) + 1, dtype=bool)
    same[1:-1] = words.hashes[1:] == words.hashes[:-1]
    same[words.first] = False
    twice = same[:-1] & np.concatenate(([False], same[:-2]))[: len(same) - 1]
    features = []
    seen = np.zeros(1 << FEATURE_BITS, dtype=bool)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        for run in (data[:-1] * 256 + data[1:] + (1 << 24), (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]):
            seen[(run * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
        low, high = words.first[i], words.first[i + 1]
        seen[0] |= bool(same[low:high].any())
        seen[1] |= bool(twice[low:high].any())
        found = np.flatnonzero(seen)
        seen[found] = False
        features.append(found.astype(np.int32))
    return features


def fit_quality(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on texts' features and whether each text is good; without both classes every score is their share of good texts, or 0.5."""
    size = 1 << FEATURE_BITS
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(size), 1.0, float(np.log((share + 0.01) / (1.01 - share))))
    counts = [1.0 + np.bincount(np.concatenate([x for x, g in zip(features, good) if g == side]), minlength=size) for side in (1, 0)]
    ratio = np.log(counts[0] / good.sum()) - np.log(counts[1] / (~good).sum())
    rng = np.random.default_rng(3)
    order = rng.permutation(len(good))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    if len({*good[held]}) < 2 or len({*good[train]}) < 2:
        held = train = order
    values = [ratio[x] / np.sqrt(max(len(x), 1)) for x in features]
    norm = np.array([v @ v for v in values]) + 1e-12
    sign = np.where(good, 1.0, -1.0)
    balance = np.where(good, 1.0, good.sum() / (~good).sum()) * COST
    weights, alpha = np.zeros(size), np.zeros(len(good))
    for _ in range(EPOCHS):
        for i in rng.permutation(train):
            x, v = features[i], values[i]
            gradient = sign[i] * (weights[x] @ v) - 1.0
            new = min(max(alpha[i] - gradient / norm[i], 0.0), balance[i])
            if new != alpha[i]:
                weights[x] += (new - alpha[i]) * sign[i] * v
                alpha[i] = new
    weights *= ratio
    margin = np.array([weights[features[i]].sum() / np.sqrt(max(len(features[i]), 1)) for i in held])
    slope, intercept = _calibrate(margin, good[held].astype(float))
    return QualityModel(weights, slope, intercept)


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels on the margin by Newton steps, with smoothed targets."""
    n, p = len(good), good.sum()
    target = np.where(good > 0, (p + 1) / (p + 2), 1 / (n - p + 2))
    x = np.column_stack((margin, np.ones(n)))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        odds = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (odds * (1 - odds))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - odds) - 1e-3 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def _to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            found = [x.tobytes() for x in text_features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(found, pa.binary())], names=["good", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel:
    """A model from documents whose `quality` in `labels` is 0 or 1.

    At most `rows` of them are used, those with the smallest hashes of their
    ids; so many texts' features fit in the driver. Ids with a null or
    contradictory label are left out.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .select("doc_id", (F.col("low") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    fitted = map_arrow(known, _to_features, "good boolean, features binary").collect()
    return fit_quality(
        [np.frombuffer(x.features, dtype=np.int32) for x in fitted], np.array([x.good for x in fitted], dtype=bool)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` with score, the probability that a text is good; null and empty texts are scored on having no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = shared.value.score(text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score, pa.float64())], names=[*part.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, run, f"{schema}, score double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the model: a fixed quarter by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
