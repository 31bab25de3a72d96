"""Toxicity of texts by logistic regression, learned online with the FTRL-proximal rule.

A text's features are its words, pairs of neighbouring words and pairs with one
word between them, hashed to a fixed number of places. Every place has its own
learning rate, and an L1 penalty leaves most weights at zero, so a model is a
list of a few hundred or thousand weights however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.scratch import saved
from foldwise.llm.words import mix, split_words, text_slices
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

FEATURE_BITS = 20
#: At most so many labelled documents of each class are learned from, chosen by a hash of their ids.
TRAIN_ROWS = 4_000
#: They hold at most so many features together (128 MB in the driver); whole documents beyond that are left out.
TRAIN_FEATURES = 1 << 25

RATE = 1.0
SMOOTHING = 1.0
L1 = 6.0
L2 = 0.1
EPOCHS = 3

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """The features whose weight is not zero, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text (a row number) and the hashed feature of every word, word pair and pair around a word."""
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    texts_of, features = [text], [words.hashes]
    for distance in (1, 2):
        left, right = words.hashes[:-distance], words.hashes[distance:]
        same_text = text[:-distance] == text[distance:]
        texts_of.append(text[distance:][same_text])
        features.append(mix(left * _STEP + right + np.uint64(distance))[same_text])
    return np.concatenate(texts_of), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit_toxicity(features: list[np.ndarray], toxic: np.ndarray, prior_shift: float = 0.0) -> ToxicityModel:
    """Learn from texts' distinct features and whether each text is toxic.

    `prior_shift` is added to the intercept: the log odds of toxic texts in the
    corpus less those among the given texts. Without both classes every score
    is the share of toxic texts, or 0.5.
    """
    if toxic.all() or not toxic.any():
        share = float(toxic.mean()) if len(toxic) else 0.5
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log((share + 0.01) / (1.01 - share))))
    size = 1 << FEATURE_BITS  # the last place is the intercept, which has no penalty
    z, squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0.0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares)) / RATE + L2)

    def intercept() -> float:
        return -z[size] / ((SMOOTHING + np.sqrt(squares[size])) / RATE)

    rng = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(toxic)):
            own = np.append(features[i], size)
            old = squares[own]
            weight = weights(z[own], old)
            weight[-1] = intercept()
            gradient = 1.0 / (1.0 + np.exp(-np.clip(weight.sum(), -30, 30))) - toxic[i]
            squares[own] = old + gradient**2
            z[own] += gradient - (np.sqrt(squares[own]) - np.sqrt(old)) / RATE * weight
    found = weights(z[:size], squares[:size])
    used = np.flatnonzero(found)
    return ToxicityModel(used.astype(np.int32), found[used], float(intercept() + prior_shift))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each labelled text."""
    for batch in batches:
        for part in text_slices(batch):
            text, feature = word_features(part.column("text"))
            pairs = np.unique(text.astype(np.int64) << FEATURE_BITS | feature)
            cuts = np.searchsorted(pairs, np.arange(1, len(part)) << FEATURE_BITS)
            own = [x.astype(np.int32) for x in np.split(pairs & ((1 << FEATURE_BITS) - 1), cuts)]
            columns = [part.column("place"), part.column("toxic"), pa.array([len(x) for x in own], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([x.tobytes() for x in own], pa.binary())], names=["place", "toxic", "n", "features"]
            )


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, max_features: int = TRAIN_FEATURES) -> ToxicityModel:
    """A model from documents whose `toxic` in `labels` is 0 or 1.

    Of each class at most `rows` documents are used, those with the smallest
    hashes of their ids, and whole documents only as long as they hold at most
    `max_features` features together. Both bound what the driver holds. The
    intercept then gets back the class shares of all labels. Ids with a null
    or contradictory label are left out.
    """
    known = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("low"), F.max("toxic").alias("high"))
        .where("low = high")
        .select("doc_id", F.xxhash64("doc_id").alias("place"), (F.col("low") == 1).alias("toxic"))
    )
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(side).orderBy("place", "doc_id").limit(rows) for side in ("toxic", "not toxic")]
    # Twice `rows` short rows, whatever the number of labels.
    chosen = F.broadcast(parts[0].unionAll(parts[1]))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("place", "toxic", "text")
    sample = saved(map_arrow(texts, _sample_features, "place long, toxic boolean, n long, features binary"))
    order = Window.orderBy("place", "toxic", "n").rowsBetween(Window.unboundedPreceding, 0)
    last = sample.select("place", F.sum("n").over(order).alias("total")).where(F.col("total") <= max_features)
    fitted = sample.join(last.agg(F.max("place").alias("last")), F.col("place") <= F.col("last")).orderBy("place", "n").collect()
    toxic = np.array([x.toxic for x in fitted], dtype=bool)
    shift = 0.0
    if toxic.any() and not toxic.all():
        shift = np.log(totals[True] / totals[False]) - np.log(toxic.sum() / (~toxic).sum())
    return fit_toxicity([np.frombuffer(x.features, dtype=np.int32) for x in fitted], toxic, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with toxicity, the probability that a text is toxic.

    Null and empty texts are scored on having no features. A column of that
    name in `docs` is replaced; repeated rows are scored alike.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for batch in batches:
            for part in text_slices(batch):
                text, feature = word_features(part.column("text"))
                used = np.flatnonzero(weights[feature])
                pairs = np.unique(text[used].astype(np.int64) << FEATURE_BITS | feature[used])
                margin = np.bincount(
                    pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(part)
                )
                score = 1.0 / (1.0 + np.exp(-np.clip(margin + model.intercept, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score, pa.float64())], names=[*part.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, run, f"{schema}, toxicity double")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the model: a fixed quarter by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter; predicted from 0.3 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
