"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns them in
the same columns; the last one returns token sequences. `run` writes every
stage's result before the next one reads it, so that a lost executor costs a
re-read and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.decontaminate import drop_contaminated
from foldwise.llm.minhash import drop_near_duplicates
from foldwise.llm.packing import pack, tokenized_pieces
from foldwise.llm.quality import score_quality, train_quality
from foldwise.llm.scratch import saved
from foldwise.llm.secrets import redact_secrets
from foldwise.sources.tables import read_table

#: Documents less likely than this to be good are rejected.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, takes for good text."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where(f"score >= {LEAST_QUALITY}").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a placeholder for each password, key or token."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a sequence of 2048 tokens."""
    return pack(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
