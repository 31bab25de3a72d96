"""Packing documents into as few token sequences of a fixed length as possible."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.pattern_plan import plan_layout
from foldwise.llm.scratch import saved
from foldwise.llm.token_ids import token_ids
from foldwise.llm.workers import map_arrow
from foldwise.llm.words import text_slices
from foldwise.sources.tables import read_table

CAPACITY = 2048
END_ID = 0

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(path)
        for batch in batches:
            for part in text_slices(batch):
                ids, first = encoder.encode(part.column("text"))
                ids = np.insert(ids, first[1:], END_ID).astype("<u4")
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                cuts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                offsets = np.concatenate((first[doc] + start, first[-1:])) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(np.minimum(sizes[doc] - start, capacity)),
                        pa.Array.from_buffers(
                            pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
                        ),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most `capacity` ids.

    A document is its text's ids (null text: none) and a closing id 0, so every
    row gives at least one piece. Returns doc_id, piece (from 0), start (ids of
    the document before it), length and ids (little-endian 32-bit integers).
    """
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _pieces(tokenizer, capacity), _PIECES)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and each row's number among the task's rows of the same length."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = np.asarray(batch.column("length"))
        number = np.empty(len(lengths), dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        kinds, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        for length, low, count in zip(kinds.tolist(), first.tolist(), counts.tolist()):
            number[order[low : low + count]] = np.arange(count) + seen.get(length, 0)
            seen[length] = seen.get(length, 0) + count
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(lengths), task), pa.int64()), pa.array(number)],
            names=["row", "length", "task", "number"],
        )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with a place for each row in as few sequences of `capacity` as the plan finds.

    `pieces` needs length (1 to `capacity`, not null); all columns are kept, and
    sequence_id and offset (gapless from 0 within a sequence) are added. Only the histogram of
    lengths, at most `capacity` numbers, comes to the driver; rows find their
    place from their number among the rows of the same length, counted per task
    first. An empty table gives an empty result.
    """
    rows = saved(pieces.withColumn("_row", F.monotonically_increasing_id()))
    lengths = rows.select(F.col("_row").alias("row"), F.col("length").cast("long").alias("length"))
    numbered = saved(map_arrow(lengths, _numbered, "row long, length long, task long, number long"))
    counts = numbered.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.selectExpr("length", "task", "sum(n) over (partition by length order by task) - n as before")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    layout = plan_layout(histogram, capacity)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = layout.place(np.asarray(batch.column("length")), np.asarray(batch.column("number")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sequence), pa.array(offset)], names=["_row", "sequence_id", "offset"]
            )

    number = (F.col("before") + F.col("number")).alias("number")
    places = map_arrow(
        numbered.join(before, ["length", "task"]).select("row", "length", number), placed, "_row long, sequence_id long, offset long"
    )
    return rows.join(places.hint("merge"), "_row").drop("_row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
