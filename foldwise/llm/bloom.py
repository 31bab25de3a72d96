"""A Bloom filter of 64-bit values that Python workers can ask before anything is shuffled.

It takes 2 MB however many values it holds. Beyond some millions it lets more
others pass; callers follow it with an exact join, so their results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.words import mix
from foldwise.llm.workers import map_arrow

FILTER_WORDS = 1 << 18


def _bits(values: np.ndarray) -> np.ndarray:
    """Three bits of a 64-bit word for each value."""
    draws, one, six = mix(values ^ np.uint64(0xA0761D6478BD642F)), np.uint64(1), np.uint64(63)
    return (one << (draws & six)) | (one << ((draws >> np.uint64(6)) & six)) | (one << ((draws >> np.uint64(12)) & six))


def _place(values: np.ndarray) -> np.ndarray:
    return (mix(values) % np.uint64(FILTER_WORDS)).astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.asarray(batch.column(0)).view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(_place(values)), pa.array(_bits(values).view(np.int64))], names=["place", "bits"])


def bloom_filter(values: DataFrame) -> np.ndarray:
    """Filter of the only column of `values`, a long without nulls."""
    table = np.zeros(FILTER_WORDS, dtype=np.uint64)
    filled = map_arrow(values, _rows, "place long, bits long").groupBy("place").agg({"bits": "bit_or"}).toPandas().to_numpy(np.int64)
    table[filled[:, 0]] = filled[:, 1].view(np.uint64)
    return table


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in the filter; false only for values that are not."""
    bits = _bits(values)
    return table[_place(values)] & bits == bits


def possible_rows(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of `df` whose long `column` may be among the only column of `wanted`; the others never leave their task.

    `column` must hold no nulls. An exact join has to follow.
    """
    table = df.sparkSession.sparkContext.broadcast(bloom_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(column)).view(np.uint64)
            yield batch.filter(pa.array(may_hold(table.value, values)))

    return map_arrow(df, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
