"""Documents that hold benchmark texts, found by greedy string tiling.

Shared runs of five words propose pairs of a document and a benchmark item. The
item is then tiled with the longest matches that do not overlap, found by
running Karp-Rabin hashes. Since tiles may stand in any order, a passage whose
sentences were moved is still covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.bloom import bloom_filter, may_hold
from foldwise.llm.scratch import saved
from foldwise.llm.words import shingles, split_words, text_slices
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

#: Words of the shortest tile and of a seed.
TILE_WORDS = 5
#: Items of so many words are searched for as a whole; shorter ones only as whole texts.
SHORT_ITEM = 4
#: Share of an item's words that tiles must cover.
COVERAGE = 0.8

_MODULUS = (1 << 61) - 1
_BREAK = 0


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            seeds, first = shingles(words, TILE_WORDS)
            rows = [
                (words.hashes[a:b].tobytes(), seeds[c:d].view(np.int64))
                for a, b, c, d in zip(words.first, words.first[1:], first, first[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), pa.array([x for x, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.list_(pa.int64()))],
                names=["item_id", "item_words", "seeds"],
            )


def _shared_runs(shared, widths: list[int]):
    """Of each document, the words that lie in possible seeds, in runs set apart by a break, and those seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                docs, begins, ends, seeds = [], [], [], []
                for width in widths:
                    runs, first = shingles(words, width)
                    hits = np.flatnonzero(may_hold(table, runs))
                    doc = np.searchsorted(first, hits, side="right") - 1
                    begin = hits - first[doc] + words.first[doc]
                    docs.append(doc), begins.append(begin), seeds.append(runs[hits])
                    ends.append(np.minimum(begin + width, words.first[doc + 1]))
                doc, begin, end, seed = (np.concatenate(x) for x in (docs, begins, ends, seeds))
                order = np.argsort(begin, kind="stable")
                doc, begin, end, seed = doc[order], begin[order], end[order], seed[order]
                found = []
                for own in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1) if len(doc) else ():
                    reach = np.maximum.accumulate(end[own])
                    gap = np.flatnonzero(begin[own][1:] > reach[:-1]) + 1
                    runs = [
                        words.hashes[low:high].tobytes()
                        for low, high in zip(begin[own][np.concatenate(([0], gap))], reach[np.concatenate((gap - 1, [-1]))])
                    ]
                    found.append((doc[own[0]], np.uint64(_BREAK).tobytes().join(runs), np.unique(seed[own]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array([i for i, _, _ in found], pa.int64())),
                        pa.array([x for _, x, _ in found], pa.binary()),
                        pa.array([x for _, _, x in found], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "doc_words", "seeds"],
                )

    return run


def _windows(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Running Karp-Rabin hash of every window of `size` free words."""
    top = pow(31, size - 1, _MODULUS)
    value = length = 0
    for at, word in enumerate(words):
        if not free[at]:
            value = length = 0
            continue
        if length == size:
            value = (value - words[at - size] * top) % _MODULUS
        else:
            length += 1
        value = (value * 31 + word) % _MODULUS
        if length == size:
            yield at + 1 - size, value


def _matches(
    item: list[int], text: list[int], free_item: list[bool], free_text: list[bool], size: int
) -> Iterator[tuple[int, int]]:
    """Places in item and text where the same `size` free words stand."""
    places: dict[int, list[int]] = {}
    for at, value in _windows(text, free_text, size):
        places.setdefault(value, []).append(at)
    for at, value in _windows(item, free_item, size) if places else ():
        for other in places.get(value, ()):
            if item[at : at + size] == text[other : other + size]:
                yield at, other


def greedy_tiles(item: list[int], text: list[int], shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in text, words), longest first; no word lies in two tiles."""
    free_item, free_text = [True] * len(item), [word != _BREAK for word in text]
    tiles = []
    shortest = max(1, min(shortest, len(item)))
    size = min(len(item), len(text))
    while True:
        low, high = shortest - 1, size
        while low < high:  # the longest match left; a shorter one always exists where a longer one does
            size = (low + high + 1) // 2
            if next(_matches(item, text, free_item, free_text, size), None):
                low = size
            else:
                high = size - 1
        if low < shortest:
            return tiles
        size = low
        for at, other in list(_matches(item, text, free_item.copy(), free_text.copy(), size)):
            if all(free_item[at : at + size]) and all(free_text[other : other + size]):
                tiles.append((at, other, size))
                free_item[at : at + size] = free_text[other : other + size] = [False] * size


def _tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        covered, tiles = [], []
        for item, text in zip(batch.item_words, batch.doc_words):
            item = np.frombuffer(item, np.uint64).tolist()
            found = greedy_tiles(item, np.frombuffer(text, np.uint64).tolist())
            covered.append(sum(size for _, _, size in found) / len(item))
            tiles.append(len(found))
        yield batch[["doc_id", "item_id"]].assign(coverage=covered, n_tiles=tiles)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds for the most part.

    `docs` needs doc_id and text, `benchmark` item_id and text. Returns doc_id,
    item_id, coverage (share of the item's words that lie in tiles) and
    n_tiles, for pairs with at least `coverage`. An item of four words must
    stand in one piece; one with fewer words matches only a text that consists
    of the same words. Null and blank texts match nothing; repeated rows give
    one result.
    """
    items = saved(map_arrow(benchmark.select("item_id", "text"), _item_rows, "item_id long, item_words binary, seeds array<long>"))
    item_seeds = saved(items.select("item_id", F.explode("seeds").alias("seed")).groupBy("item_id", "seed").agg(F.count("*").alias("places")))
    sizes = items.select("item_id", (F.length("item_words") / 8).alias("n_words")).distinct()
    short = [SHORT_ITEM] if sizes.where(F.col("n_words") == SHORT_ITEM).limit(1).count() else []
    shared = docs.sparkSession.sparkContext.broadcast(bloom_filter(item_seeds.select("seed")))
    found = saved(
        map_arrow(
            docs.select(F.col("doc_id").cast("long"), "text"), _shared_runs(shared, [*short, TILE_WORDS]), "doc_id long, doc_words binary, seeds array<long>"
        )
    )
    # Every covered word of an item lies in a place whose seed the document has.
    pairs = (
        found.select("doc_id", F.explode("seeds").alias("seed"))
        .distinct()
        .join(item_seeds, "seed")
        .groupBy("doc_id", "item_id")
        .agg(F.sum("places").alias("places"))
        .join(sizes, "item_id")
        .where(F.col("places") * TILE_WORDS >= F.col("n_words") * coverage)
        .select("doc_id", "item_id")
    )
    rows = pairs.join(found.drop("seeds"), "doc_id").join(items.drop("seeds"), "item_id")
    tiled = rows.mapInPandas(_tile, "doc_id long, item_id long, coverage double, n_tiles int")
    return tiled.where(F.col("coverage") >= coverage).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("n_tiles").alias("n_tiles")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """`docs` without those that hold a benchmark item. Rows without a doc_id stay."""
    gone = saved(contaminated(docs, benchmark, coverage).select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, in any order of its passages."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
