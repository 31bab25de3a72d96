"""Near-duplicate documents by circulant MinHash.

A first permutation scatters a text's shingles over a circle; a second one,
shifted by one place for each signature coordinate, ranks them. Two
permutations thus give every coordinate. Bands of the signature form buckets.
A bucket's members are first compared with a few hubs, which gathers most
groups at a cost in proportion to their size. Members of a bucket that are then
still in different groups are compared with each other, in blocks. All
comparisons use the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from foldwise.llm.bloom import bloom_filter, may_hold
from foldwise.llm.components import connected_components
from foldwise.llm.scratch import saved
from foldwise.llm.workers import map_arrow
from foldwise.llm.words import NOT_SPACE, mix, shingles, split_words, text_slices
from foldwise.sources.tables import read_table

BANDS = 32
BAND_ROWS = 4

#: Shingles on either side of a comparison of many documents with many.
BLOCK_SHINGLES = 1 << 17

_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def signature(items: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash of one set of 64-bit items.

    The circle has 2**64 places, so sets of any size leave it almost empty.
    """
    places = mix(items ^ np.uint64(0x5851F42D4C957F2D))
    shifts = np.arange(coordinates, dtype=np.uint64)
    least = np.full(coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(places), 256):
        least = np.minimum(least, mix(places[at : at + 256, None] + shifts).min(axis=0))
    return least


def _band_keys(sign: np.ndarray) -> np.ndarray:
    """Keys of all bands, and of all pairs of neighbouring bands.

    The pairs split a large group of copies into small buckets of its most
    similar members, whose hubs are near enough to link those at the group's edge.
    """
    rows = sign.reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    pairs = mix(keys * np.uint64(0x9E3779B97F4A7C15) + np.roll(keys, 1))
    return np.concatenate((keys, pairs)).view(np.int64)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, first = shingles(split_words(texts, NOT_SPACE), width)
    return [np.unique(hashes[low:high]) for low, high in zip(first, first[1:])]


def _sets_of(wanted, width: int):
    """Full shingle sets of the documents whose ids may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, np.asarray(batch.column("doc_id")).view(np.uint64))))
            for part in text_slices(batch):
                sets = [x.tobytes() for x in _shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = _shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                        pa.array([_band_keys(signature(x)) if len(x) else None for x in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return run


@F.pandas_udf(LongType())
def shared_items(left: pd.Series, right: pd.Series) -> pd.Series:
    """Size of the intersection of two sorted sets of 64-bit items."""
    return pd.Series(
        [
            len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            for a, b in zip(left, right)
        ],
        dtype="int64",
    )


def _buckets(sketches: DataFrame) -> DataFrame:
    """doc_id, bucket and its size for every bucket of several documents."""
    rows = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return saved(rows.join(sizes, "bucket"))


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (doc_id, hub) of different texts that share a bucket.

    The hubs of a bucket are the member that meets most others over all its
    bands, and two that are the same for many buckets. A group of copies thus
    gives pairs in proportion to its size, and members of a group are closest
    to its centre.
    """
    met = buckets.groupBy("doc_id").agg(F.sum("size").alias("met"))
    hubs = (
        buckets.join(met, "doc_id")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("met", "doc_id"))["doc_id"].alias("centre"),
            F.max(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("second"),
            F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("third"),
        )
        .select("bucket", F.explode(F.array_distinct(F.array("centre", "second", "third"))).alias("hub"))
    )
    return (
        buckets.join(hubs, "bucket")
        .where("doc_id != hub")
        .select(F.least("doc_id", "hub").alias("doc_id"), F.greatest("doc_id", "hub").alias("hub"))
        .distinct()
    )


def _overlaps(sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Sizes of the intersections of each of the first `n_left` sets with each of the others."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, item = owner[shared[item]], (np.cumsum(shared) - 1)[item[shared[item]]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    total = np.zeros((n_left, len(sets) - n_left), dtype=np.int64)
    for low in range(0, int(shared.sum()), 4096):
        at = slice(*np.searchsorted(item, (low, low + 4096)))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[at], item[at] - low] = 1
        total += (holds[:n_left] @ holds[n_left:].T).astype(np.int64)
    return total


def _joined_groups(percent: int):
    """Links (group, other) between the groups of two blocks, no more than there are groups."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        side, group = np.asarray(block.column("block")), np.asarray(block.column("group"))
        left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        links: list[tuple[int, int]] = []
        if len(np.unique(group)) > 1:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            shared = _overlaps([sets[i] for i in (*left, *right)], len(left))
            alike = 100 * shared >= percent * (sizes[left][:, None] + sizes[right][None, :] - shared)
            a, b = np.nonzero(alike & (group[left][:, None] != group[right][None, :]))
            names, ends = np.unique(np.concatenate((group[left][a], group[right][b])), return_inverse=True)
            a, b = ends[: len(a)], ends[len(a) :]
            least = np.arange(len(names))
            while (least[a] != least[b]).any():
                low = np.minimum(least[a], least[b])
                np.minimum.at(least, a, low)
                np.minimum.at(least, b, low)
            links = [(int(x), int(y)) for x, y in zip(names, names[least]) if x != y]
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["group", "other"])

    return run


def _remaining_links(buckets: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (group, other) between groups whose members share a bucket.

    `found` has the groups so far. Documents that are tied by such buckets form
    a region. Its largest group needs no comparison within itself, so only the
    other documents are compared with all.
    """
    grouped = buckets.join(found, buckets.doc_id == found.node, "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = (
        grouped.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("doc_id").alias("first"))
        .where("low < high")
        .select("bucket", "first")
    )
    tied = saved(grouped.join(mixed, "bucket").select("doc_id", "group", "first").distinct())
    regions = connected_components(tied, "doc_id", "first").toDF("doc_id", "region")
    open_docs = saved(
        tied.select("doc_id", "group").distinct().join(regions, "doc_id").join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    weights = open_docs.groupBy("region", "group").agg(F.sum("n_shingles").alias("weight"))
    weights = weights.groupBy("region").agg(
        F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("weight")
    )
    blocks = weights.select(
        "region",
        F.col("main.group").alias("main"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES).alias("n_rest"),
        F.ceil(F.col("main.weight") / BLOCK_SHINGLES).alias("n_main"),
    )
    in_main, draw = F.col("group") == F.col("main"), F.xxhash64("doc_id")
    placed = (
        open_docs.join(blocks, "region")
        .withColumn("block", F.when(in_main, F.col("n_rest") + F.pmod(draw, "n_main")).otherwise(F.pmod(draw, "n_rest")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_rest") + F.when(in_main, 0).otherwise(F.col("n_main")) - 1)))
        .select("doc_id", "region", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        placed.join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("region", "low", "high")
        .applyInArrow(_joined_groups(percent), "group long, other long")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` % or more.

    `docs` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id reachable
    by links, itself included) and kept (doc_id = component_id). A text with
    fewer words than `width` has its whole sequence as its only shingle. A
    null or blank text has no shingle and no links. Rows without a doc_id have
    no links and null results; repeated rows appear as often as they come.
    """
    sketches = saved(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _sketches(width), _SKETCH))
    usable = sketches.where("set_key is not null and doc_id is not null")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = saved(usable.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id").distinct())
    firsts = members.where("doc_id = class_id").select("doc_id")
    different = usable.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = _buckets(different.select("doc_id", "bands"))
    pairs = saved(_hub_pairs(buckets))
    wanted = bloom_filter(pairs.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")).distinct())
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sets = map_arrow(named, _sets_of(wanted, width), "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    sets = saved(sets.withColumn("n_shingles", (F.length("shingles") / 8).cast("long")))
    right = sets.select(F.col("doc_id").alias("hub"), F.col("n_shingles").alias("n_hub"), F.col("shingles").alias("hub_shingles"))
    shared = shared_items("shingles", "hub_shingles")
    links = (
        pairs.join(sets, "doc_id")
        .join(right, "hub")
        .where(f"100 * least(n_shingles, n_hub) >= {int(percent)} * greatest(n_shingles, n_hub)")
        .select("doc_id", "hub", "n_shingles", "n_hub", shared.alias("shared"))
        .where(f"100 * shared >= {int(percent)} * (n_shingles + n_hub - shared)")
    )
    found = connected_components(links, "doc_id", "hub")
    joined = connected_components(_remaining_links(buckets, found, sets, int(percent)), "group", "other").toDF("group", "joined")
    component = (
        members.join(found, members.class_id == found.node, "left")
        .select("doc_id", F.coalesce("component", "class_id").alias("group"))
        .join(joined, "group", "left")
        .select("doc_id", F.coalesce("joined", "group").alias("component_id"))
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(component.dropDuplicates(["doc_id"]), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near duplicates, in its own columns.

    The document with the smallest doc_id stays. Repeated rows of one doc_id
    count as copies, so one of them stays. Rows without a doc_id all stay.
    """
    gone = saved(near_duplicates(docs, width, percent).groupBy("doc_id").agg(F.count("*").alias("times"), F.min("kept").alias("kept")))
    rest = docs.join(gone.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if gone.where("doc_id is not null and times > 1").isEmpty():
        return rest
    return rest.where("doc_id is null").unionAll(rest.where("doc_id is not null").dropDuplicates(["doc_id"]))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on sets of four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
