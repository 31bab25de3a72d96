"""How the wording of a corpus differs between its sources, language by language.

Only terms that occur in enough documents of a language are compared. A term's
frequency in a source or language is smoothed, scaled to a billion and rounded
down, so that every figure is an exact whole number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.scratch import saved
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

#: Documents of a language in which a term must occur.
LEAST_DOCS = 30
#: Terms reported for each source.
TOP_TERMS = 50
SCALE = 1_000_000_000
#: Added to every term's count.
PSEUDO_COUNT = 5

#: Distinct terms counted in a task before their counts are passed on.
HELD_TERMS = 300_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_COUNTS = "lang string, source string, term string, count long, n_docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms and of documents with them, per language and source, for some documents at a time."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, in_docs) in counts.items():
            columns = [pa.array([x] * len(total), pa.string()) for x in (lang, source)]
            columns.append(pa.array(total.keys(), pa.binary()).cast(pa.string()))
            columns += [pa.array(total.values(), pa.int64()), pa.array([in_docs[x] for x in total], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "n_docs"])
        counts.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            total, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = _TERM.findall(text.as_py().lower())  # lower-cases nothing but A-Z in bytes
            total.update(terms)
            in_docs.update(set(terms))
        if sum(len(total) for total, _ in counts.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and the number of documents with the term.

    Terms are runs of ASCII letters and characters beyond ASCII; only A-Z is lower-cased.
    """
    rows = map_arrow(docs.select("lang", "source", "text"), _count_terms, _COUNTS)
    return rows.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))


def _frequency(count: str, total: str):
    """The smoothed frequency of a term, from its count and the count of all `n_terms` terms."""
    return F.expr(
        f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + {PSEUDO_COUNT} as decimal(20, 0)))"
        f" div cast({total} + {PSEUDO_COUNT} * n_terms as decimal(20, 0))"
    )


def _top_terms(counts: DataFrame, top: int) -> DataFrame:
    """Each source's terms that are furthest above their frequency in the language.

    Terms with the same count in the source and in the language form one cell
    and share one value. Ranking cells by the number of terms in them finds
    those that reach the top, and only their terms are put in order.
    """
    group = ["lang", "source"]
    cells = (
        counts.groupBy(*group, "count", "lang_count", "total", "lang_total", "n_terms")
        .agg(F.count("*").alias("size"))
        .withColumn("value", _frequency("count", "total") - _frequency("lang_count", "lang_total"))
        .where("value > 0")
    )
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    leading = cells.withColumn("place", F.rank().over(falling)).where(F.col("place") <= top)
    values = leading.groupBy(*group, "value").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("before", before).where(F.col("before") < top).select(*group, "value", "before")
    chosen = leading.join(reached, [*group, "value"]).select(*group, "count", "lang_count", "value", "before")
    named = counts.select(*group, "term", "count", "lang_count").join(chosen, [*group, "count", "lang_count"])
    place = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    ranked = named.withColumn("place", place).where(F.col("place") <= top)
    return ranked.select(
        *group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).cast("int").alias("rank")
    ).where(F.col("rank") <= top)


def _distances(sources):
    """Add up, over a task's terms, how far the frequencies of every two sources of a language lie apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = sources.value
        sums = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            ends = batch.column("places").value_lengths().to_numpy(zero_copy_only=False)
            term = np.repeat(np.arange(len(langs)), ends)
            place = batch.column("places").flatten().to_numpy(zero_copy_only=False)
            value = batch.column("frequencies").flatten().to_numpy(zero_copy_only=False)
            table_row = np.zeros(len(langs), dtype=np.int64)
            for lang in set(langs):
                own = langs == lang
                table_row[own] = np.arange(own.sum())
                table = np.tile(base[lang], (own.sum(), 1))
                cells = own[term]
                table[table_row[term[cells]], place[cells]] = value[cells]
                total = sums.setdefault(lang, np.zeros((len(base[lang]),) * 2, dtype=np.int64))
                for i in range(len(total)):
                    total[i] += np.abs(table - table[:, i : i + 1]).sum(axis=0)
        for lang, total in sums.items():
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row)), pa.array(np.full(len(row), i)), pa.array(np.arange(len(row))), pa.array(row)],
                    names=["lang", "left", "right", "value"],
                )

    return run


def _source_pairs(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """The distance between every two sources of a language, largest first for each source.

    The sources' numbers and their frequency of absent terms go to all tasks,
    and a task holds one matrix of sources per language. Both are smaller
    than the result, which has a row for every ordered pair.
    """
    numbered = saved(sources.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    base: dict[str, list[int]] = {}
    for row in numbered.where("n_terms > 0").orderBy("lang", "place").select("lang", _frequency("0", "total").alias("absent")).toLocalIterator():
        base.setdefault(row.lang, []).append(row.absent)
    shared = counts.sparkSession.sparkContext.broadcast({lang: np.array(x, dtype=np.int64) for lang, x in base.items()})
    terms = (
        counts.join(numbered.select("lang", "source", "place"), ["lang", "source"])
        .select("lang", "term", F.struct("place", _frequency("count", "total").alias("frequency")).alias("cell"))
        .groupBy("lang", "term")
        .agg(F.collect_list("cell").alias("cells"))
        .select("lang", F.col("cells.place").alias("places"), F.col("cells.frequency").alias("frequencies"))
    )
    sums = (
        map_arrow(terms, _distances(shared), "lang string, left long, right long, value long")
        .groupBy("lang", "left", "right")
        .agg(F.sum("value").alias("value"))
    )
    left, right = (numbered.select("lang", F.col("source").alias(name), F.col("place").alias(side)) for name, side in (("source", "left"), ("item", "right")))
    pairs = left.join(right, "lang").where("left != right").join(sums, ["lang", "left", "right"], "left")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn(
        "rank", F.row_number().over(order)
    )


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: the other sources by distance, and the terms it uses most above average.

    `docs` needs text, lang and source, null meaning ''. Every row is a
    document of its own. A term counts if it occurs in `least_docs` documents
    of its language. Returns lang, source, part, item, value and rank (from 1
    per source and part; equal values in the order of the items' UTF-8 bytes):

    - part `pair`: item is another source of the language, value the sum over
      all terms of the difference between both frequencies. All are returned;
      without any term the value is 0.
    - part `term`: item is a term of the source, value its frequency there
      less that in the language, if positive. The first `top` are returned.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    every = saved(term_counts(docs))
    kept = (
        every.groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= least_docs)
        .select("lang", "term", "lang_count")
    )
    counts = saved(every.join(kept, ["lang", "term"]))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = saved(
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
    )
    counts = counts.join(sources, ["lang", "source"])
    return _source_pairs(counts, sources).unionByName(_top_terms(counts, top))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and their most characteristic terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
