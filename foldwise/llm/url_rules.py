"""URL filtering against a list of canonical hosts and paths, with DataFrame functions only.

A blocked Bloom filter of the list lets few keys pass; an exact hash join with
the list then removes the false ones. The filter is one 64-bit word per block,
so that a key costs one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import read_table

#: At most this many words of 64 bits make up the filter, which bounds what is broadcast to 64 MB.
MAX_BLOCKS = 1 << 22

#: verdict, host, path
DEFAULT_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case text after the first `://` up to `/`, `?` or `#`; empty for null and for other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _mask(host: Column, path: Column) -> Column:
    """Four bits of a 64-bit word."""
    bits = F.xxhash64(path, host)
    picked = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]
    return reduce(lambda a, b: a.bitwiseOR(b), picked)


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of (host, path): block and its bits, for blocks that have any."""
    return listed.groupBy(_block(F.col("host"), F.col("path"), blocks).alias("block")).agg(
        F.bit_or(_mask(F.col("host"), F.col("path"))).alias("bits")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict of its url.

    `rules` has verdict, host and path. A rule fits its host and all
    subdomains, if the url's path starts with the rule's path; the longest
    rule wins, then the one with the longer host, then `block` before `allow`. Where none fits, rule is null
    and the verdict is `default`. Null urls and urls without `://` have an
    empty host and path and fit no rule. Columns of `pages` with the names of
    the new ones are replaced; repeated rows stay.
    """
    rules = rules.where("host != '' and path is not null").select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    shapes = shapes.groupBy("labels", "chars").agg(F.count("*").alias("n")).collect()
    named = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    if not shapes:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    blocks = min(MAX_BLOCKS, max(64, sum(x.n for x in shapes) // 4))
    keys = F.array(
        *(
            F.struct(F.substring_index("host", ".", -x.labels).alias("host"), F.substring("path", 1, x.chars).alias("path"))
            for x in shapes
        )
    )
    urls = named.select("host", "path").where("host != ''").distinct()
    probes = urls.select(F.col("host").alias("url_host"), F.col("path").alias("url_path"), F.inline(F.array_distinct(keys)))
    probes = probes.withColumns(
        {"block": _block(F.col("host"), F.col("path"), blocks), "mask": _mask(F.col("host"), F.col("path"))}
    )
    possible = probes.join(F.broadcast(bloom_blocks(rules, blocks)), "block").where("bits & mask = mask")
    rule = F.struct(F.length(F.concat("host", "path")), F.length("host"), F.concat("host", "path").alias("rule"), "verdict")
    best = (
        possible.join(rules, ["host", "path"])
        .groupBy("url_host", "url_path")
        .agg(F.max(rule).alias("best"))
        .select(F.col("url_host").alias("host"), F.col("url_path").alias("path"), "best.rule", "best.verdict")
    )
    return named.join(best, ["host", "path"], "left").select(
        *pages.drop("host", "path", "rule", "verdict").columns, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
