"""Missingness augmentation: test-like masks applied to training rows.

Patterns are 5-character strings over core5 ('1' = observed). All random
choices are hash draws keyed by (seed, purpose, fold, row), so a copy or a
mask is the same whatever the partitioning, and recomputed partitions after
an executor loss reproduce it exactly.

Weighted choices use a small cumulative-probability table per fold (at most
31 incomplete patterns per fold), joined by fold and filtered on the range
[cum_lo, cum_hi) that holds the row's uniform draw.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import bits_string, num_observed, uniform
from foldwise.operators.ranking import long_bucket, row_rank

COMPLETE = "1" * len(spec.CORE5)
N_CORE = len(spec.CORE5)


def core_pattern() -> Column:
    return bits_string([num_observed(c) for c in spec.CORE5])


def pattern_bits(pattern: Column) -> Column:
    return F.conv(pattern, 2, 10).cast("int")


def zeros(pattern: Column) -> Column:
    return F.length(pattern) - F.length(F.regexp_replace(pattern, "0", ""))


def cumulative(table: DataFrame, groups: list[str], prob: str = "probability", order: str = "pattern") -> DataFrame:
    """Add cum_lo and cum_hi: cumulative probability ranges per group in `order`.

    The tables passed here are tiny (patterns per fold), so a window per group is fine.
    """
    w = Window.partitionBy(*groups).orderBy(order) if groups else Window.orderBy(order)
    hi = F.sum(prob).over(w.rowsBetween(Window.unboundedPreceding, 0))
    # Each range begins exactly where the one before it ends.
    return table.withColumn("cum_hi", hi).withColumn("cum_lo", F.lag("cum_hi", 1, 0.0).over(w))


def pick_by_probability(rows: DataFrame, table: DataFrame, groups: list[str], u: Column, out: str = "pattern") -> DataFrame:
    """Attach `out` from `table` (groups, pattern, cum_lo, cum_hi) where the
    uniform draw u, scaled to the group's total, falls in [cum_lo, cum_hi)."""
    if not groups:
        rows, table, groups = rows.withColumn("_g", F.lit(0)), table.withColumn("_g", F.lit(0)), ["_g"]
    table = table.filter(F.col("cum_hi") > F.col("cum_lo"))
    last = table.groupBy(*groups).agg(F.max("cum_hi").alias("_top"))
    t = table.join(last, groups).select(*groups, F.col("pattern").alias(out), "cum_lo", "cum_hi", "_top")
    v = u * F.col("_top")
    # Ranges of positive width tile [0, top); the last one is closed so that
    # rounding at the top never drops a row. Exactly one range matches.
    cond = (v >= F.col("cum_lo")) & ((v < F.col("cum_hi")) | (F.col("cum_hi") >= F.col("_top")))
    # One row per (fold, pattern): a table of fixed small size, broadcast to every task.
    joined = rows.join(F.broadcast(t), groups, "inner")
    return joined.filter(cond).drop("cum_lo", "cum_hi", "_top", "_g")


def apply_mask(pattern: Column) -> dict[str, Column]:
    """Raw core5 values with the fields whose pattern bit is '0' set to NULL."""
    return {
        c: F.when(F.substring(pattern, i + 1, 1) == "1", F.col(c)) for i, c in enumerate(spec.CORE5)
    }


def index_rows(rows: DataFrame, groups: list[str], seed: int, tag: str, out: str = "_idx") -> DataFrame:
    """Number rows 0..m-1 within each group in a seeded random order (ids unique per group)."""
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), F.lit(tag), F.col(spec.ID)))
    keyed = keyed.withColumn("_ukey", F.col("_key").bitwiseAND(F.lit((1 << 62) - 1)))
    return row_rank(keyed, groups, ["_ukey", spec.ID], long_bucket("_ukey", 50), out).drop("_key", "_ukey")


def random_subset(candidates: Column, k: Column, seed: int, tag: str, row_key: Column) -> Column:
    """k elements of an int array chosen by hash keys (sorted by key, then take k)."""
    keyed = F.transform(
        candidates, lambda i: F.struct(F.xxhash64(F.lit(seed), F.lit(tag), row_key, i).alias("k"), i.alias("i"))
    )
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda s: s["i"])


def balanced_subset(candidates: Column, k: Column, times: Callable[[Column], Column], seed: int, tag: str, row_key: Column) -> Column:
    """k elements of an int array, drawn one after the other with weights 1 / (1 + times(element)).

    Waiting times with these weights as rates come in the order of such draws.
    """

    def waiting(i: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(tag), row_key, i), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(chance) * (times(i) + 1)).alias("wait"), i.alias("i"))

    return F.array_sort(F.transform(F.slice(F.array_sort(F.transform(candidates, waiting)), 1, k), lambda s: s["i"]))


def hidden_string(hidden: Column) -> Column:
    """5-character string with '1' at the hidden field positions (0-based ints)."""
    return F.concat(*[F.when(F.array_contains(hidden, F.lit(i)), F.lit("1")).otherwise(F.lit("0")) for i in range(N_CORE)])


def draw_hidden(rows: DataFrame, dist: DataFrame | None, seed: int, tag: str, key: Column, max_hidden: int = 3) -> DataFrame:
    """Add `hidden` (array of field positions) for rows with an observed core5 field.

    A pattern is drawn from `dist` (pattern, cum_lo, cum_hi, no groups); the
    observed fields it marks missing are hidden; if none, 1..3 random observed
    fields; never more than max_hidden.
    """
    obs = F.filter(F.sequence(F.lit(0), F.lit(N_CORE - 1)), lambda i: F.element_at(F.col("_obs_flags"), i + 1))
    r = rows.withColumn("_obs_flags", F.array(*[num_observed(c) for c in spec.CORE5])).withColumn("_obs", obs)
    r = r.filter(F.size("_obs") > 0)
    r = pick_by_probability(r, dist, [], uniform(seed, f"{tag}:pattern", key), "_pattern")
    cand = F.filter(F.col("_obs"), lambda i: F.substring(F.col("_pattern"), i + 1, 1) == F.lit("0"))
    n_random = (
        F.lit(1)
        + F.floor(uniform(seed, f"{tag}:count", key) * F.least(F.lit(max_hidden), F.size("_obs"))).cast("int")
    )
    chosen = F.when(
        F.size(cand) == 0, random_subset(F.col("_obs"), n_random, seed, f"{tag}:fallback", key)
    ).otherwise(random_subset(cand, F.least(F.size(cand), F.lit(max_hidden)), seed, f"{tag}:cap", key))
    return r.withColumn("hidden", F.array_sort(chosen)).drop("_obs_flags", "_pattern")
