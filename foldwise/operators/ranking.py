"""Exact running totals and ranks without a single-partition window.

A window `partitionBy(group).orderBy(score)` sends a whole group to one task;
with a fold of billions of rows that task never finishes. Here rows are first
placed in buckets that follow the order key, bucket totals are accumulated (a
few thousand rows per group), and the window then runs inside (group, bucket)
only. Rows with equal order keys always share a
bucket, so every result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


#: Ranges per group are cut twice, into so many parts each time.
PARTS = 32


def range_number(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """`df` with the number of the range that `value` falls into, out of up to 1024 of about equal size per group.

    The cuts are approximate quantiles of the group's own values, so scores
    crowded near 1 and ids that begin at a billion are spread as evenly as any
    others. A range number never falls as the value grows, and equal values
    share one. NULL comes first.
    """
    shares = [i / PARTS**2 for i in range(1, PARTS**2)]
    keys = groups or ["_all"]
    df = df if groups else df.withColumn("_all", F.lit(0))
    cuts = df.groupBy(*keys).agg(F.percentile_approx(value, shares, 10 * PARTS**2).alias("_cuts"))
    cuts = cuts.withColumn("_firsts", F.filter("_cuts", lambda _, i: (i + 1) % PARTS == 0))
    with_cuts = _null_safe_join(df, cuts, keys)

    def below(points: Column) -> Column:
        return F.size(F.filter(points, lambda cut: cut < F.col(value)))

    part = with_cuts.withColumn("_part", F.coalesce(below(F.col("_firsts")), F.lit(0)) * PARTS)
    rest = F.slice("_cuts", F.col("_part") + 1, F.lit(PARTS - 1))
    return part.withColumn(BUCKET, F.col("_part") + F.greatest(below(rest), F.lit(0))).drop("_cuts", "_firsts", "_part", "_all")


def long_bucket(c, shift: int = 40) -> Column:
    """Monotone bucket of a non-negative long (such as a 52-bit draw)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.shiftright(c, shift)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on `keys` where NULL matches NULL (group keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _window(groups):
    return Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))


def running_totals(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    values: list[str],
    bucket: Column | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """Add `<v><suffix>`: per group, the sum of v over rows strictly earlier
    in `order`.

    `df` must be unique on groups + order (aggregate ties first). A `bucket`
    may be given for values known to be spread evenly, such as random draws;
    it must be monotone non-decreasing in `order`. Otherwise rows are put in
    ranges chosen from the first column of `order`.
    """
    b = range_number(df, groups, order[0]) if bucket is None else df.withColumn(BUCKET, bucket)
    totals = b.groupBy(*groups, BUCKET).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    wb = _window(groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        BUCKET,
        *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    joined = _null_safe_join(b, offsets, [*groups, BUCKET])
    wr = Window.partitionBy(*groups, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[c for c in b.columns],
        *[
            (F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(wr), F.lit(0))).alias(f"{v}{suffix}")
            for v in values
        ],
    )
    return out.drop(BUCKET)


def average_rank(
    df: DataFrame,
    groups: list[str],
    value: str,
    out: str = "rank",
) -> DataFrame:
    """Add `out`: the 1-based rank of `value` within its group, ties sharing
    their mean rank. `value` must be finite (filter first)."""
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = running_totals(counts, groups, [value], ["_n"])
    counts = counts.select(
        *groups,
        value,
        (F.col("_n_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias(out),
    )
    return _null_safe_join(df, counts, [*groups, value])


def row_rank(df: DataFrame, groups: list[str], order: list[str], bucket: Column | None = None, out: str = "rank") -> DataFrame:
    """Add `out`: the 0-based position of each row within its group by
    `order`, which must be unique within the group."""
    with_one = df.withColumn("_one", F.lit(1))
    ranked = running_totals(with_one, groups, order, ["_one"], bucket)
    return ranked.withColumnRenamed("_one_before", out).drop("_one")
