"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise import spec

INF = float("inf")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num_missing(c) -> Column:
    """A numeric cell is missing when NULL or NaN (infinity is a value)."""
    c = _c(c)
    return c.isNull() | F.isnan(c)


def num_observed(c) -> Column:
    return ~num_missing(c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that aggregates skip it as pandas does."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def is_finite(c) -> Column:
    """True for a value that is not NULL, NaN or infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    c = _c(c)
    return F.when(is_finite(c), c)


def cat_missing(c) -> Column:
    """A categorical cell is missing when NULL or exactly an NA token."""
    c = _c(c)
    return c.isNull() | c.isin(spec.NA_TOKENS)


def fill_categorical(c) -> Column:
    """Missing categoricals become the __MISSING__ token; other text is kept exactly."""
    c = _c(c)
    return F.when(cat_missing(c), F.lit(spec.MISSING_TOKEN)).otherwise(c)


def is_missing(name: str) -> Column:
    """Missing test for a raw column by its type in the spec."""
    if name in spec.RAW_CATEGORICAL:
        return cat_missing(name)
    return num_missing(name)


def safe_divide(num, den, eps: float = 1e-12) -> Column:
    """IEEE quotient, NULL when a side is missing or |den| < eps; a NaN result is NULL."""
    num, den = _c(num), _c(den)
    ok = num_observed(num) & num_observed(den) & (F.abs(den) >= F.lit(eps))
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return F.when(ok & ~F.isnan(q), q)


def draw(seed, tag: str, key) -> Column:
    """Deterministic 52-bit random integer from md5('seed:tag:key').

    Unlike rand() it depends only on its arguments, never on partitioning or
    row order, so reruns and recomputed partitions give the same value.
    """
    seed = F.lit(seed) if not isinstance(seed, Column) else seed
    s = F.concat_ws(":", seed.cast("string"), F.lit(tag), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(s), 1, 13), 16, 10).cast("long")


def uniform(seed, tag: str, key) -> Column:
    """Uniform value in [0, 1) derived from draw()."""
    return draw(seed, tag, key).cast("double") / F.lit(float(2**52))


def bits_string(flags: list[Column]) -> Column:
    """Concatenate boolean columns into a '0'/'1' string, first column leftmost."""
    return F.concat(*[F.when(f, F.lit("1")).otherwise(F.lit("0")) for f in flags])


def bits_int(flags: list[Column]) -> Column:
    """Pack boolean columns into an int, first column as the highest bit."""
    n = len(flags)
    total = F.lit(0)
    for i, f in enumerate(flags):
        total = total + F.when(f, F.lit(1 << (n - 1 - i))).otherwise(F.lit(0))
    return total.cast("int")


def bits_of(pattern: Column, n: int) -> Column:
    """Integer value of a '0'/'1' string of length n."""
    return F.conv(pattern, 2, 10).cast("int")
