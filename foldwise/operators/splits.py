"""Seeded stratified splits computed as ranks, not as in-memory shuffles.

Every random choice comes from draw(seed, tag, id), so an assignment depends
only on (seed, ids, labels) and never on row order, partitioning or a
recomputed partition after an executor loss. Ranks within a class come from
the bucketed running count, so no class ever lands in a single task.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import draw
from foldwise.operators.ranking import long_bucket, row_rank, running_totals


class SplitError(ValueError):
    """Raised when a split cannot be made from the given rows."""


def round_half_even(x: float) -> int:
    return int(Decimal(repr(float(x))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def class_counts(labels: DataFrame, groups: list[str] | None = None, label: str = spec.LABEL) -> dict:
    """{(group values..., label): count}; a tiny aggregate brought to the driver."""
    groups = groups or []
    rows = labels.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {tuple(r[g] for g in groups) + (r[label],): r["n"] for r in rows}


def stratified_quotas(counts: dict[int, int], size: int) -> dict[int, int]:
    """Largest-remainder split of `size` between classes in proportion to
    their counts; leftover units go to the largest remainders, ties to the
    smaller label."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (size * k) // n for c, k in counts.items()}
    rem = {c: (size * k) % n for c, k in counts.items()}
    left = size - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_folds(labels: DataFrame, k: int = 5, seeds=(42,), label: str = spec.LABEL) -> DataFrame:
    """(seed, id, label, fold): per seed and class, fold = rank by draw mod k.

    Within each seed and class the fold sizes differ by at most one. Refuses
    k < 2, fewer ids than k or a single class.
    """
    if k < 2:
        raise SplitError("need at least 2 folds")
    counts = class_counts(labels, label=label)
    n = sum(counts.values())
    if n < k:
        raise SplitError(f"{n} ids cannot fill {k} folds")
    if len([c for c, v in counts.items() if v > 0]) < 2:
        raise SplitError("stratified folds need two classes")
    seeded = labels.select(spec.ID, label).withColumn(
        "seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds]))
    )
    seeded = seeded.withColumn("_key", draw(F.col("seed"), "fold", F.col(spec.ID)))
    ranked = row_rank(seeded, ["seed", label], ["_key", spec.ID], long_bucket("_key"), "_rank")
    return ranked.select(
        F.col("seed").cast("int").alias("seed"),
        spec.ID,
        label,
        (F.col("_rank") % k).cast("int").alias("fold"),
    )


def sample_size(n: int, fraction: float) -> int:
    return round_half_even(fraction * n)


def stratified_sample(labels: DataFrame, fraction: float = 0.5, seed: int = 42, label: str = spec.LABEL) -> DataFrame:
    """Exact-size sample keeping class shares: rows ranked by draw within
    class and kept while the rank is below the class quota."""
    counts = {c[-1]: v for c, v in class_counts(labels, label=label).items()}
    n = sum(counts.values())
    size = sample_size(n, fraction)
    if size >= n:
        return labels.select(spec.ID, label)
    quotas = stratified_quotas(counts, size)
    keyed = labels.select(spec.ID, label).withColumn("_key", draw(F.lit(seed), "sample", F.col(spec.ID)))
    ranked = row_rank(keyed, [label], ["_key", spec.ID], long_bucket("_key"), "_rank")
    quota = F.coalesce(
        F.element_at(F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]), F.col(label)),
        F.lit(0),
    )
    return ranked.filter(F.col("_rank") < quota).select(spec.ID, label)


def holdout_sizes(counts: dict[int, int], fraction: float) -> tuple[dict[int, int], bool]:
    """Holdout size per class for one training part, and whether it is stratified.

    h = max(1, round(fraction * n)); stratified needs n >= 4 and two classes
    and keeps h <= n - 2; otherwise plain with h <= n - 1.
    """
    n = sum(counts.values())
    h = max(1, round_half_even(fraction * n))
    classes = [c for c, v in counts.items() if v > 0]
    if n >= 4 and len(classes) >= 2:
        h = min(h, n - 2)
        return stratified_quotas(counts, h), True
    return {None: min(h, max(n - 1, 0))}, False


def holdout_flags(
    rows: DataFrame, fraction: float = 0.1, seed: int = 42, group: str = "fold", label: str = spec.LABEL
) -> DataFrame:
    """Mark a stratified inner holdout inside each group of rows: one output
    row (group, id, label, holdout) per input row, repeats kept.

    Repeated rows of an id are collapsed to a multiplicity first; ids are
    ranked by draw within (group, class) with the running row count, and the
    first `quota` rows of that order form the holdout. Repeats of one id are
    emitted by a generator, never gathered.
    """
    spark = rows.sparkSession
    counts = class_counts(rows, [group], label)
    quota_rows = []
    for g in {key[0] for key in counts}:
        per = {key[1]: v for key, v in counts.items() if key[0] == g}
        quota, strat = holdout_sizes(per, fraction)
        for c, q in quota.items():
            quota_rows.append((g, c if strat else None, strat, int(q)))
    schema = f"{group} int, _class int, _strat boolean, _quota long"
    quotas = spark.createDataFrame(quota_rows, schema)
    multi = rows.groupBy(group, spec.ID, label).agg(F.count(F.lit(1)).alias("_m"))
    strat = quotas.select(group, "_strat").distinct()
    # One row per (group, class): bounded by folds x classes, so broadcast is safe.
    multi = multi.join(F.broadcast(strat), group, "left").withColumn(
        "_class", F.when(F.col("_strat"), F.col(label))
    )
    multi = multi.withColumn("_key", draw(F.lit(seed), "holdout", F.col(spec.ID)))
    ranked = running_totals(multi, [group, "_class"], ["_key", spec.ID], ["_m"], long_bucket("_key"))
    q = quotas.select(F.col(group).alias("_qg"), F.col("_class").alias("_qc"), "_quota")
    on = (F.col(group) == F.col("_qg")) & F.col("_class").eqNullSafe(F.col("_qc"))
    ranked = ranked.join(F.broadcast(q), on, "left")
    take = F.least(F.greatest(F.coalesce(F.col("_quota"), F.lit(0)) - F.col("_m_before"), F.lit(0)), F.col("_m"))
    out = ranked.select(group, spec.ID, label, take.alias("_take"), "_m").withColumn(
        "_i", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int")))
    )
    return out.select(group, spec.ID, label, (F.col("_i") <= F.col("_take")).alias("holdout"))
