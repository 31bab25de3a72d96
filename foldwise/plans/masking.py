"""Missingness-augmentation jobs: pattern weights, donor rows, masked copies
and imputer training masks, all per fold in one job each.

Per-fold counts come from aggregating by each row's own fold and expanding
the small count table to the folds that row trains, so row-level data is
never copied k - 1 times except where rows themselves are the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions import features as fx
from foldwise.functions.columns import draw, uniform
from foldwise.operators import masking as mk
from foldwise.operators.encoders import ROW_FOLD, train_folds
from foldwise.operators.ranking import long_bucket, row_rank
from foldwise.operators.scalars import attach
from foldwise.operators.splits import round_half_even
from foldwise.plans.folds import kept_with_folds
from foldwise.plans.inputs import N_FOLDS, Tables
from foldwise.session import materialize

SEED = 42


class MaskingError(ValueError):
    """Raised when masks cannot be built from the given rows."""


def _train_pattern_counts(t: Tables, k: int, kept: DataFrame | None = None) -> DataFrame:
    """(fold, pattern, c): core5 patterns of each fold's kept training rows."""
    kept = _kept(t, kept).select(ROW_FOLD, mk.core_pattern().alias("pattern"))
    per = kept.groupBy(ROW_FOLD, "pattern").agg(F.count(F.lit(1)).alias("_c"))
    per = per.withColumn("fold", F.explode(train_folds(k)))
    return per.groupBy("fold", "pattern").agg(F.sum("_c").alias("c"))


def _kept(t: Tables, kept: DataFrame | None) -> DataFrame:
    """Kept train rows with their fold in _row_fold: given, or the saved run's folds (computed once)."""
    if kept is not None:
        return kept
    if "_kept_folds" not in t.__dict__:
        t.__dict__["_kept_folds"] = materialize(kept_with_folds(t))
    return t.__dict__["_kept_folds"]


def _memo(t: Tables, key, make):
    """Compute a small derived table once per Tables object and reuse it."""
    cache = t.__dict__.setdefault("_memo", {})
    if key not in cache:
        cache[key] = materialize(make())
    return cache[key]


def shift_weights(t: Tables, k: int = N_FOLDS, kept: DataFrame | None = None) -> DataFrame:
    """(fold, pattern, p_test, p_train, importance, probability) for incomplete test patterns."""
    return _memo(t, ("shift", k, kept), lambda: _shift_weights(t, k, kept))


def _shift_weights(t: Tables, k: int, kept: DataFrame | None) -> DataFrame:
    train = _train_pattern_counts(t, k, kept)
    n_train = train.groupBy("fold").agg(F.sum("c").alias("n_train"))
    test = t.phone_test.select(mk.core_pattern().alias("pattern"))
    test_counts = test.groupBy("pattern").agg(F.count(F.lit(1)).alias("c_test"))
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    incomplete = test_counts.filter(F.col("pattern") != mk.COMPLETE)
    if incomplete.limit(1).count() == 0:
        raise MaskingError("every test row is complete; no pattern to imitate")
    grid = attach(incomplete, n_test).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    rows = grid.join(train, ["fold", "pattern"], "left").join(n_train, "fold", "inner")
    p_test = F.col("c_test") / F.col("n_test")
    p_train = F.coalesce(F.col("c"), F.lit(0)) / F.col("n_train")
    imp = p_test / F.greatest(p_train, F.lit(0.5) / F.col("n_train"))
    rows = rows.select("fold", "pattern", p_test.alias("p_test"), p_train.alias("p_train"), imp.alias("importance"))
    total = rows.groupBy("fold").agg(F.sum("importance").alias("_tot"))
    return rows.join(total, "fold").select(
        F.col("fold").cast("int").alias("fold"), "pattern", "p_test", "p_train", "importance",
        (F.col("importance") / F.col("_tot")).alias("probability"),
    )


def pattern_shift_weights(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold, how much more common each incomplete test pattern is in test than in training."""
    return shift_weights(Tables(spark, data_dir), k)


def sources_table(t: Tables, k: int = N_FOLDS, kept: DataFrame | None = None) -> DataFrame:
    """(fold, pattern, complete_sources, compatible_sources) for every target pattern."""
    targets = shift_weights(t, k, kept).select("fold", "pattern")
    train = _train_pattern_counts(t, k, kept).select("fold", F.col("pattern").alias("_src"), "c")
    tb = mk.pattern_bits(F.col("pattern"))
    sb = mk.pattern_bits(F.col("_src"))
    # Both sides hold at most 32 patterns per fold.
    pairs = targets.join(train, "fold").filter((sb.bitwiseAND(tb)) == tb)
    agg = pairs.groupBy("fold", "pattern").agg(
        F.sum(F.when(F.col("_src") == mk.COMPLETE, F.col("c")).otherwise(F.lit(0))).alias("complete_sources"),
        F.sum("c").alias("compatible_sources"),
    )
    return targets.join(agg, ["fold", "pattern"], "left").select(
        "fold", "pattern",
        F.coalesce(F.col("complete_sources"), F.lit(0)).cast("long").alias("complete_sources"),
        F.coalesce(F.col("compatible_sources"), F.lit(0)).cast("long").alias("compatible_sources"),
    )


def mask_sources(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold and target pattern: training rows that may donate a masked copy."""
    return sources_table(Tables(spark, data_dir), k)


def masked_feature_rows(rows: DataFrame, pattern: F.Column, keep: list[str]) -> DataFrame:
    """Hide core5 fields where `pattern` has '0' and rebuild every feature from the masked raw values."""
    masked = rows.select(*keep, *[mk.apply_mask(pattern).get(c, F.col(c)).alias(c) for c in spec.RAW_COLUMNS])
    return fx.build_features(masked, keep=tuple(keep))


def apply_pattern_mask(spark: SparkSession, data_dir: str, pattern: str = "10101") -> DataFrame:
    """Complete train rows with the hidden fields of `pattern` nulled and all features rebuilt."""
    t = Tables(spark, data_dir)
    complete = t.phone_train.filter(mk.core_pattern() == mk.COMPLETE)
    return masked_feature_rows(complete, F.lit(pattern), [spec.ID, spec.LABEL])


def _copies_with_patterns(
    t: Tables, k: int, fraction: float, seed: int, rows: DataFrame, sources: str
) -> tuple[DataFrame, F.Column]:
    """(fold, copy_id, pattern) for round(fraction * n) copies per fold, and the copies' random key.

    Patterns follow the shift weights of those with a donor by the count named `sources`.
    """
    train = rows.groupBy(ROW_FOLD).agg(F.count(F.lit(1)).alias("_n")).withColumn("fold", F.explode(train_folds(k)))
    sizes = [(r.fold, round_half_even(fraction * r.n)) for r in train.groupBy("fold").agg(F.sum("_n").alias("n")).collect()]
    copies = t.spark.createDataFrame(sizes, "fold int, _n long").filter("_n > 0").select(
        "fold", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("copy_id")
    )
    weights = shift_weights(t, k, rows).join(sources_table(t, k, rows), ["fold", "pattern"]).filter(F.col(sources) > 0)
    cum = mk.cumulative(weights.select("fold", "pattern", "probability"), ["fold"])
    key = F.concat_ws(":", F.col("fold").cast("string"), F.col("copy_id").cast("string"))
    return mk.pick_by_probability(copies, cum, ["fold"], mk.uniform(seed, "augment:pattern", key)), key


def copies_table(
    t: Tables, k: int = N_FOLDS, fraction: float = 0.2, seed: int = SEED, kept: DataFrame | None = None
) -> DataFrame:
    """(fold, copy_id, source_id, pattern, addicted_label) for round(fraction * n) copies per fold."""
    rows = _kept(t, kept)
    kept_p = rows.select(spec.ID, spec.LABEL, ROW_FOLD, mk.core_pattern().alias("_p"))
    copies, key = _copies_with_patterns(t, k, fraction, seed, rows, "complete_sources")
    donors = kept_p.filter(F.col("_p") == mk.COMPLETE).withColumn("fold", F.explode(train_folds(k)))
    donors = mk.index_rows(donors.select("fold", spec.ID, spec.LABEL), ["fold"], seed, "augment:donor")
    m = donors.groupBy("fold").agg(F.count(F.lit(1)).alias("_m"))
    copies = copies.join(F.broadcast(m), "fold").withColumn(
        "_idx", F.floor(mk.uniform(seed, "augment:source", key) * F.col("_m")).cast("long")
    )
    out = copies.join(donors, ["fold", "_idx"])
    return out.select(
        F.col("fold").cast("int").alias("fold"), F.col("copy_id").cast("long").alias("copy_id"),
        F.col(spec.ID).alias("source_id"), "pattern", F.col(spec.LABEL).cast("int").alias(spec.LABEL),
    )


def compatible_copies(
    t: Tables, k: int = N_FOLDS, fraction: float = 0.2, seed: int = SEED, kept: DataFrame | None = None
) -> DataFrame:
    """As `copies_table`, with each copy's source drawn from all rows that observe what its pattern keeps.

    Rows are numbered once within their own fold and pattern. A copy draws a
    number below the sum of all fitting (fold, pattern) cells; the cell it
    falls in and the place there name one row, so that no row is copied to
    the folds it trains or joined to the patterns it could serve.
    """
    rows = _kept(t, kept).select(spec.ID, spec.LABEL, ROW_FOLD, mk.core_pattern().alias("_source"))
    copies, key = _copies_with_patterns(t, k, fraction, seed, _kept(t, kept), "compatible_sources")
    counts = rows.groupBy(ROW_FOLD, "_source").agg(F.count(F.lit(1)).alias("_c"))
    wanted = shift_weights(t, k, _kept(t, kept)).select("fold", "pattern")
    bits = mk.pattern_bits(F.col("pattern"))
    cells = wanted.join(counts, mk.pattern_bits(F.col("_source")).bitwiseAND(bits) == bits).filter(F.col("fold") != F.col(ROW_FOLD))
    before = Window.partitionBy("fold", "pattern").orderBy(ROW_FOLD, "_source").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_low", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # At most one cell per fold and pattern for each fold and pattern: a table of fixed small size.
    cells = cells.groupBy("fold", "pattern").agg(
        F.sort_array(F.collect_list(F.struct("_low", ROW_FOLD, "_source"))).alias("_cells"), F.sum("_c").alias("_total")
    )
    drawn = copies.join(F.broadcast(cells), ["fold", "pattern"]).withColumn(
        "_at", F.floor(mk.uniform(seed, "augment:source", key) * F.col("_total"))
    )
    drawn = drawn.withColumn("_cell", F.element_at(F.filter("_cells", lambda c: c["_low"] <= F.col("_at")), -1))
    drawn = drawn.select(
        "fold", "copy_id", "pattern", F.col(f"_cell.{ROW_FOLD}"), "_cell._source", (F.col("_at") - F.col("_cell._low")).alias("_idx")
    )
    numbered = mk.index_rows(rows, [ROW_FOLD, "_source"], seed, "augment:donor")
    return drawn.join(numbered, [ROW_FOLD, "_source", "_idx"]).select(
        F.col("fold").cast("int").alias("fold"), "copy_id", F.col(spec.ID).alias("source_id"), "pattern",
        F.col(spec.LABEL).cast("int").alias(spec.LABEL),
    )


def augment_fold(spark: SparkSession, data_dir: str, k: int = N_FOLDS, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Per fold, round(0.2 n) masked copies of complete training rows with test-like patterns."""
    return copies_table(Tables(spark, data_dir), k, fraction, seed)


def weighted_training_set(
    t: Tables, k: int = N_FOLDS, sample_weight: bool = True, fraction: float = 0.2, seed: int = SEED, kept: DataFrame | None = None
) -> DataFrame:
    """Originals (weight 1) plus copies, copies weighted by normalised pattern importance."""
    rows = _kept(t, kept)
    originals = rows.withColumn("fold", F.explode(train_folds(k))).select(
        F.col("fold").cast("int").alias("fold"), spec.ID, F.lit(None).cast("long").alias("copy_id"),
        F.lit(None).cast("string").alias("pattern"), F.col(spec.LABEL).cast("int").alias(spec.LABEL),
        F.lit(1.0).alias("weight"),
    )
    copies = copies_table(t, k, fraction, seed, rows)
    if sample_weight:
        imp = shift_weights(t, k, rows).select("fold", "pattern", "importance")
        copies = copies.join(imp, ["fold", "pattern"], "left")
        n = originals.groupBy("fold").agg(F.count(F.lit(1)).alias("_n"))
        stats = copies.groupBy("fold").agg(F.avg("importance").alias("_mean"), F.count(F.lit(1)).alias("_nc"))
        copies = copies.join(stats, "fold").join(n, "fold")
        weight = F.col("importance") / F.col("_mean") * F.col("_n") / (F.col("_n") + F.col("_nc"))
    else:
        weight = F.lit(1.0)
    copies = copies.select(
        "fold", F.col("source_id").alias(spec.ID), "copy_id", "pattern", spec.LABEL, weight.alias("weight")
    )
    return originals.unionByName(copies)


def augmented_training_set(spark: SparkSession, data_dir: str, k: int = N_FOLDS, sample_weight: bool = True) -> DataFrame:
    """Each fold's original training rows plus its weighted masked copies."""
    return weighted_training_set(Tables(spark, data_dir), k, sample_weight)


def masked_training_features(
    t: Tables, k: int = N_FOLDS, groups=None, exclude=None, sample_weight: bool = False, kept: DataFrame | None = None, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """The weighted training set with every feature rebuilt (copies from their masked source rows)."""
    groups = groups or spec.BEST_RECIPE_GROUPS
    exclude = spec.BEST_RECIPE_EXCLUDE if exclude is None else exclude
    rows = weighted_training_set(t, k, sample_weight, fraction, seed, kept)
    raw = t.kept_train().select(spec.ID, *spec.RAW_COLUMNS)
    joined = rows.join(raw, spec.ID, "inner")
    pattern = F.coalesce(F.col("pattern"), F.lit(mk.COMPLETE))
    keep = ["fold", spec.ID, "copy_id", "pattern", spec.LABEL, "weight"]
    masked = joined.select(*keep, *[mk.apply_mask(pattern).get(c, F.col(c)).alias(c) for c in spec.RAW_COLUMNS])
    return fx.build_features(masked, groups, exclude, keep=tuple(keep))


def masked_fold_training_set(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Per fold, the full training table of the best recipe: originals plus rebuilt masked copies."""
    return masked_training_features(Tables(spark, data_dir), k)


def compatible_training_set(spark: SparkSession, data_dir: str, k: int = N_FOLDS, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Per fold, originals and masked copies of every compatible row, in the columns of the best recipe.

    `source_pattern` tells which core5 fields the respondent answered before any were masked.
    """
    t = Tables(spark, data_dir)
    rows = _kept(t, None)
    originals = rows.withColumn("fold", F.explode(train_folds(k))).select(
        F.col("fold").cast("int").alias("fold"), spec.ID, F.lit(None).cast("long").alias("copy_id"), F.lit(None).cast("string").alias("pattern")
    )
    copies = compatible_copies(t, k, fraction, seed).select("fold", F.col("source_id").alias(spec.ID), "copy_id", "pattern")
    raw = rows.select(spec.ID, F.col(spec.LABEL).cast("int").alias(spec.LABEL), mk.core_pattern().alias("source_pattern"), *spec.RAW_COLUMNS)
    joined = originals.unionByName(copies).join(raw, spec.ID)
    masked = mk.apply_mask(F.coalesce("pattern", F.lit(mk.COMPLETE)))
    keep = ["fold", spec.ID, "copy_id", "source_pattern", "pattern", spec.LABEL]
    hidden = joined.select(*keep, *[masked.get(c, F.col(c)).alias(c) for c in spec.RAW_COLUMNS])
    return fx.build_features(hidden, spec.BEST_RECIPE_GROUPS, spec.BEST_RECIPE_EXCLUDE, keep=tuple(keep))


def test_pattern_distribution(t: Tables, min_missing: int = 1, max_missing: int = 3) -> DataFrame:
    test = t.phone_test.select(mk.core_pattern().alias("pattern"))
    z = mk.zeros(F.col("pattern"))
    counts = test.filter((z >= min_missing) & (z <= max_missing)).groupBy("pattern").agg(
        F.count(F.lit(1)).alias("rows")
    )
    if counts.limit(1).count() == 0:
        raise MaskingError("no test pattern with 1 to 3 missing core fields")
    total = counts.agg(F.sum("rows").alias("_t"))
    return attach(counts, total).select(
        "pattern", "rows", (F.col("rows") / F.col("_t")).alias("probability")
    )


def pattern_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test missingness patterns with 1 to 3 missing core5 fields and their probabilities."""
    return test_pattern_distribution(Tables(spark, data_dir))


def cell_masks(spark: SparkSession, data_dir: str, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Per fold and training row: the observed core5 cells hidden for imputer training."""
    t = Tables(spark, data_dir)
    dist = mk.cumulative(test_pattern_distribution(t).select("pattern", "probability"), [])
    rows = kept_with_folds(t).withColumn("fold", F.explode(train_folds(k))).select("fold", spec.ID, *spec.CORE5)
    key = F.concat_ws(":", F.col("fold").cast("string"), F.col(spec.ID).cast("string"))
    masked = mk.draw_hidden(rows, dist, seed, "cell", key)
    return masked.select(
        F.col("fold").cast("int").alias("fold"), spec.ID, mk.hidden_string(F.col("hidden")).alias("hidden"),
        F.size("hidden").cast("int").alias("n_hidden"),
    )


def mask_bank(
    t: Tables, k: int = N_FOLDS, seed: int = SEED, repeats: int = 3, min_cells: int = 50, kept: DataFrame | None = None
) -> DataFrame:
    """(fold, repeat, id, hidden array) for each fold's validation rows, topped up in repeat 0."""
    dist = mk.cumulative(test_pattern_distribution(t).select("pattern", "probability"), [])
    rows = _kept(t, kept).select(F.col(ROW_FOLD).alias("fold"), spec.ID, *spec.CORE5)
    rows = rows.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    key = F.concat_ws(":", F.col("fold").cast("string"), F.col("repeat").cast("string"), F.col(spec.ID).cast("string"))
    bank = mk.draw_hidden(rows, dist, seed, "bank", key).select("fold", "repeat", spec.ID, "_obs", "hidden")
    return _top_up(bank, seed, min_cells)


def _top_up(bank: DataFrame, seed: int, min_cells: int) -> DataFrame:
    """Hide further observed cells in repeat 0 of each fold until every field is hidden `min_cells` times or runs out."""
    first = bank.filter(F.col("repeat") == 0)
    hidden_counts = first.select("fold", F.explode("hidden").alias("field")).groupBy("fold", "field").agg(
        F.count(F.lit(1)).alias("_h")
    )
    cand = first.select(
        "fold", spec.ID, F.explode(F.array_except("_obs", "hidden")).alias("field")
    )
    cand = cand.join(hidden_counts, ["fold", "field"], "left").withColumn(
        "_need", F.greatest(F.lit(min_cells) - F.coalesce(F.col("_h"), F.lit(0)), F.lit(0))
    ).filter(F.col("_need") > 0)
    cand = cand.withColumn("_key", F.xxhash64(F.lit(seed), F.lit("topup"), F.col("fold"), F.col("field"), F.col(spec.ID)))
    cand = cand.withColumn("_ukey", F.col("_key").bitwiseAND(F.lit((1 << 62) - 1)))
    ranked = row_rank(cand, ["fold", "field"], ["_ukey", spec.ID], long_bucket("_ukey", 50), "_r")
    extra = ranked.filter(F.col("_r") < F.col("_need")).groupBy("fold", spec.ID).agg(
        F.collect_list("field").alias("_extra")
    )
    extra = extra.withColumn("repeat", F.lit(0))
    out = bank.join(extra, ["fold", "repeat", spec.ID], "left")
    hidden = F.array_sort(F.array_union("hidden", F.coalesce(F.col("_extra"), F.array().cast("array<int>"))))
    return out.withColumn("hidden", hidden).drop("_obs", "_extra")


def inner_holdout(rows: DataFrame, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """(fold, id) of max(1, round(fraction * n)) rows of each fold's `rows` (fold, id), whatever their label."""
    sizes = [(r.fold, max(1, round_half_even(fraction * r["count"]))) for r in rows.groupBy("fold").count().collect()]
    sizes = F.broadcast(rows.sparkSession.createDataFrame(sizes, "fold int, _size long"))  # one row per fold
    key = F.concat_ws(":", F.col("fold").cast("string"), F.col(spec.ID).cast("string"))
    drawn = rows.select("fold", spec.ID, draw(F.lit(seed), "inner-holdout", key).alias("_key"))
    ranked = row_rank(drawn, ["fold"], ["_key", spec.ID], long_bucket("_key"), "_rank")
    return ranked.join(sizes, "fold").filter(F.col("_rank") < F.col("_size")).select("fold", spec.ID)


def balanced_mask_bank(
    rows: DataFrame, dist: DataFrame, seed: int = SEED, repeats: int = 3, min_cells: int = 50, balanced_share: float = 0.2
) -> DataFrame:
    """(fold, repeat, id, hidden array, balanced) for `rows` (fold, id, core5 fields) with an observed core5 field.

    Most masks follow the patterns of `dist`, cumulated. A share of them is balanced instead:
    it prefers fields that the fold's earlier repeats hid less often, so the
    repeats are drawn one after the other, with one count per fold and field
    between them.
    """
    key = F.concat_ws(":", F.col("fold").cast("string"), F.col("repeat").cast("string"), F.col(spec.ID).cast("string"))
    drawn: list[DataFrame] = []
    times: dict[tuple[int, int], int] = {}
    for repeat in range(repeats):
        masks = mk.draw_hidden(rows.withColumn("repeat", F.lit(repeat)), dist, seed, "holdout", key)
        known = [F.lit(x) for (fold, field), n in times.items() for x in (fold * mk.N_CORE + field, n)]
        hidden_before = F.create_map(*known) if known else F.lit(None).cast("map<int,int>")
        chosen = mk.balanced_subset(
            F.col("_obs"),
            F.least(F.lit(1) + F.floor(uniform(seed, "holdout:size", key) * 3).cast("int"), F.size("_obs")),
            lambda field, before=hidden_before: F.coalesce(F.try_element_at(before, F.col("fold") * mk.N_CORE + field), F.lit(0)),
            *(seed, "holdout:balanced", key),
        )
        masks = masks.withColumn("balanced", uniform(seed, "holdout:kind", key) < balanced_share)
        masks = masks.withColumn("hidden", F.when(F.col("balanced"), chosen).otherwise(F.col("hidden")))
        masks = materialize(masks.select("fold", "repeat", spec.ID, "_obs", "hidden", "balanced"))
        drawn.append(masks)
        for r in masks.select("fold", F.explode("hidden").alias("field")).groupBy("fold", "field").count().collect():
            times[r.fold, r.field] = times.get((r.fold, r.field), 0) + r["count"]
    return _top_up(reduce(DataFrame.unionByName, drawn), seed, min_cells)


def holdout_mask_bank(spark: SparkSession, data_dir: str, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Hidden cells of each fold's inner holdout, by which an imputer's training length is chosen."""
    t = Tables(spark, data_dir)
    train = _kept(t, None).withColumn("fold", F.explode(train_folds(k))).select(F.col("fold").cast("int").alias("fold"), spec.ID, *spec.CORE5)
    rows = train.join(inner_holdout(train, 0.1, seed), ["fold", spec.ID])
    dist = mk.cumulative(test_pattern_distribution(t).select("pattern", "probability"), [])
    return balanced_mask_bank(rows, dist, seed).select(
        "fold", "repeat", spec.ID, mk.hidden_string(F.col("hidden")).alias("hidden"), F.size("hidden").alias("n_hidden"), "balanced"
    )


def validation_mask_bank(spark: SparkSession, data_dir: str, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """A fixed bank of hidden-cell masks for each fold's validation rows, three repeats each."""
    t = Tables(spark, data_dir)
    bank = materialize(mask_bank(t, k, seed))
    if bank.filter(F.size("hidden") > 0).limit(1).count() == 0:
        raise MaskingError("the mask bank hides nothing")
    return bank.select(
        F.col("fold").cast("int").alias("fold"), F.col("repeat").cast("int").alias("repeat"), spec.ID,
        mk.hidden_string(F.col("hidden")).alias("hidden"), F.size("hidden").cast("int").alias("n_hidden"),
    )


# The same result in SQL (DuckDB dialect), used by the tests: test patterns with one to three missing core fields.
PATTERN_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT concat(
    CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN '0' ELSE '1' END,
    CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN '0' ELSE '1' END,
    CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN '0' ELSE '1' END,
    CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN '0' ELSE '1' END,
    CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN '0' ELSE '1' END) AS pattern
  FROM phone_test
),
c AS (
  SELECT pattern, count(*) AS rows FROM p
  WHERE length(pattern) - length(replace(pattern, '0', '')) BETWEEN 1 AND 3 GROUP BY pattern
)
SELECT pattern, CAST(rows AS BIGINT) AS rows, rows / (SELECT CAST(sum(rows) AS DOUBLE) FROM c) AS probability FROM c
"""

_KEPT_FOLD_PATTERNS_SQL = """
WITH folds AS (
  SELECT DISTINCT id, fold AS row_fold FROM fold_predictions
  WHERE run_id = '20260813T101620Z-gbt-final-v3-80612a1' AND seed = 42 AND split = 'valid'
),
rows AS (SELECT DISTINCT * FROM phone_train),
kept AS (
  SELECT * FROM rows WHERE id IN (
    SELECT id FROM rows GROUP BY id HAVING count(*) = 1 AND any_value(addicted_label) IN (0, 1))
),
pat AS (
  SELECT f.row_fold, concat(
    CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN '0' ELSE '1' END,
    CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN '0' ELSE '1' END,
    CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN '0' ELSE '1' END,
    CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN '0' ELSE '1' END,
    CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN '0' ELSE '1' END) AS pattern
  FROM kept JOIN folds f USING (id)
),
train AS (
  SELECT g.range AS fold, p.pattern, count(*) AS c FROM range(0, 5) g JOIN pat p ON p.row_fold <> g.range
  GROUP BY g.range, p.pattern
),
ntrain AS (SELECT fold, sum(c) AS n FROM train GROUP BY fold),
tp AS (
  SELECT concat(
    CASE WHEN daily_screen_time_hours IS NULL OR isnan(daily_screen_time_hours) THEN '0' ELSE '1' END,
    CASE WHEN weekend_screen_time IS NULL OR isnan(weekend_screen_time) THEN '0' ELSE '1' END,
    CASE WHEN social_media_hours IS NULL OR isnan(social_media_hours) THEN '0' ELSE '1' END,
    CASE WHEN work_study_hours IS NULL OR isnan(work_study_hours) THEN '0' ELSE '1' END,
    CASE WHEN gaming_hours IS NULL OR isnan(gaming_hours) THEN '0' ELSE '1' END) AS pattern
  FROM phone_test
),
test AS (SELECT pattern, count(*) AS c FROM tp GROUP BY pattern),
weights AS (
  SELECT g.range AS fold, t.pattern, t.c / (SELECT CAST(count(*) AS DOUBLE) FROM tp) AS p_test,
         coalesce(tr.c, 0) / CAST(n.n AS DOUBLE) AS p_train, n.n AS n_train
  FROM range(0, 5) g CROSS JOIN test t JOIN ntrain n ON n.fold = g.range
  LEFT JOIN train tr ON tr.fold = g.range AND tr.pattern = t.pattern
  WHERE t.pattern <> '11111'
),
imp AS (SELECT *, p_test / greatest(p_train, 0.5 / n_train) AS importance FROM weights)
"""

# The same result in SQL (DuckDB dialect), used by the tests: per-fold shift weights of test patterns.
PATTERN_SHIFT_WEIGHTS_SQL = _KEPT_FOLD_PATTERNS_SQL + """
SELECT CAST(fold AS INTEGER) AS fold, pattern, p_test, p_train, importance,
       importance / sum(importance) OVER (PARTITION BY fold) AS probability
FROM imp
"""

# The same result in SQL (DuckDB dialect), used by the tests: donor counts per fold and target pattern.
MASK_SOURCES_SQL = _KEPT_FOLD_PATTERNS_SQL + """
SELECT CAST(i.fold AS INTEGER) AS fold, i.pattern,
       CAST(coalesce(sum(tr.c) FILTER (WHERE tr.pattern = '11111'), 0) AS BIGINT) AS complete_sources,
       CAST(coalesce(sum(tr.c) FILTER (
         WHERE NOT ((substr(i.pattern, 1, 1) = '1' AND substr(tr.pattern, 1, 1) = '0')
                 OR (substr(i.pattern, 2, 1) = '1' AND substr(tr.pattern, 2, 1) = '0')
                 OR (substr(i.pattern, 3, 1) = '1' AND substr(tr.pattern, 3, 1) = '0')
                 OR (substr(i.pattern, 4, 1) = '1' AND substr(tr.pattern, 4, 1) = '0')
                 OR (substr(i.pattern, 5, 1) = '1' AND substr(tr.pattern, 5, 1) = '0'))), 0) AS BIGINT
       ) AS compatible_sources
FROM imp i LEFT JOIN train tr ON tr.fold = i.fold
GROUP BY i.fold, i.pattern
"""
