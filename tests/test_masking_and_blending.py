"""Masking draws and blends on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from foldwise.operators import masking as mk
from foldwise.plans.blending import with_percentile_ranks, weight_grid


def test_rank_blend_ranks(spark):
    df = spark.createDataFrame([(1, 0.1, 0.0), (2, 0.4, 0.0), (3, 0.4, 0.0), (4, 0.8, 0.0)], "id long, first double, second double")
    ranks = {r.id: r.first_rank for r in with_percentile_ranks(df.withColumn("g", F.lit(0)), ["g"]).collect()}
    assert ranks == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0}


def test_weight_grid():
    grid = weight_grid(0.05)
    assert len(grid) == 21 and grid[0] == 0.0 and grid[-1] == 1.0 and 0.15 in grid


def test_compatible_sources_bit_rule():
    # A row missing only gaming ('11110') may donate to '11010' but not to '11011'.
    src, a, b = int("11110", 2), int("11010", 2), int("11011", 2)
    assert (src & a) == a and (src & b) != b


def test_pattern_draw_follows_probabilities(spark):
    table = spark.createDataFrame([("10000", 0.25), ("01000", 0.75)], "pattern string, probability double")
    cum = mk.cumulative(table, [])
    rows = spark.range(4000).withColumnRenamed("id", "k")
    picked = mk.pick_by_probability(rows, cum, [], mk.uniform(42, "t", F.col("k")))
    counts = {r.pattern: r["count"] for r in picked.groupBy("pattern").count().collect()}
    assert sum(counts.values()) == 4000
    assert counts["01000"] / 4000 == pytest.approx(0.75, abs=0.03)


def test_hidden_cells_are_observed_and_capped(spark):
    from foldwise import spec

    dist = mk.cumulative(spark.createDataFrame([("00011", 1.0)], "pattern string, probability double"), [])
    nan = float("nan")
    rows = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0, 4.0, 5.0), (2, None, nan, 3.0, 4.0, 5.0), (3, None, None, None, None, None)],
        "id long, " + ", ".join(f"{c} double" for c in spec.CORE5),
    )
    out = {r.id: r.hidden for r in mk.draw_hidden(rows, dist, 42, "t", F.col("id")).collect()}
    assert 3 not in out
    assert out[1] == [0, 1, 2]
    assert set(out[2]) <= {2, 3, 4} and 1 <= len(out[2]) <= 3
