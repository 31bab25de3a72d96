"""Exact AUC and ranks against brute force, with heavy ties and repartitioning."""

import re
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.metrics import auc_by_group
from foldwise.operators.ranking import BUCKET, average_rank, range_number, row_rank


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg or any(not math.isfinite(s) for y, s in zip(labels, scores) if y in (0, 1)):
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example_with_ties(spark):
    rows = [("g", y, s) for y, s in zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.8, 0.8, 0.9])]
    df = spark.createDataFrame(rows, "g string, y int, score double")
    out = auc_by_group(df, ["g"], "y", "score").collect()[0]
    assert out.auc == pytest.approx(7 / 9)
    assert (out.n_pos, out.n_neg) == (3, 3)


def test_auc_matches_brute_force_on_random_groups(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = rng.randint(1, 60)
        for _ in range(n):
            # Scores drawn from a small set of values so that ties are frequent.
            s = rng.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0, -3.0, 1e-300, 2.0**60])
            rows.append((g, rng.choice([0, 1, 1]), s))
    rows.append((99, 1, float("nan")))
    rows.append((99, 0, 0.2))
    rows.append((98, 1, 0.3))
    df = spark.createDataFrame(rows, "g int, y int, score double").repartition(5)
    got = {r.g: r.auc for r in auc_by_group(df, ["g"], "y", "score").collect()}
    for g in set(r[0] for r in rows):
        ys = [r[1] for r in rows if r[0] == g]
        ss = [r[2] for r in rows if r[0] == g]
        want = brute_auc(ys, ss)
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_is_invariant_under_monotone_transform(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.normal(size=300), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, score double").withColumn("g", F.lit(1))
    a1 = auc_by_group(df, ["g"], "y", "score").collect()[0].auc
    a2 = auc_by_group(df.withColumn("score", F.exp(F.col("score") * 3)), ["g"], "y", "score").collect()[0].auc
    assert a1 == pytest.approx(a2, abs=1e-12)


def test_auc_of_a_large_table_collects_scores_in_more_tasks(spark, capsys):
    rng = random.Random(8)
    rows = [(i % 3, rng.randrange(2), rng.choice([-0.0, 0.0, 0.5, rng.random()])) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, y int, score double")
    out = auc_by_group(df, ["g"], "y", "score", rows=30_000_000)
    for r in out.collect():
        own = [(y, s) for g, y, s in rows if g == r.g]
        assert r.auc == pytest.approx(brute_auc(*zip(*own)), abs=1e-12)
    out.explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line][-1]
    assert ", 60)" in first


def test_average_rank_ties_share_mean_rank(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.4), (1, 0.4), (1, 0.8)], "g int, v double")
    ranks = sorted(r["rank"] for r in average_rank(df, ["g"], "v").collect())
    assert ranks == [1.0, 2.5, 2.5, 4.0]


def test_range_numbers_follow_the_values(spark):
    values = sorted({0.0, 1.0, 0.5, 0.49999999999999994, 0.5000000000000001, 2.0**-1074, -2.0**-1074,
                     1e308, -1e308, 3.0, 4.0, 3.9999999999999996, 7.0, -7.0, -0.3, 0.3, 123456.789,
                     float("inf"), float("-inf")})
    df = spark.createDataFrame([(1, v) for v in values] + [(None, 5.0), (1, None)], "g int, v double")
    got = {(r.g, r.v): r[BUCKET] for r in range_number(df, ["g"], "v").collect()}
    numbers = [got[1, v] for v in [None, *values]]
    assert len(got) == len(values) + 2 and numbers == sorted(numbers)


@pytest.mark.parametrize("value", ["1 - pow(10D, -4 - id / 2000)", "1000000000000 + id * id"])
def test_crowded_values_are_spread_evenly_and_ranked_exactly(spark, value):
    df = spark.range(20_000).select(F.expr(f"{value}").alias("v"), "id").repartition(7)
    sizes = [r["count"] for r in range_number(df, [], "v").groupBy(BUCKET).count().collect()]
    assert len(sizes) > 900 and max(sizes) < 60
    wrong = row_rank(df, [], ["v", "id"]).filter("rank != id")
    assert wrong.count() == 0


def test_auc_reads_its_input_once(spark, capsys):
    df = spark.createDataFrame([("g", 1, 0.7), ("g", 0, 0.2)], "g string, y int, score double")
    auc_by_group(df, ["g"], "y", "score").explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1


def test_ranges_of_scores_grow_in_number_with_the_rows(spark, capsys):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), (F.col("id") % 2).alias("y"), (F.col("id") * 37 % 101 / 100).alias("score"))
    many = auc_by_group(df, ["g"], "y", "score", rows=20_000_000)
    many.explain()
    assert re.search(r"rangepartitioning\(.*, 40\)", capsys.readouterr().out)
    assert sorted(many.collect()) == sorted(auc_by_group(df, ["g"], "y", "score").collect())
