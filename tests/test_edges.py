"""Hand-made edge cases: many levels, odd numbers, late headers, empty folds, repeated saves."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from foldwise.operators import encoders, learners, masking, predictions
from foldwise.operators.predictions import latest_predictions
from foldwise.sources import csv_lines
from foldwise.streaming.ingest import merge_lines, read_landing_quarantine


def test_trees_take_more_text_levels_than_bins(spark):
    rows = spark.range(600).select(
        F.concat(F.lit("level"), F.col("id") % 200).alias("gender"),
        (F.col("id") % 7).cast("double").alias("age"),
        (F.col("id") % 2).cast("double").alias("y"),
    )
    for encoding in ("ordinal", "target"):
        pipeline = learners.tree_pipeline(["age"], ["gender"], params={"maxIter": 2}, encoding=encoding)
        scored = learners.score(pipeline.fit(rows), rows)
        assert set(scored.columns) == {"gender", "age", "y", "prediction"}
        assert scored.where("prediction between 0 and 1").count() == 600


def test_numbers_of_delivered_lines(spark):
    texts = {"18": True, "18.5": True, "-1e3": True, ".5": True, "18d": False, "12f": False, "x": False, "7,5": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    value, ok = csv_lines.parse_double(F.col("t"))
    assert {r.t: r.ok for r in rows.select("t", ok.alias("ok")).collect()} == texts


def test_header_that_arrives_last_clears_the_quarantine(spark, tmp_path):
    header = ",".join(csv_lines.LAYOUTS["sample_submission.csv"])
    path, day = "landing/drop_000/sample_submission.csv", datetime(2026, 1, 1)
    lines = [(path, 2, "5,0.5", day), (path, 1, header, day)]
    stores = [os.path.join(tmp_path, x) for x in ("lines", "rows", "quarantine")]
    kept = []
    for line in lines:
        merge_lines(spark.createDataFrame([line], "path string, line_no bigint, line string, landed_at timestamp"), *stores)
        kept.append(read_landing_quarantine(spark, str(tmp_path)).count())
    assert kept == [1, 0]


def test_approximate_medians_list_columns_without_values(spark):
    rows = spark.createDataFrame([(0, 1.0, None), (1, 3.0, None)], f"{encoders.ROW_FOLD} int, a double, b double")
    found = encoders.approx_medians(rows, ["a", "b"], 2).collect()
    assert {(r.fold, r.column_name, r.n, r.median_approx) for r in found} == {
        (0, "a", 1, 3.0), (1, "a", 1, 1.0), (0, "b", 0, None), (1, "b", 0, None),
    }


def test_latest_prediction_of_a_key(spark):
    schema = "run_id string, seed int, fold int, split string, id bigint, prediction double, written_at timestamp"
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [("r", 1, 0, "valid", i, p, w) for i, p, w in [(1, 0.9, early), (1, 0.2, late), (1, 0.3, late), (2, 0.5, early)]]
    latest = latest_predictions(spark.createDataFrame(rows, schema))
    assert {(r.id, r.prediction, r.written_at) for r in latest.collect()} == {(1, 0.3, late), (2, 0.5, early)}
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()


def test_probability_ranges_leave_no_gap(spark):
    table = spark.createDataFrame([(f"{i:03}", 1 / 7 + i / 1000) for i in range(50)], "pattern string, probability double")
    rows = masking.cumulative(table, []).orderBy("pattern").collect()
    assert rows[0].cum_lo == 0 and all(a.cum_hi == b.cum_lo for a, b in zip(rows, rows[1:]))


def test_more_predictions_are_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 100)
    fp = spark.range(5000).selectExpr(
        "'r' AS run_id", "42 AS seed", "0 AS fold", "'test' AS split", "id", "0.5D AS prediction", "timestamp'2026-01-01' AS written_at"
    )
    assert latest_predictions(fp).rdd.getNumPartitions() == 50
    assert latest_predictions(fp).count() == 5000
