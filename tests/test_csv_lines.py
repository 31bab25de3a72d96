"""Typed scan of delivered CSV lines, with quarantine, on hand-made lines."""

import datetime

from foldwise.sources.csv_lines import scan_lines

HEADER = "id,age,daily_screen_time_hours,social_media_hours,gaming_hours,work_study_hours,sleep_hours," \
    "notifications_per_day,app_opens_per_day,weekend_screen_time,gender,stress_level,academic_work_impact,addicted_label"


def test_scan_lines_types_na_tokens_and_quarantine(spark):
    t0 = datetime.datetime(2026, 1, 1)
    t1 = datetime.datetime(2026, 1, 4)
    # Made-up delivery lines for the test: a BOM header, NA tokens, quotes, a decimal comma,
    # a short line, a word in a numeric column, a stray carriage return and a blank line.
    lines = [
        ("d/train.csv", 1, "\ufeff" + HEADER),
        ("d/train.csv", 2, '1,18,2.5,NA,0.5,"3",7,10,5,6.0,Male,Low,No,1'),
        ("d/train.csv", 3, '2,18.0,"7,5",1,1,1,1,1,1,1, Male,High,Yes,0'),
        ("d/train.csv", 4, "3,20,1,1,1,1,1,1,1,1,Female,Low"),
        ("d/train.csv", 5, "4,twenty,1,1,1,1,1,1,1,1,Female,Low,No,0"),
        ("d/train.csv", 6, "5,21,nan,,None,1,1,1,1,1,,n/a,Yes,1\r"),
        ("d/train.csv", 7, ""),
        ("d/sample_submission.csv", 1, "id,addicted_label"),
        ("d/sample_submission.csv", 2, "10,0.5"),
        ("d/test.csv", 1, "id,age"),
        ("d/test.csv", 2, "10,30"),
    ]
    rows = [(p, n, text, t0) for p, n, text in lines] + [("d/train.csv", 2, lines[1][2], t1)]
    df = spark.createDataFrame(rows, "path string, line_no long, line string, landed_at timestamp")
    good, quarantine = scan_lines(df)
    g = {(r.path, r.line_no): r for r in good.collect()}
    q = {(r.path, r.line_no): r.reason for r in quarantine.collect()}
    assert set(g) == {("d/train.csv", 2), ("d/train.csv", 6), ("d/sample_submission.csv", 2)}
    r2 = g[("d/train.csv", 2)]
    assert r2.id == 1 and r2.age == 18.0 and r2.social_media_hours is None and r2.work_study_hours == 3.0
    assert r2.addicted_label == 1 and r2.score is None
    r6 = g[("d/train.csv", 6)]
    assert r6.daily_screen_time_hours is None and r6.social_media_hours is None and r6.gaming_hours is None
    assert r6.gender is None and r6.stress_level is None and r6.academic_work_impact == "Yes" and r6.addicted_label == 1
    assert g[("d/sample_submission.csv", 2)].score == 0.5
    assert q[("d/train.csv", 3)] == "number"
    assert q[("d/train.csv", 4)] == "field_count"
    assert q[("d/train.csv", 5)] == "number"
    assert q[("d/test.csv", 1)] == "header" and q[("d/test.csv", 2)] == "header"
