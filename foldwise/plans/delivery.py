"""Jobs over delivered raw files: typed scan, quarantine, bundle checks and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.operators.quality import finite_checks, id_checks, label_checks
from foldwise.operators.ranking import row_rank
from foldwise.plans.inputs import Tables
from foldwise.sources import csv_lines
from foldwise.sources.fingerprints import file_digests, table_fingerprint as fingerprint_of


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered train, test and template files (good lines only)."""
    rows, _ = csv_lines.scan_lines(Tables(spark, data_dir).upload_lines)
    return rows


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the delivered files refused by the scan, with the reason."""
    _, quarantine = csv_lines.scan_lines(Tables(spark, data_dir).upload_lines)
    return quarantine


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256, line and byte counts of each delivered file rebuilt from its lines."""
    lines = csv_lines.dedupe_lines(Tables(spark, data_dir).upload_lines)
    return file_digests(lines)


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free content fingerprints of the train, test and template tables."""
    t = Tables(spark, data_dir)
    out = None
    for name in ["phone_train", "phone_test", "phone_template"]:
        part = fingerprint_of(getattr(t, name)).select(F.lit(name).alias("table_name"), "row_count", "fingerprint")
        out = part if out is None else out.unionByName(part)
    return out


def _grouped_checks(df: DataFrame, table_name: str, checks) -> DataFrame:
    aggs = [agg.cast("long").alias(f"_c{i}") for i, (_, _, agg) in enumerate(checks)]
    wide = df.groupBy("drop_dir").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("check_name"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"_c{i}").alias("violations"),
            )
            for i, (name, col, _) in enumerate(checks)
        ]
    )
    return wide.select("drop_dir", F.explode(rows).alias("r")).select("drop_dir", "r.*")


def bundle_report(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """dataset checks per drop folder, plus quarantined-line counts per file."""
    rows = rows.withColumn("drop_dir", csv_lines.drop_dir(F.col("path"))).withColumn(
        "_file", csv_lines.file_name(F.col("path"))
    )
    train = rows.filter(F.col("_file") == "train.csv")
    test = rows.filter(F.col("_file") == "test.csv")
    tmpl = rows.filter(F.col("_file") == "sample_submission.csv").withColumn(spec.LABEL, F.col("score")).withColumn(
        "row_pos", F.col("line_no")
    )
    parts = [
        _grouped_checks(train, "train", id_checks(train, "train") + label_checks() + finite_checks()),
        _grouped_checks(test, "test", id_checks(test, "test") + finite_checks()),
        _grouped_checks(tmpl, "template", id_checks(tmpl, "template")),
    ]
    # Template against test, per drop.
    test_ids = test.select("drop_dir", spec.ID).filter(F.col(spec.ID).isNotNull()).distinct()
    t_ids = tmpl.select("drop_dir", spec.ID, "row_pos").filter(F.col(spec.ID).isNotNull())
    missing = test_ids.join(t_ids, ["drop_dir", spec.ID], "left_anti").groupBy("drop_dir").agg(F.count(F.lit(1)).alias("v"))
    extra = t_ids.select("drop_dir", spec.ID).distinct().join(test_ids, ["drop_dir", spec.ID], "left_anti").groupBy(
        "drop_dir"
    ).agg(F.count(F.lit(1)).alias("v"))
    common = t_ids.join(test_ids, ["drop_dir", spec.ID], "left_semi")
    by_pos = row_rank(common, ["drop_dir"], ["row_pos", spec.ID], out="_rp")
    by_id = row_rank(common.select("drop_dir", spec.ID), ["drop_dir"], [spec.ID], out="_ri")
    order = by_pos.join(by_id, ["drop_dir", spec.ID]).filter(F.col("_rp") != F.col("_ri")).groupBy("drop_dir").agg(
        F.count(F.lit(1)).alias("v")
    )
    drops = rows.select("drop_dir").union(quarantine.select(csv_lines.drop_dir(F.col("path")).alias("drop_dir"))).distinct()
    for name, df in [("template_missing", missing), ("template_extra", extra), ("template_order", order)]:
        parts.append(
            drops.join(df, "drop_dir", "left").select(
                "drop_dir", F.lit("template").alias("table_name"), F.lit(name).alias("check_name"),
                F.lit(spec.ID).alias("column_name"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    files = F.array(*[F.struct(F.lit(f).alias("_file"), F.lit(tbl).alias("table_name")) for f, tbl in csv_lines.TABLE_OF_FILE.items()])
    grid = drops.select("drop_dir", F.explode(files).alias("_t")).select("drop_dir", "_t._file", "_t.table_name")
    q = quarantine.select(
        csv_lines.drop_dir(F.col("path")).alias("drop_dir"), csv_lines.file_name(F.col("path")).alias("_file"), "reason"
    )
    qc = q.groupBy("drop_dir", "_file").agg(
        F.count(F.lit(1)).alias("v"), F.count_if(F.col("reason") == "header").alias("_h")
    )
    per_file = grid.join(qc, ["drop_dir", "_file"], "left")
    parts.append(
        per_file.select(
            "drop_dir", "table_name", F.lit("quarantined").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
            F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
        )
    )
    parts.append(
        per_file.select(
            "drop_dir", "table_name", F.lit("schema").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
            F.when(F.coalesce(F.col("_h"), F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("violations"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Every check appears for every drop, with zero where a file had no rows.
    keys = [("train", n, c) for n, c, _ in id_checks(rows, "train") + label_checks() + finite_checks()]
    keys += [("test", n, c) for n, c, _ in id_checks(rows, "test") + finite_checks()]
    keys += [("template", n, c) for n, c, _ in id_checks(rows, "template")]
    keys += [("template", n, spec.ID) for n in ["template_missing", "template_extra", "template_order"]]
    keys += [(tbl, n, None) for tbl in ["train", "test", "template"] for n in ["quarantined", "schema"]]
    key_array = F.array(
        *[
            F.struct(F.lit(t).alias("table_name"), F.lit(n).alias("check_name"), F.lit(c).cast("string").alias("column_name"))
            for t, n, c in keys
        ]
    )
    grid = drops.select("drop_dir", F.explode(key_array).alias("_k")).select("drop_dir", "_k.*")
    o = out.select(*[F.col(c).alias(f"_o_{c}") for c in ["drop_dir", "table_name", "check_name", "column_name"]], "violations")
    on = (
        (F.col("drop_dir") == F.col("_o_drop_dir"))
        & (F.col("table_name") == F.col("_o_table_name"))
        & (F.col("check_name") == F.col("_o_check_name"))
        & F.col("column_name").eqNullSafe(F.col("_o_column_name"))
    )
    return grid.join(o, on, "left").select(
        "drop_dir", "table_name", "check_name", "column_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def landing_bundle_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset checks of every delivered bundle after scanning it, with quarantine counts."""
    rows, quarantine = csv_lines.scan_lines(Tables(spark, data_dir).upload_lines)
    return bundle_report(rows, quarantine)


# The same result in SQL (DuckDB dialect), used by the tests: SHA-256 of each file rebuilt from its lines.
FILE_FINGERPRINT_SQL = """
WITH lines AS (
  SELECT path, line_no, arg_min(line, landed_at) AS line FROM upload_lines GROUP BY path, line_no
)
SELECT path, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes,
       sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
FROM lines GROUP BY path
"""
