"""Typed rows from delivered CSV text, one physical line per input row.

Deliveries arrive as lines (path, line_no, line). Every step is a column
expression over one line, except the header check, which joins each line to
its file's header verdict, so files of any size parse in parallel. Types are
declared, never inferred: a field that is not a number where a number is
expected sends its line to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.session import materialize

BOM = "\ufeff"

# Expected header of each delivered file, by file name.
LAYOUTS: dict[str, list[str]] = {
    "train.csv": spec.TRAIN_COLUMNS,
    "test.csv": spec.TEST_COLUMNS,
    "sample_submission.csv": spec.TEMPLATE_COLUMNS,
}

TABLE_OF_FILE = {"train.csv": "train", "test.csv": "test", "sample_submission.csv": "template"}

# Splits on commas that are followed by an even number of double quotes,
# that is, commas outside quoted fields.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"

ROW_COLUMNS = (
    ["path", "line_no", spec.ID]
    + spec.RAW_COLUMNS
    + [spec.LABEL, "score"]
)


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def drop_dir(path: Column) -> Column:
    """The path up to its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r+$", "")


def fields(line: Column) -> Column:
    """Fields split on commas outside double quotes, quotes removed."""
    return F.transform(F.split(line, _SPLIT), lambda f: F.regexp_replace(f, '"', ""))


def na_to_null(field: Column) -> Column:
    return F.when(~field.isin(spec.NA_TOKENS), field)


#: Decimal numbers and infinities; a cast alone would also take type suffixes such as 18d.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"


def parse_double(field: Column) -> tuple[Column, Column]:
    """(value, ok): NA tokens give NULL and are fine; other text must be a number."""
    v = na_to_null(field)
    d = F.when(v.rlike(_NUMBER), v.try_cast("double"))
    return d, v.isNull() | d.isNotNull()


def parse_whole(field: Column, to: str) -> tuple[Column, Column]:
    """(value, ok) for an integer column written as '18' or '18.0'."""
    v = na_to_null(field)
    digits = F.regexp_extract(v, r"^([+-]?[0-9]+)", 1)
    value = F.when(v.rlike(_WHOLE), digits.try_cast(to))
    return value, v.isNull() | value.isNotNull()


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One line per (path, line_no): a file delivered again unchanged adds nothing."""
    first = F.min_by(F.col("line"), F.struct("landed_at", "line"))
    return lines.groupBy("path", "line_no").agg(first.alias("line"))


def scan_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines into (rows, quarantine).

    rows has ROW_COLUMNS; quarantine has path, line_no, line, reason.
    """
    base = dedupe_lines(lines).select(
        "path", "line_no", "line", clean_line(F.col("line")).alias("_text"), file_name(F.col("path")).alias("_file")
    )
    base = base.filter(F.col("_file").isin(list(LAYOUTS)))
    headers = base.filter(F.col("line_no") == 1).select(
        "path",
        F.coalesce(
            *[
                F.when((F.col("_file") == name) & (F.col("_text") == F.lit(",".join(cols))), F.lit(True))
                for name, cols in LAYOUTS.items()
            ],
            F.lit(False),
        ).alias("_header_ok"),
    )
    data = base.filter((F.col("line_no") > 1) & (F.length(F.trim(F.col("_text"))) > 0))
    data = materialize(data.join(headers, "path", "left").withColumn("_f", fields(F.col("_text"))))
    rows = None
    quarantine = []
    for name, cols in LAYOUTS.items():
        part = data.filter(F.col("_file") == name)
        values: dict[str, Column] = {}
        oks: list[Column] = []
        for i, c in enumerate(cols):
            raw = F.element_at(F.col("_f"), i + 1)
            if c == spec.ID:
                v, ok = parse_whole(raw, "bigint")
            elif c == spec.LABEL and name == "train.csv":
                v, ok = parse_whole(raw, "int")
            elif c == spec.LABEL:
                v, ok = parse_double(raw)
            elif c in spec.RAW_NUMERIC:
                v, ok = parse_double(raw)
            else:
                v, ok = na_to_null(raw), F.lit(True)
            values[c] = v
            oks.append(ok)
        numbers_ok = oks[0]
        for ok in oks[1:]:
            numbers_ok = numbers_ok & ok
        count_ok = F.size("_f") == len(cols)
        reason = (
            F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("header"))
            .when(~count_ok, F.lit("field_count"))
            .when(~numbers_ok, F.lit("number"))
        )
        part = part.withColumn("_reason", reason)
        quarantine.append(part.filter(F.col("_reason").isNotNull()).select("path", "line_no", "line", F.col("_reason").alias("reason")))
        good = part.filter(F.col("_reason").isNull())
        out = []
        for c in ROW_COLUMNS:
            if c in ("path", "line_no"):
                out.append(F.col(c))
            elif c == "score":
                out.append((values[spec.LABEL] if name == "sample_submission.csv" else F.lit(None)).cast("double").alias(c))
            elif c == spec.LABEL:
                out.append((values[c] if name == "train.csv" else F.lit(None)).cast("int").alias(c))
            elif c in values:
                t = "bigint" if c == spec.ID else ("double" if c in spec.RAW_NUMERIC else "string")
                out.append(values[c].cast(t).alias(c))
            else:
                t = "double" if c in spec.RAW_NUMERIC else "string"
                out.append(F.lit(None).cast(t).alias(c))
        good = good.select(*out)
        rows = good if rows is None else rows.unionByName(good)
    rows = materialize(rows)
    headers_bad = base.filter(F.col("line_no") == 1).join(headers, "path").filter(~F.col("_header_ok")).select(
        "path", "line_no", "line", F.lit("header").alias("reason")
    )
    q = quarantine[0]
    for part in quarantine[1:]:
        q = q.unionByName(part)
    return rows, q.unionByName(headers_bad)
