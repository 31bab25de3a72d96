"""Content fingerprints of tables and delivered files.

A table fingerprint is order-free: each row is serialised with explicit NULLs
(so NULL, NaN and values differ) and hashed twice with independent seeds; the
hashes are summed as exact decimals, so the result depends on the multiset of
rows only and partial sums merge in any order. Column names enter through the
serialised keys and an ordered-name hash.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUM = "decimal(38,0)"


def row_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: row_count and fingerprint (hex) of `df`'s rows and ordered column names."""
    js = row_json(df)
    h1 = F.xxhash64(F.lit("a"), js).cast(_SUM)
    h2 = F.xxhash64(F.lit("b"), js).cast(_SUM)
    names = "\x1f".join(df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(h1), F.lit(0).cast(_SUM)).alias("_s1"),
        F.coalesce(F.sum(h2), F.lit(0).cast(_SUM)).alias("_s2"),
    )
    fp = F.sha2(
        F.concat_ws("|", F.lit(names), F.col("row_count").cast("string"), F.col("_s1").cast("string"), F.col("_s2").cast("string")),
        256,
    )
    return agg.select(F.col("row_count").cast("long").alias("row_count"), fp.alias("fingerprint"))


def file_digests(lines: DataFrame) -> DataFrame:
    """(path, n_lines, n_bytes, sha256) of files given as (path, line_no, line).

    SHA-256 is sequential within a file, so each file's lines are streamed in
    line order through one hash state inside a task: lines are range
    partitioned by path and sorted, and a pandas batch iterator updates the
    state without ever holding a whole file. Different files hash in parallel.
    """
    ordered = lines.select("path", "line_no", "line").repartition("path").sortWithinPartitions("path", "line_no")

    def digest(batches):
        states: dict[str, list] = {}
        order: list[str] = []
        for pdf in batches:
            for path, line in zip(pdf["path"], pdf["line"]):
                st = states.get(path)
                if st is None:
                    st = [hashlib.sha256(), 0, 0]
                    states[path] = st
                    order.append(path)
                data = ("" if line is None else line).encode("utf-8") + b"\n"
                st[0].update(data)
                st[1] += 1
                st[2] += len(data)
            if len(order) > 1:
                done = order[:-1]
                yield pd.DataFrame(
                    {
                        "path": done,
                        "n_lines": [states[p][1] for p in done],
                        "n_bytes": [states[p][2] for p in done],
                        "sha256": [states[p][0].hexdigest() for p in done],
                    }
                )
                for p in done:
                    del states[p]
                order = order[-1:]
        if order:
            yield pd.DataFrame(
                {
                    "path": order,
                    "n_lines": [states[p][1] for p in order],
                    "n_bytes": [states[p][2] for p in order],
                    "sha256": [states[p][0].hexdigest() for p in order],
                }
            )

    return ordered.mapInPandas(digest, "path string, n_lines bigint, n_bytes bigint, sha256 string")
