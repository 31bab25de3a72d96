"""Secrets in texts: assigned passwords, access keys, hex keys and tokens with an embedded checksum.

One Aho-Corasick pass finds the keywords of all kinds. The expression of a kind
is only tried where one of its keywords begins, and tokens that carry a
checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import text_slices
from foldwise.llm.workers import map_arrow
from foldwise.sources.tables import read_table

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "github", "npm")
PLACEHOLDER = "[SECRET]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_GITHUB = re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])")

_KEYWORDS = {
    0: ("password", "passwd", "secret", "token", "apikey", "api_key"),
    1: ("akia",),
    3: ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    4: ("npm_",),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_BYTES = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
_HEX_RUN = b"\x01" * 24

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the others, in base 62."""
    value = 0
    for digit in token[-6:]:
        value = 62 * value + _DIGITS.index(digit)
    return value == zlib.crc32(token[:-6].encode())


_ACCEPT = {
    0: (_ASSIGN, lambda m: len(m[2]) >= 6),
    1: (_ACCESS, lambda m: len(m[0]) >= 20),
    3: (_GITHUB, lambda m: checksum_holds(m[1])),
    4: (_NPM, lambda m: checksum_holds(m[1])),
}


def keyword_automaton():
    """Aho-Corasick automaton of all lower-case keywords, each with its kind and length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in code points, leftmost and non-overlapping within a kind."""
    data = text.encode()
    lower = text.lower() if len(data) == len(text) else data.lower().decode()
    hits: dict[int, list[int]] = {}
    for end, (kind, length) in automaton.iter(lower):
        hits.setdefault(kind, []).append(end + 1 - length)
    spans = []
    for kind, starts in hits.items():
        expression, accept = _ACCEPT[kind]
        free = 0
        for start in sorted(starts):
            if start >= free and (found := expression.match(text, start)):
                free = found.end()
                if accept(found):
                    spans.append((start, kind, free))
    if _HEX_RUN in data.translate(_HEX_BYTES):
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for part in text_slices(batch):
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(text or "", automaton)]
                for text in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found, pa.list_(kind_of))], names=["doc_id", "spans"]
            )


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end; code points, end exclusive) for every row of `docs`.

    Null and empty texts have no spans. Repeated rows are scanned each for itself.
    """
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _scan, f"doc_id long, spans {_SPANS}")


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, free = [], 0
    for start, _, end in spans:
        if start >= free:
            parts += [text[free:start], PLACEHOLDER]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    for batch in batches:
        for part in text_slices(batch):
            texts = part.column("text").to_pylist()
            spans = [secret_spans(text or "", automaton) for text in texts]
            columns = dict(zip(part.schema.names, part.columns))
            if any(spans):
                clean = pa.array([_without(x, s) if s else x for x, s in zip(texts, spans)], part.schema.field("text").type)
                columns["text"] = clean
                if "n_chars" in columns:
                    changed = pa.array(np.array([bool(s) for s in spans]))
                    length = pc.utf8_length(clean).cast(columns["n_chars"].type)
                    columns["n_chars"] = pc.if_else(changed, length, columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every secret replaced by a placeholder, and n_chars brought up to date where it is present.

    Overlapping secrets share one placeholder. All rows stay.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, _redact, schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the spans of the first three kinds."""
    spans = find_secrets(read_table(spark, data_dir, "documents"))
    listed = F.transform("spans", lambda x: F.concat_ws(":", x.kind, x.start, x.end))
    base = F.filter(listed, lambda x: ~x.startswith("github:") & ~x.startswith("npm:"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(listed, ",").alias("spans"),
    )
