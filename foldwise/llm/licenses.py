"""License statements in texts, with DataFrame functions only.

Signature rules are regular expressions over a text's words. A rule is tried
only on texts that hold its keyword. Where detections overlap, one that lies
inside another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import read_table

#: Phrases whose every place counts, and the label each gives.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: label, keyword, the license's names as an expression over words, versions
FAMILIES = [
    ("gpl", "gnu", "gnu general public license|gnu gpl", "1 0|1|2 0|2|3 0|3"),
    ("gpl", "gpl", "gpl|gplv", "1|2 0|2|3 0|3"),
    ("lgpl", "lesser", "gnu lesser general public license|lesser gpl", "2 1|3 0|3"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl", "2 1|3 0|3"),
    ("agpl", "affero", "gnu affero general public license|affero gpl", "1 0|3 0|3"),
    ("agpl", "agpl", "gnu agpl|agpl", "1 0|3 0|3"),
    ("gfdl", "documentation", "gnu free documentation license", "1 1|1 2|1 3"),
    ("apache", "apache", "apache software license|apache license|apache", "1 0|1 1|2 0|2"),
    ("mpl", "mozilla", "mozilla public license", "1 0|1 1|2 0"),
    ("epl", "eclipse", "eclipse public license", "1 0|2 0"),
    ("cddl", "common development", "common development and distribution license", "1 0|1 1"),
    ("eupl", "european union", "european union public licen[cs]e", "1 0|1 1|1 2"),
    ("osl", "open software", "open software license", "1 0|2 0|2 1|3 0"),
    ("afl", "academic free", "academic free license", "1 1|1 2|2 0|2 1|3 0"),
    ("artistic", "artistic", "artistic license", "1 0|2 0"),
    ("ofl", "open font", "sil open font license|open font license", "1 0|1 1"),
    ("bsl", "boost", "boost software license", "1 0"),
    ("psf", "python", "python software foundation license", "2"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by", "cc by", "cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "cc by sa", "cc by sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc by nc", "cc by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "cc by nd", "cc by nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by", "attribution", "creative commons attribution", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial", "1 0|2 0|2 5|3 0|4 0"),
    ("mit", "mit", "mit license|mit x11 license", ""),
    ("isc", "isc", "isc license", ""),
    ("bsd-2-clause", "bsd", "bsd 2 clause|simplified bsd|2 clause bsd", ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause|new bsd|3 clause bsd", ""),
    ("zlib", "zlib", "zlib license", ""),
    ("unlicense", "unlicense", "unlicense", ""),
    ("proprietary", "all rights", "all rights reserved", ""),
    ("public-domain", "public domain", "public domain", ""),
]

#: priority, confidence, expression around a name N and a version V
SHAPES = [
    (3, 1.0, r"(?:licensed|released|distributed|published|available) under (?:the |a )?(?:terms of the )?(?:N)(?: license)? (?:version |v )?V"),
    (2, 0.9, r"(?:N)(?: license)? (?:version |v )?V"),
    (2, 0.8, r"(?:licensed|released|distributed|published|available) under (?:the |a )?(?:terms of the )?(?:N)"),
    (1, 0.5, r"(?:N)"),
]

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts without any of these hold no license statement that a rule could find.
_GATE = (
    rf"licen[cs]|gnu|gpl|apache|public{_NOT_WORD}domain|rights|creative|cc0|mozilla|bsd"
    rf"|cc{_NOT_WORD}by|(?<![0-9a-z])mit(?![0-9a-z])"
)


def signature_rules() -> list[tuple[str, int, float, str, str]]:
    """label, priority, confidence, keyword and expression of every rule, one for each family, shape and version."""
    rules = []
    for label, keyword, names, versions in FAMILIES:
        for priority, confidence, shape in SHAPES:
            for version in versions.split("|") if "V" in shape else [""]:
                if "V" in shape and not version:
                    continue
                suffix = "-" + version.replace(" ", ".") if version else ""
                expression = shape.replace("V", version).replace("N", names)
                rules.append((label + suffix, priority, confidence, keyword, f"(?<= ){expression}(?= )"))
    return rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, phrase: str, n_words: Column) -> tuple[Column, Column, Column]:
    """Number of places of a phrase among the words, and the first and last word where it starts."""
    parts = F.split(words, f"(?<= ){phrase}(?= )")
    found = F.size(parts) > 1
    first = F.when(found, _spaces(parts[0]) - 1)
    after = _spaces(F.element_at(parts, -1)) - 1
    return F.size(parts) - 1, first, F.when(found, n_words - after - len(phrase.split()))


def _detections(words: Column) -> Column:
    """Every match of every rule whose keyword is present: start and end (characters of the joined words), rule data."""
    rules = F.array(
        *(
            F.struct(*(F.lit(x).alias(n) for x, n in zip(rule, ("label", "priority", "confidence", "keyword", "expression"))))
            for rule in signature_rules()
        )
    )

    def matches(rule: Column) -> Column:
        between = F.split(words, rule.expression)
        texts = F.regexp_extract_all(words, rule.expression, F.lit(0))
        lengths = F.zip_with(between, texts, lambda gap, text: F.struct(F.length(gap).alias("gap"), F.length(text).alias("size")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
        walked = F.aggregate(
            F.filter(lengths, lambda x: x["size"].isNotNull()),
            start,
            lambda acc, x: F.struct(
                (acc.at + x.gap + x["size"]).alias("at"),
                F.concat(acc.found, F.array(F.struct((acc.at + x.gap).alias("start"), (acc.at + x.gap + x["size"]).alias("end")))).alias("found"),
            ),
        )
        return F.transform(
            walked.found,
            lambda x: F.struct(
                x.start.alias("start"),
                (-x.end).alias("minus_end"),
                (-rule.priority).alias("minus_priority"),
                rule.label.alias("label"),
                rule.confidence.alias("confidence"),
            ),
        )

    gated = F.filter(rules, lambda rule: F.contains(words, rule.keyword))
    return F.array_sort(F.flatten(F.transform(gated, matches)))


def _surviving(detections: Column) -> Column:
    """Labels and best confidence of detections that no wider one of at least their priority contains.

    Sorted by start and then by falling end, a detection is contained exactly
    if an earlier one ends no sooner, so one pass with the furthest end per
    priority is enough.
    """
    start = F.struct(
        *(F.lit(0).alias(f"end{p}") for p in (1, 2, 3)),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )

    def step(acc: Column, x: Column) -> Column:
        end, priority = -x.minus_end, -x.minus_priority
        furthest = F.when(priority == 1, F.greatest(acc.end1, acc.end2, acc.end3)).when(
            priority == 2, F.greatest(acc.end2, acc.end3)
        ).otherwise(acc.end3)
        stays = end > furthest
        return F.struct(
            *(F.when(priority == p, F.greatest(acc[f"end{p}"], end)).otherwise(acc[f"end{p}"]).alias(f"end{p}") for p in (1, 2, 3)),
            F.when(stays, F.array_union(acc.labels, F.array(x.label))).otherwise(acc.labels).alias("labels"),
            F.when(stays, F.greatest(acc.score, x.confidence)).otherwise(acc.score).alias("score"),
        )

    return F.aggregate(detections, start, step)


def detect_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every row of `docs` (doc_id, text; other columns are ignored).

    Words are runs of digits, letters and characters beyond ASCII, lower-cased.
    Returns doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (their smallest and largest start, else null), base_labels and
    labels (sorted arrays, the latter with those of the rules) and score (best
    confidence of a surviving detection, 0 without any). Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        F.when(F.lower("text").rlike(_GATE), F.col("text")).alias("text"),
    )
    joined = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower("text"), _NOT_WORD, " ")), F.lit(" "))
    rows = rows.withColumn("words", joined).drop("text")
    places = [_places(F.col("words"), phrase, F.col("n_words")) for phrase, _ in PHRASES]
    labels = F.array(*(F.when(n > 0, F.lit(label)) for (n, _, _), (_, label) in zip(places, PHRASES)))
    result = rows.select(
        "doc_id",
        "n_words",
        F.coalesce(reduce(lambda a, b: a + b, [n for n, _, _ in places]), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(first for _, first, _ in places)).cast("long").alias("first_word"),
        F.greatest(*(last for _, _, last in places)).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(labels)).alias("base_labels"),
        F.when(F.col("words").isNotNull(), _surviving(_detections(F.col("words")))).alias("rules"),
    )
    none = F.array().cast("array<string>")
    return result.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("rules.labels", none))).alias("labels"),
        F.coalesce("rules.score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, comma-joined."""
    found = detect_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
