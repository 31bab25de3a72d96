import random
import re
from collections import Counter

from foldwise.llm.source_audit import source_divergence


def expected_rows(docs, least_docs, top):
    """The audit by brute force over (text, lang, source)."""
    docs = [[x or "" for x in row] for row in docs]
    found = []
    for lang in {row[1] for row in docs}:
        texts = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), s) for t, l, s in docs if l == lang]
        in_docs = Counter(term for terms, _ in texts for term in set(terms))
        kept = [term for term, n in in_docs.items() if n >= least_docs]

        def frequencies(own):
            count = Counter(term for terms in own for term in terms)
            total = sum(count[term] for term in kept)
            return count, {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        _, average = frequencies([terms for terms, _ in texts])
        sources = {s: frequencies([terms for terms, own in texts if own == s]) for s in {s for _, s in texts}}
        for source, (count, own) in sources.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, (_, other) in sources.items() if name != source]
            terms = [(average[t] - own[t], t.encode()) for t in kept if count[t] and own[t] > average[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(rows)]
    return found


def test_audit_matches_brute_force(frame):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdÄé𝔘￮x" for b in ("", "a", "B", "ß", "zz")]
    docs = []
    for i in range(400):
        lang = rng.choice(["en", "en", "de", None])
        liked = words[: rng.randrange(5, len(words))]
        text = rng.choice([" ", "-1_", "\n"]).join(rng.choice(liked) for _ in range(rng.randrange(30)))
        docs.append((rng.choice([text, text, None, ""]), lang, rng.choice(["s1", "s2", "", None, "é"])))
    docs += [("rare words only", "xx", "s1"), (None, "xx", "s2"), ("9 9", "yy", "s1")]
    for top in (3, 50):
        rows = source_divergence(frame([(*row, i) for i, row in enumerate(docs)], "text string, lang string, source string, count int"), 30, top)
        assert sorted(map(tuple, rows.collect())) == sorted(expected_rows(docs, 30, top))


def test_no_documents(frame):
    assert source_divergence(frame([], "text string, lang string, source string")).collect() == []
