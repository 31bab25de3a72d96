"""Benchmark texts inside documents, also those that repeat themselves, against a brute-force tiling."""

import random

from foldwise.llm.decontaminate import contaminated


def covered(item, text, shortest=5):
    """Share of the item's words in greedy tiles, by trying every pair of places."""
    free, open_text, done = [True] * len(item), [True] * len(text), 0
    shortest = min(shortest, len(item))
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free[i + n] and open_text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return done / len(item)
        free[i : i + n] = open_text[j : j + n] = [False] * n
        done += n


def test_tiling_matches_brute_force(frame):
    rng = random.Random(4)
    lines = [[f"l{k}w{i}" for i in range(rng.choice([6, 7, 10]))] for k in range(12)]
    items = [sum((rng.choice(lines) for _ in range(rng.randrange(1, 5))), []) for _ in range(12)]
    docs = []
    for i in range(60):
        parts = [rng.choice(lines + [[f"d{i}x{j}" for j in range(4)]]) for _ in range(rng.randrange(1, 7))]
        docs.append(sum(parts, []))
    found = contaminated(
        frame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string"),
        frame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    ).collect()
    expected = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items) if covered(item, doc) >= 0.8}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 10


def test_repeated_lines_and_short_items(frame):
    line = "one two three four five six seven eight nine ten"
    items = [(1, " ".join([line] * 7)), (2, "who wrote this play"), (3, "two words"), (4, " ".join(["the same thing again and"] * 2))]
    docs = [
        (1, f"before {items[0][1]} after"), (2, "So, who wrote this play? Nobody knows."), (3, "two words more"), (4, "Two words."),
        (5, "the same thing again and x y the same thing again and"), (6, "who wrote this"), (7, line),
    ]
    found = contaminated(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (4, 3), (5, 4)}
