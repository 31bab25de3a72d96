import random

import numpy as np

from foldwise.llm.components import connected_components
from foldwise.llm.minhash import drop_near_duplicates, near_duplicates, signature


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_path_and_a_star(frame):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    rows = connected_components(frame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_documents_match_brute_force(frame):
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.randrange(1, 5)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    linked = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    docs = frame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, component_id long")
    rows = near_duplicates(docs, width=4).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(x) for i, x in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(range(len(sets)), linked)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_of_changed_copies_matches_brute_force(frame):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(304)]
    copies = []
    for _ in range(700):
        copy = list(words)
        for at in rng.sample(range(len(copy)), 5):
            copy[at] = f"x{rng.randrange(10**6)}"
        copies.append(copy)
    sets = [{hash(tuple(copy[i : i + 5])) for i in range(len(copy) - 4)} for copy in copies]
    shared = ((i, j, len(sets[i] & sets[j])) for i in range(len(sets)) for j in range(i))
    linked = [(i, j) for i, j, n in shared if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n)]
    rows = near_duplicates(frame([(i, " ".join(x)) for i, x in enumerate(copies)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(range(len(sets)), linked)


def test_very_large_unrelated_sets_have_different_signatures():
    rng = np.random.default_rng(4)
    left, right = (rng.integers(0, 1 << 63, 10**6).astype(np.uint64) for _ in range(2))
    assert (signature(left) == signature(right)).mean() < 0.05
    assert (signature(left) == signature(np.concatenate((left, right[:50_000])))).mean() > 0.8


def test_dropping_keeps_columns_null_ids_and_one_repeated_row(frame):
    rows = [(2, "a b c d e f", "x"), (1, "A b c d e f", "y"), (3, "other words", None), (3, "other words", None), (None, "a b c d e f", "z")]
    kept = drop_near_duplicates(frame(rows, "doc_id long, text string, kept string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)
