import hashlib
import random

from foldwise.llm.prefix_trie import prefix_trie


def expected_nodes(paths):
    """Nodes by brute force over {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(own) if len(paths[i]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(y[:-1] == x for y in below if y) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_nodes_match_brute_force_over_many_ranges(frame):
    # All turns are made up for the test.
    rng = random.Random(2)
    paths = {}
    for i in range(400):
        start = paths[rng.choice(list(paths))][: rng.randrange(6)] if paths and rng.random() < 0.8 else []
        paths[i * 40_000 if i % 7 else i] = start + [
            (rng.choice(["user", "assistant", ""]), rng.choice(["a", "ä", "", "hello there", "2:x"])) for _ in range(rng.randrange(4))
        ]
    copy = [("user", "same"), ("assistant", "for all")]
    paths |= {-i: copy for i in range(1, 300)}
    rows = [(i, turn, role or None, text or None, 0) for i, path in paths.items() for turn, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    turns = frame(rows, "conv_id long, turn int, role string, text string, size int")
    ids = frame([(i, 1) for i in paths] + [(None, 1)], "conv_id long, turn int")
    for range_turns in (50, 10**6):
        found = prefix_trie(turns, ids, range_turns).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_nodes(paths)


def test_null_turns_come_first_and_repeated_rows_count(frame):
    rows = [(1, 0, "u", "b"), (1, None, "u", "a"), (2, 0, "u", "a"), (2, 0, "u", "a"), (None, 0, "u", "lost")]
    found = prefix_trie(frame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert set(map(tuple, found)) == expected_nodes({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "a")]})


def test_no_conversations(frame):
    assert prefix_trie(frame([], "conv_id long, turn int, role string, text string")).collect() == []
