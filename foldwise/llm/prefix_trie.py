"""Conversations that begin alike, as a trie of their turns.

Each node is one beginning shared by some conversations: what it would save to
process their common turns once, how the conversations branch, and which end
there. Distinct conversations are sorted and cut into ranges. Every range
becomes a ternary search tree in one task; only the beginnings at the edges of
a range can occur in several ranges, and those are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.scratch import saved
from foldwise.llm.workers import map_arrow

#: Turns of distinct conversations in one range, on average.
RANGE_TURNS = 400_000
#: Ids of conversations that end alike are gathered in blocks of 2**16 consecutive ids.
_BLOCK_BITS = 16

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_PATH = "array<struct<turn_id: binary, size: bigint>>"
_NODE = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, size long, ends_sha256 string"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path of every conversation: a digest of role and text and the text's UTF-8 length, turn by turn.

    Turns are ordered by `turn`, null first, and rows of one turn by their
    digests. A null role or text is empty. `conversations` may name further
    conv_ids; those without any turn get an empty path. A conversation takes
    about 40 bytes a turn in one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("turn_id"), F.octet_length(text).cast("long").alias("size")).alias("t")
    )
    if conversations is not None:
        rows = rows.unionByName(
            conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True
        )
    ordered = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.turn_id, t["size"])).cast(_PATH).alias("path"))


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted blocks of ids, which pass a running hash one at a time."""
    row = digest = schema = None
    done: list[dict] = []
    for batch in batches:
        if schema is None:
            schema = pa.schema([batch.schema.field(c) for c in ("path", "n_convs", "conv_id")] + [pa.field("ends_sha256", pa.string())])
        for block in batch.to_pylist():
            if row is not None and block["key"] == row["key"]:
                digest.update(b"," + block["ids"].encode())
                row["n_convs"] += block["n_convs"]
                continue
            if row is not None:
                done.append(row | {"ends_sha256": digest.hexdigest()})
            row, digest = block, hashlib.sha256(block["ids"].encode())
        if len(done) >= 10_000:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
    if row is not None:
        yield pa.RecordBatch.from_pylist([*done, row | {"ends_sha256": digest.hexdigest()}], schema=schema)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """path, n_convs, conv_id (the smallest) and ends_sha256 of each distinct path.

    Any number of conversations may be copies of each other: their ids are
    gathered in bounded blocks, and a running hash goes over the blocks.
    """
    key = F.md5(F.array_join(F.transform("path", lambda t: F.hex(t.turn_id)), "").cast("binary"))
    blocks = (
        paths.groupBy(key.alias("key"), F.shiftright("conv_id", _BLOCK_BITS).alias("block"))
        .agg(F.first("path").alias("path"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select(
            *("key", "block", "path"),
            F.size("ids").cast("long").alias("n_convs"),
            F.col("ids")[0].alias("conv_id"),
            F.array_join("ids", ",").alias("ids"),
        )
    )
    return map_arrow(
        blocks.repartition("key").sortWithinPartitions("key", "block"),
        _join_blocks,
        f"path {_PATH}, n_convs long, conv_id long, ends_sha256 string",
    )


class _RangeTree:
    """Ternary search tree of one range: a node's children form a binary tree ordered by turn number."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.low, self.high, self.down = [0], [0], [0]  # 0: none, for the root is nobody's child
        self.n_convs, self.conv_id, self.ends = [0], [None], [None]

    def _add(self, parent: int, turn: int, size: int) -> int:
        for column, value in (
            (self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size),
            (self.low, 0), (self.high, 0), (self.down, 0), (self.n_convs, 0), (self.conv_id, None), (self.ends, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a path from the root on, made where missing."""
        at, nodes = 0, [0]
        for turn, size in zip(turns, sizes):
            child = self.down[at]
            if not child:
                child = self.down[at] = self._add(at, turn, size)
            while self.turn[child] != turn:
                side = self.low if turn < self.turn[child] else self.high
                if not side[child]:
                    side[child] = self._add(at, turn, size)
                child = side[child]
            at = child
            nodes.append(at)
        return nodes


def _medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range. Those at its edges have a key and hold only what lies off the edges."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    number = {turn: i for i, turn in enumerate(sorted({t["turn_id"] for row in rows for t in row["path"]}))}
    digest = list(number)
    paths = [[number[t["turn_id"]] for t in row["path"]] for row in rows]
    order = sorted(range(len(rows)), key=paths.__getitem__)
    tree = _RangeTree()
    edges: dict[int, bytes] = {}
    for place in _medians_first(len(order)):
        row = rows[order[place]]
        nodes = tree.insert(paths[order[place]], [t["size"] for t in row["path"]])
        last = nodes[-1]
        tree.n_convs[last], tree.conv_id[last], tree.ends[last] = row["n_convs"], row["conv_id"], row["ends_sha256"]
        if place in (0, len(order) - 1):
            key = b""
            for node in nodes:
                key = hashlib.md5(key + (digest[tree.turn[node]] if node else b"")).digest()
                edges[node] = key

    size = len(tree.turn)
    children, leaves, savings = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):  # children were made after their parents
        parent = tree.parent[node]
        if node not in edges:
            leaves[node] += not tree.down[node]
            savings[node] += (tree.n_convs[node] - 1) * tree.size[node]
        if node:
            tree.n_convs[parent] += tree.n_convs[node]
            if tree.conv_id[parent] is None or tree.conv_id[node] < tree.conv_id[parent]:
                tree.conv_id[parent] = tree.conv_id[node]
            if node not in edges:
                children[parent] += 1
                leaves[parent] += leaves[node]
                savings[parent] += savings[node]
    columns = [
        pa.array([edges.get(i) for i in range(size)], pa.binary()),
        pa.array([edges.get(p) for p in tree.parent], pa.binary()),
        pa.array(tree.depth, pa.int64()),
        pa.array(tree.conv_id, pa.int64()),
        pa.array([None, *(tree.conv_id[p] for p in tree.parent[1:])], pa.int64()),
        *(pa.array(x, pa.int64()) for x in (tree.n_convs, children, leaves, savings, tree.size)),
        pa.array(tree.ends, pa.string()),
    ]
    found = pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _NODE.split(", ")])
    for start in range(0, size, 50_000):
        yield found.slice(start, 50_000)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish merged edge nodes, which arrive deepest first: each passes its totals on to its parent."""
    waiting: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, savings = waiting.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] += leaves + (row["n_children"] == 0)
            row["saved_tokens"] += savings + (row["n_convs"] - 1) * row["size"]
            if row["parent_key"] is not None:
                above = waiting.setdefault(row["parent_key"], [0, 0, 0])
                above[0] += 1
                above[1] += row["n_leaves"]
                above[2] += row["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations: the node of its last turn, from the root without any turn on.

    `turns` needs conv_id (integer), turn, role and text; see
    `conversation_paths` for their order, nulls and conversations without
    turns. Returns conv_id, the smallest of the conversations that begin so
    (the node's text is turn number `depth` of it); depth; parent_conv_id;
    n_convs; n_children; n_leaves, childless nodes from here on; saved_tokens,
    UTF-8 bytes that need not be processed again from here on when each node
    is processed once; and ends_sha256, of the comma-joined conv_ids, in
    numeric order, of the conversations that end here. Rows without a conv_id
    are left out, repeated rows are turns of their own, and empty tables have
    no nodes.

    Edge nodes are at most twice the number of ranges times the turns of the
    longest conversation; one task adds them up.
    """
    paths = saved(_distinct_paths(conversation_paths(turns, conversations)))
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(-(-total // range_turns) or 1, "path")
    nodes = saved(map_arrow(ranges, _range_nodes, _NODE))
    merged = (
        nodes.where("key is not null")
        .groupBy("key")
        .agg(
            *(F.first(c).alias(c) for c in ("parent_key", "depth", "size")),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256"),
        )
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in merged.schema)
    edges = saved(map_arrow(merged.coalesce(1).sortWithinPartitions(F.desc("depth")), _add_up, schema))
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_conv_id"))
    inner = nodes.where("key is null").drop("key", "size")
    every = inner.unionByName(edges.drop("key", "size").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return every.join(parents, "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("edge_conv_id", "parent_conv_id").alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
