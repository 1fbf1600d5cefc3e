"""The tree of turns that conversations share, from their common openings to their ends.

Conversations are sorted by their turns and cut into ranges. Each task holds the turns of its
range in a ternary search tree. Nodes that lie in one range only are complete there; those on
the edge of a range, where the next one may go on, are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .tables import written

#: Bytes of a turn's content hash. A conversation's path is the hashes of its turns in a row.
KEY = 16
NODES = pa.schema([("shard", pa.int32()), *((name, pa.int64()) for name in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "words_to")),
    ("ends_sha256", pa.string()), ("ends", pa.string()), ("edge", pa.binary()), ("parent_edge", pa.binary()), ("on_first", pa.bool_()), ("on_last", pa.bool_())])
WORD = r"[^\x20\x09-\x0D]+"


class TurnTree:
    """Sequences of turn numbers as a tree; the children of a node form a binary search tree of their own."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.child = [-1], [0], [0], [0]
        self.parent, self.depth, self.words, self.members, self.least, self.ends = [-1], [0], [0], [0], [None], [""]

    def step(self, node: int, turn: int, words: int) -> int:
        """The child of ``node`` for a turn, made if it is new. 0, the root, stands for no node."""
        links, place, at = self.child, node, self.child[node]
        while at and self.turn[at] != turn:
            links = self.low if turn < self.turn[at] else self.high
            place, at = at, links[at]
        if not at:
            at = links[place] = len(self.turn)
            for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.child, 0), (self.parent, node), (self.depth, self.depth[node] + 1),
                                  (self.words, words), (self.members, 0), (self.least, None), (self.ends, "")):
                column.append(value)
        return at

    def walk(self, turns: list[int], words: list[int]) -> int:
        node = 0
        for turn, n in zip(turns, words):
            node = self.step(node, turn, n)
        return node

    def totals(self) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved words of all nodes, and their members, summed from the last node made to the first: children come after parents."""
        children, leaves, saved = ([0] * len(self.turn) for _ in range(3))
        for node in range(len(self.turn) - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.words[node]
            above = self.parent[node]
            if above >= 0:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
                self.members[above] += self.members[node]
                self.least[above] = self.least[node] if self.least[above] is None else min(self.least[above], self.least[node])
        return children, leaves, saved


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1 in an order that keeps a search tree balanced: the middle, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, conversations: list[tuple[bytes, list[int], str, int]]) -> Iterator[dict]:
    """The nodes of one range, from its distinct conversations in order: path, words per turn, ids of those that have it, their number.

    Nodes on the first or last path carry a hash of their path, and their ends as text.
    """
    paths = [[path[i:i + KEY] for i in range(0, len(path), KEY)] for path, *_ in conversations]
    numbers = {key: n for n, key in enumerate(sorted(set().union(*paths)))}
    tree = TurnTree()
    for at in medians_first(len(paths)):
        _, words, ids, n = conversations[at]
        node = tree.walk([numbers[key] for key in paths[at]], words)
        tree.ends[node], tree.members[node], tree.least[node] = ids, n, int(ids.partition(",")[0])
    children, leaves, saved = tree.totals()

    edges, words_to, on = {}, {}, ({0}, {0})
    for side, at in enumerate((0, -1)):
        node, edge, total = 0, b"", 0
        edges[0], words_to[0] = edge, 0
        for key, n in zip(paths[at], conversations[at][1]):
            node, edge, total = tree.step(node, numbers[key], n), hashlib.blake2b(edge + key, digest_size=KEY).digest(), total + n
            edges[node], words_to[node] = edge, total
            on[side].add(node)
    for node, above in enumerate(tree.parent):
        edge, ends = edges.get(node), tree.ends[node]
        yield {"shard": shard, "depth": tree.depth[node], "conv_id": tree.least[node], "parent_conv_id": tree.least[above] if node else None,
               "n_convs": tree.members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
               "words": tree.words[node], "words_to": words_to.get(node), "ends_sha256": hashlib.sha256(ends.encode()).hexdigest() if edge is None else None,
               "ends": ends if edge is not None else None, "edge": edge, "parent_edge": edges.get(above), "on_first": node in on[0], "on_last": node in on[1]}


def _nodes_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a task's range, from rows (path, words, conv_id) in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    conversations = []
    for path, same in groupby(rows, key=lambda row: row[0]):
        _, words, first = next(same)
        ids = [str(first), *(str(conv_id) for _, _, conv_id in same)]
        conversations.append((path, words, ",".join(ids), len(ids)))
    if conversations:
        found = []
        for node in shard_nodes(TaskContext.get().partitionId(), conversations):
            found.append(node)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, NODES)
                found = []
        yield pa.RecordBatch.from_pylist(found, NODES)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(edge, ends_sha256) from rows (edge, shard, ends) in order; the texts of an edge pass through one by one."""
    rows = (row for batch in batches for row in zip(batch["edge"].to_pylist(), batch["ends"].to_pylist()))
    for edge, texts in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), b""
        for _, ends in texts:
            if ends:
                digest.update(between + ends.encode())
                between = b","
        yield pa.RecordBatch.from_pydict({"ended_edge": [edge], "ends_sha256": [digest.hexdigest()]})


def _repeats(edges: DataFrame) -> DataFrame:
    """What to take off the sums of the nodes that two neighbouring ranges share.

    The shared nodes are the common beginning of one range's last path and the next one's first.
    Each counts as a child twice, and takes off its words twice. If all of the last path is
    shared, its end counts as a leaf though it isn't one or is counted again.
    """
    ranges = edges.where("depth = 0").select("shard").withColumn("next", F.lead("shard").over(Window.orderBy("shard")))  # one row a range
    firsts = edges.where("on_first").select(F.col("shard").alias("next"), F.col("edge"))
    shared = edges.where("on_last").join(ranges, "shard").join(firsts, ["next", "edge"])
    common = shared.groupBy("shard").agg(F.max("depth").alias("last_depth"), F.max("words_to").alias("last_words_to"), F.max((F.col("n_children") == 0).cast("long")).alias("whole"))
    return shared.join(common, "shard").select(
        "edge", (-(F.col("depth") < F.col("last_depth")).cast("long")).alias("n_children"), (-F.col("whole")).alias("n_leaves"),
        (F.col("last_words_to") - F.col("words_to") + F.col("words")).alias("saved_tokens"))


def turn_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text): each distinct beginning of a conversation, from the empty one on.

    Members of a node are the conversations that begin with it. conv_id is the smallest of them and
    names the node together with its depth; n_convs is their number. n_leaves counts the nodes
    without children below a node or itself, and saved_tokens the words that needn't be
    stored again when members share turns. ends_sha256 hashes the ids, joined by commas, of the
    conversations that end at the node.

    Turns are ordered by turn, null first, and those with an equal turn by a hash of role and
    text; repeated rows are repeated turns.
    A null role or text counts as empty. Conversations without turns count if ``conversations``
    (conv_id) lists them. Rows with a null conv_id belong to no conversation. A conversation's hashes and
    word counts, about 20 bytes a turn, pass through a task whole; its texts don't.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    path = F.unhex(F.array_join("t.key", ""))
    nodes = written(rows.select(path.alias("path"), F.col("t.words").alias("words"), "conv_id").sort("path", "conv_id").mapInArrow(_nodes_by_range, from_arrow_schema(NODES)), "turn-nodes")

    edges = nodes.where("edge IS NOT NULL")
    merged = (edges.unionByName(_repeats(edges), allowMissingColumns=True).groupBy("edge").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_edge").alias("parent_edge"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))))
    ends = edges.select("edge", "shard", "ends").repartition("edge").sortWithinPartitions("edge", "shard").mapInArrow(_hashed_ends, "ended_edge binary, ends_sha256 string")
    merged = written(merged.join(ends, F.col("edge") == F.col("ended_edge")).drop("ended_edge"), "turn-edges")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("edge IS NULL")
    below = inner.where("parent_edge IS NOT NULL").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("edge").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_edge IS NULL").select(columns).unionByName(below.join(parents, F.col("parent_edge") == F.col("above"), "left").select(columns))
