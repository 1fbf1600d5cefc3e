"""The tree of conversation turns against a brute-force version, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from sirenflow.llm.turn_tree import medians_first, turn_tree


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_tree_equals_brute_force(spark, partitions):
    #: Made-up turns; a third of the conversations are equal, so some ranges hold nothing but copies, and some share turns with several others.
    pick = random.Random(partitions)
    turn = lambda: (pick.choice(["user", ""]), pick.choice(["", "yes", "no no", "a b c"]))
    conversations = {n: (("user", "hello there"),) * 3 if n % 3 == 0 else tuple(turn() for _ in range(pick.randint(0, 5))) for n in range(150)}
    rows = [(c, n, role or None, text or None, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 0)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in turn_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_order_of_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, 2, "user", "last"), (5, None, "user", "first"), (5, 1, None, "middle"), (5, 1, None, "middle")], "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in turn_tree(turns).collect()} == brute_force({5: (("user", "first"), ("", "middle"), ("", "middle"), ("user", "last"))})
    assert turn_tree(turns.limit(0)).count() == 0


def test_medians_come_first():
    assert list(medians_first(7)) == [3, 1, 5, 0, 2, 4, 6]
    assert sorted(medians_first(100)) == list(range(100))
