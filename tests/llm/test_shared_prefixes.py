"""The tree of conversation starts against a plain Python statement of it.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from gaugeworks.llm.prefixes import AllChildren, Branch, insert, shared_prefixes

TURNS = "conv_id long, turn long, role string, text string"


def starts(said):
    """All distinct starts with what shared_prefixes returns of them; ``said`` maps ids to tuples of (role, text)."""
    members, below, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id in sorted(said):
        turns = said[conv_id]
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[b] for b in below[start]) or 1
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[b] for b in below[start])
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {(members[s][0], len(s), members[s[:-1]][0] if s else None, len(members[s]), len(below[s]), leaves[s], saved[s], digest(ends[s])) for s in members}


@pytest.mark.parametrize("run_bytes", [1, 2000, 1 << 22])
def test_starts_of_random_conversations(spark, run_bytes):
    rng = random.Random(run_bytes)
    some = [("user", "a"), ("user", "é" * 9), ("assistant", ""), ("", "b"), ("use", "ra")]
    said = {i: tuple(rng.choice(some) for _ in range(rng.choice([0, 1, 3, 6]))) for i in range(150)}
    said |= {i: said[3] + (("user", f"own {i % 60}"),) for i in range(200, 400)}  # a wide node, also of copies
    rows = [(i, n if n else None, role or None, text or None) for i, turns in said.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    got = shared_prefixes(spark.createDataFrame(rows, TURNS).repartition(4), ids, run_bytes=run_bytes).collect()
    assert len(got) == len(starts(said)) and set(map(tuple, got)) == starts(said)


def test_long_conversations_need_no_deep_calls(spark):
    said = {i: (("user", "x"),) * i for i in (0, 1, 3000, 3001)}
    rows = [(i, n, *turn) for i, turns in said.items() for n, turn in enumerate(turns)]
    got = shared_prefixes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(0,)], "conv_id long")).collect()
    assert set(map(tuple, got)) == starts(said)


def test_odd_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert shared_prefixes(none).count() == 0
    rows = [(None, 0, "user", "lost", 1), (5, 0, "user", "a", 1), (5, 0, "user", "a", 2)]
    clash = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    assert sorted(map(tuple, shared_prefixes(clash).collect())) == sorted(starts({5: (("user", "a"),) * 2}), key=lambda r: r[1])


def test_nodes_grow_with_their_children():
    root = Branch(b"")
    keys = [bytes([i, j]) for i in range(256) for j in (1, 2)]
    for key in keys:
        insert(root, key, key)
    assert isinstance(root.children, AllChildren) and root.count == 256
    assert [node.path + below.path for _, node in root.children.items() for _, below in node.children.items()] == keys
