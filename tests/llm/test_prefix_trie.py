"""The trie of beginnings against brute force, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from revlens.llm import prefix_trie


def brute_force(conversations):
    """Rows per distinct beginning; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda x: [y for y in members if len(y) == len(x) + 1 and y[:len(x)] == x]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
                    sum(not children(x) for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("band", [3, 1024])
def test_trie_equals_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "CLASS_BITS", 2)
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rng = random.Random(3)
    say = lambda: (rng.choice(["user", "", None]), rng.choice(["a", "bé", None]))
    talks = {k: [say() for _ in range(rng.randrange(1, 6))] for k in range(-3, 60)}
    talks |= {k: [("user", "same")] * 9 for k in range(100, 130)}  # many copies of one conversation
    rows = [(c, None if t == 0 else t, *turn, 1) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(3)
    empty = spark.createDataFrame([(200,), (201,), (5,)], "conv_id bigint")
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()} | {200: [], 201: []}
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(table, empty).collect()), key=str)
    assert got == brute_force(clean)


def test_odd_tables(spark):
    table = spark.createDataFrame([(None, 1, "user", "a"), (None, 1, "user", "a"), (1, None, None, "x" * 100000)],
                                  "conv_id bigint, turn int, role string, text string")
    got = {(r.depth, r.n_convs, r.n_children) for r in prefix_trie.prefix_trie(table).collect()}
    assert got == {(0, 2, 2), (1, 1, 1), (2, 1, 0), (1, 1, 0)}
    assert prefix_trie.prefix_trie(table.limit(0)).collect() == []


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    low[:2000], high[2000:4000] = 7, 9  # digests that agree in one half
    table = prefix_trie.SlotTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(5000))
    assert (table.slots(low, high) == -1).all()
