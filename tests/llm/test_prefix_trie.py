"""The prefix trie: every node's numbers as counted from plain lists of turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from canasta.llm import prefix_trie


def _expected(turns, silent=()):
    """All nodes, from every prefix of every conversation."""
    whole = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in turns:
        whole[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(ts)] for c, ts in whole.items()}
    members = defaultdict(list)
    for conv, ts in whole.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", node[-1][1]))
            up = node[:-1]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    )


def _made_up_turns() -> list[tuple]:
    """Invented conversations with many shared starts, exact copies, repeated and missing turn numbers, NULL roles and texts."""
    pick, turns = random.Random(3), []
    for conv in range(150):
        for turn in range(pick.choice([1, 2, 4, 9])):
            turns.append((conv, turn, pick.choice(["user", "user", None]), pick.choice(["hello there", "hello there", "", None, "a\tb  c"])))
    turns += [(c, t, "user", "same words again") for c in range(1000, 1060) for t in range(40)]
    return turns + [(1, None, "system", "first"), (1, 0, "user", "again"), (1, 0, "user", "again"), (-7, 0, "user", "below zero"), (-7, 3, "", "é ñ")]


@pytest.mark.parametrize("shard_turns", [1 << 18, 40])
def test_every_node_equals_plain_counting(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    turns = _made_up_turns()
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*{t[0] for t in turns}, 5000, 5001, 5001, None]], "conv_id long")
    found = sorted(tuple(r) for r in prefix_trie.prefix_trie(table, ids, shard_turns).collect())
    assert found == _expected(turns, silent=[5000, 5001])


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    found = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == _expected([], silent=[3, 4])


def test_slots_are_dense_and_strangers_are_told_apart():
    random_digests = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, (2, 5000))
    table = prefix_trie.SlotTable(*random_digests)
    assert sorted(table.find(*random_digests)) == list(range(5000))
    assert (table.find(random_digests[0], random_digests[1] + 1) == -1).all()
    assert list(prefix_trie.SlotTable(*np.zeros((2, 0), dtype=np.int64)).find(*random_digests[:, :2])) == [-1, -1]
