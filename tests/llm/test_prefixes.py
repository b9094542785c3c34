"""The prefix trie of conversations against brute force (all chat turns are made up)."""

import hashlib
import random
from collections import defaultdict

import pytest

from actlens.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Every distinct beginning with its members, children and totals."""
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    out = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                 saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("component", [2, 5, prefixes.COMPONENT])
def test_totals_match_brute_force(spark, component):
    rng = random.Random(3)
    said = [("user", "hello there you"), ("assistant", "yes"), ("user", ""), ("", "what  is\tthis")]
    conversations = {i: [rng.choice(said) for _ in range(rng.randint(1, 7))] for i in range(120)}
    conversations |= {i: [said[0], said[1]] for i in range(200, 230)}  # many equal ones
    conversations[500] = [said[i % 3] for i in range(60)]
    conversations[900] = []
    rows = [(i, n or None, role or None, text or None, "x")
            for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None)], SCHEMA)
    ids = spark.createDataFrame([(900,), (None,), (500,)], "conv_id long")
    found = prefixes.prefix_trie(turns, ids, component)
    assert {tuple(r) for r in found.collect()} == brute_force(conversations)


def test_long_conversations_hash_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", 4)
    conversations = {1: [("user", str(i)) for i in range(30)], 2: [("user", str(i)) for i in range(17)], 3: [("user", "0")]}
    rows = [(i, n, *turn, None) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), component=8)
    assert {tuple(r) for r in found.collect()} == brute_force(conversations)


def test_equal_turn_numbers_have_a_fixed_order(spark):
    rows = [(i, None, "user", text, None) for i in range(5) for text in ("b", "a", "a", "c")]
    found = [prefixes.prefix_trie(spark.createDataFrame(r, SCHEMA)).count() for r in (rows, rows[::-1])]
    assert found == [5, 5]


def test_an_empty_table(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
