"""Subtree totals and conversation prefixes against plain recursion. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from settlewise.llm.prefix_trie import shared_prefixes
from settlewise.llm.tree_contraction import subtree_totals

TURNS = "conv_id bigint, turn int, role string, text string, depth string"


def plain_totals(parents, values):
    totals = Counter()
    for node, value in values.items():
        while node is not None:
            totals[node] += value
            node = parents.get(node)
    return {node: totals[node] for node in values}


@pytest.mark.parametrize("shape", ["chain", "comb", "star", "random", "forest"])
def test_subtree_totals(spark, shape):
    rng, count = random.Random(5), 60
    above = {"chain": lambda i: i - 1, "comb": lambda i: i - 2 + i % 2, "star": lambda i: 0,
             "random": lambda i: rng.randrange(i), "forest": lambda i: None if i % 20 == 0 else i - 1 - rng.randrange(min(3, i % 20))}[shape]
    parents = {i: above(i) if i else None for i in range(count)}
    values = {i: rng.randint(0, 9) for i in parents}
    names = rng.sample(range(1000), count)
    tree = spark.createDataFrame([(names[i], None if p is None else names[p], values[i]) for i, p in parents.items()], "node int, parent int, v bigint")
    found = {row.node: row.v for row in subtree_totals(tree, ["v"]).collect()}
    assert found == {names[i]: v for i, v in plain_totals(parents, values).items()}


def test_trees_that_are_none(spark):
    for links in [(1, 2), (2, 1)], [(1, 2), (2, 3), (3, 1), (4, None), (5, 4), (6, 5)]:
        tree = spark.createDataFrame([(*link, 1) for link in links], "node int, parent int, v bigint")
        with pytest.raises(ValueError, match="ring"):
            subtree_totals(tree, ["v"])
    assert subtree_totals(tree.where("false"), ["v"]).count() == 0


def plain_prefixes(turns, conversations=()):
    convs = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(row[2:] for row in sorted(rows)) for c, rows in convs.items()}
    members = defaultdict(list)
    for c, rows in convs.items():
        for depth in range(len(rows) + 1):
            members[rows[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(ids) if convs[c] == node) for node, ids in members.items()}
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items()}


def result(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_shared_prefixes(spark):
    rng, turns = random.Random(8), []
    for conv in rng.sample(range(100_000), 80):
        for turn in range(rng.randint(1, 5)):
            turns.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["hello", "grüß dich", "", None]), "x"))
    frame = spark.createDataFrame(turns, TURNS)
    assert result(shared_prefixes(frame)) == plain_prefixes(turns)
    more = spark.createDataFrame([(5,), (None,), (turns[0][0],)], "conv_id bigint")
    assert result(shared_prefixes(frame, more)) == plain_prefixes(turns, [5, turns[0][0]])


def test_a_growing_conversation_stored_after_each_turn(spark):
    turns = [(conv, turn, "user", f"turn {turn}", None) for conv in range(25) for turn in range(conv + 1)]
    assert result(shared_prefixes(spark.createDataFrame(turns, TURNS))) == plain_prefixes(turns)


def test_odd_turns(spark):
    turns = [(1, None, "user", "first", None), (1, 3, "user", "second", None), (2, 7, "user", "first", None), (None, 1, "user", "lost", None),
             (3, 1, "user", "again", None), (3, 1, "user", "again", None)]
    frame = spark.createDataFrame(turns, TURNS)
    assert result(shared_prefixes(frame)) == plain_prefixes(turns)
    assert result(shared_prefixes(frame.where("false"))) == set()
