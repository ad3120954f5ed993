"""The prefix trie against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from placeyard.llm import conversation_trie

# All conversations here are made up for the test.
SCHEMA = "conv_id long, turn long, role string, text string, block int, total string"


def trie(conversations):
    """(conv_id, depth) -> values of each node; ``conversations`` maps ids to lists of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes, leaves, saved = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[p] for p in below)
        ids = ",".join(map(str, sorted(ends[path])))
        parent = min(members[path[:-1]]) if path else None
        nodes[min(members[path]), len(path)] = (
            parent, len(members[path]), len(below), leaves[path], saved[path], hashlib.sha256(ids.encode()).hexdigest()
        )
    return nodes


def nodes_of(frame):
    rows = frame.collect()
    nodes = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert len(nodes) == len(rows)
    return nodes


def test_nodes_equal_a_trie_in_memory(spark):
    chance = random.Random(4)
    texts = ["", "a", "bé", "long text " * 3]
    conversations = {i: [(chance.choice("ua"), chance.choice(texts)) for _ in range(chance.choice([0, 1, 3, 8, 9, 20]))] for i in range(-3, 120)}
    for copy in range(200, 230):  # one long conversation many times, some cut where a block ends
        conversations[copy] = [("u", str(n)) for n in range((40, 16, 17)[copy % 3])]
    rows = [(c, n, role, text, 1, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes_of(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == trie(conversations)


def test_many_conversations_ending_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_RUN", 7)
    conversations = {i: [("u", "same")] for i in range(-20, 100)}
    rows = [(c, None, "u", "same", None, None) for c in conversations]
    assert nodes_of(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie(conversations)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, None, None, 0, ""), (1, 2, "u", None, 0, ""), (1, 2, "u", None, 0, ""), (None, 1, "u", "x", 0, ""), (2, 0, "", "", 0, "")]
    assert nodes_of(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie(
        {1: [("", ""), ("u", ""), ("u", "")], 2: [("", "")]}
    )


@pytest.mark.parametrize("with_ids", [False, True])
def test_no_conversations(spark, with_ids):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(empty, empty if with_ids else None).collect() == []
