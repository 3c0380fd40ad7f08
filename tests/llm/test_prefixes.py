"""The tree of conversation beginnings against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from sensorlens.llm.prefixes import TernaryTree, _middles, prefix_tree


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes of the tree, each from a look at all conversations."""
    members: dict[tuple, list[int]] = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in members}
    own = {node: (len(ids) - 1) * (len(node[-1][1].split()) if node else 0) for node, ids in members.items()}
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
            sum(not children[other] for other in below[node]), sum(own[other] for other in below[node]),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _invented(rng: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with few different turns, so that many begin alike; a third are copies of one."""
    turn = lambda: (rng.choice(["user", "assistant"]), " ".join("abc"[: rng.randrange(4)]))
    common = [turn() for _ in range(4)]
    return {i * 7: common if i % 3 == 0 else [turn() for _ in range(rng.randrange(6))] for i in range(n)}


@pytest.mark.parametrize("shard_turns", [200_000, 40])
def test_nodes_match_brute_force(spark, shard_turns):
    made = _invented(random.Random(8), 300)
    rows = [(key, place, *turn, 1) for key, turns in made.items() for place, turn in enumerate(turns)]
    random.Random(9).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_convs int")
    ids = spark.createDataFrame([(key,) for key in made], "conv_id long")
    found = prefix_tree(turns, ids, shard_turns=shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(made)


def test_odd_rows(spark):
    # Made-up turns: null and repeated places, missing texts, and one row without a conversation.
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, None, "user", "first"), (2, 5, "", ""), (3, 1, "user", "x y"),
            (3, 1, "user", "x y"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    opening, empty, twice = ("user", "first"), ("", ""), ("user", "x y")
    expected = brute_force({1: [opening, empty], 2: [opening, empty], 3: [twice, twice]})
    assert sorted(map(tuple, prefix_tree(turns).collect()), key=str) == expected
    assert prefix_tree(turns.limit(0)).count() == 0
    assert prefix_tree(turns.limit(0), turns).count() == 1


def test_middle_insertion_keeps_branches_short():
    tree = TernaryTree()
    for i in _middles(1000):
        tree.insert((i, 5))
    depth = [0] * len(tree.value)
    for node in range(len(tree.value)):
        for branch in (tree.low, tree.high):
            if branch[node] >= 0:
                depth[branch[node]] = depth[node] + 1
    assert max(depth) < 10 and len(tree.value) == 2001
