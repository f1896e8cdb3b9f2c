"""The trie against one built in plain Python from the same made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cartera.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((own[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _made_up(seed):
    rng = random.Random(seed)
    conversations = {}
    for conv in rng.sample(range(-5, 400), 120):
        base = rng.choice(list(conversations.values()) or [[]])
        turns = base[: rng.randrange(6)] + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "nö", "日本"]) * rng.randrange(3)) for _ in range(rng.randrange(4))]
        conversations[conv] = base if rng.random() < 0.2 else turns
    return conversations


@pytest.mark.parametrize("blocks", [(4096, 100_000, 26), (2, 7, 4)])
def test_trie(spark, monkeypatch, blocks):
    # Small blocks and a crowded sketch take the ways that only large data would.
    for name, size in zip(("TURN_BLOCK", "END_BLOCK", "LARGEST_SKETCH"), blocks):
        monkeypatch.setattr(trie, name, size)
    conversations = _made_up(blocks[0])
    # Empty roles and texts may be null; numbers needn't follow each other.
    rows = [(conv, None if k == 0 and conv % 2 else 3 * k, role or None, text or None) for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = [tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(conversations)


def test_empty_and_turnless(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).collect() == []
    ids = spark.createDataFrame([(7,), (7,), (3,)], "conv_id long")
    assert {tuple(r) for r in trie.conversation_trie(none, ids).collect()} == _expected({7: [], 3: []})
