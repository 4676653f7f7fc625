"""The trie of conversations against a plain one."""

import hashlib
import random

import numpy as np
import pytest

from inquirydesk.llm import prefix_trie

COLUMNS = "conv_id long, position long, role string, text string, depth long, key string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def rows(conversations):
    for conv_id, turns in conversations.items():
        if not turns:
            yield conv_id, None, None, None, 1, "x"
        for position, (role, text) in enumerate(turns):
            yield conv_id, position, role or None, text or None, 1, "x"


@pytest.fixture(scope="module")
def conversations():
    """Made up: many copies of one chat, one that others continue, long ones, and some without turns."""
    r = random.Random(11)
    said = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "東京 é"), ("user", "a longer question"), ("", "")]
    made = {i: [said[min(int(r.expovariate(0.9)), 5)] for _ in range(r.randint(0, 6))] for i in range(0, 400, 2)}
    copied = [said[1], said[0], said[4]]
    made |= {i: list(copied) for i in range(1, 300, 2)} | {i: copied + [said[i % 3]] * (i % 40) for i in range(301, 380, 2)}
    return made


@pytest.mark.parametrize("shard_turns", [5, 200, 1 << 18])
def test_nodes_equal_plain_trie(spark, conversations, shard_turns):
    turns = spark.createDataFrame([*rows(conversations), (None, 1, "user", "no id", 1, "x")], COLUMNS).repartition(3)
    assert sorted(map(tuple, prefix_trie.prefix_nodes(turns, shard_turns).collect()), key=str) == plain(conversations)


@pytest.mark.parametrize("size", [1, 3, 50])
def test_shards_add_up(conversations, size):
    """However conversations are cut into shards, totals over the shards are those of the whole trie."""
    digest = lambda turn: hashlib.md5(repr(turn).encode()).digest()
    ordered = sorted((b"".join(map(digest, turns)), conv_id, [len(text) for _, text in turns]) for conv_id, turns in conversations.items())
    common = [-1, *(prefix_trie.common_turns(a[0], b[0]) for a, b in zip(ordered, ordered[1:])), -1]
    totals: dict[tuple, np.ndarray] = {}
    for at in range(0, len(ordered), size):
        paths, ids, sizes = map(list, zip(*ordered[at : at + size]))
        nodes = prefix_trie.shard_nodes(prefix_trie.Shard(at, ids, paths, sizes, common[at], common[min(at + size, len(ordered))])).to_pylist()
        for node in nodes:
            name = (node["key"] or node["conv_id"], node["depth"])
            assert node["key"] or name not in totals
            totals[name] = totals.get(name, 0) + np.array([node[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    assert sorted((name[1], *t.tolist()) for name, t in totals.items()) == sorted((n[1], *n[3:7]) for n in plain(conversations))


def test_double_array():
    r = np.random.default_rng(1)
    trie, known = prefix_trie.DoubleArray(8), {}
    level = np.zeros(1, np.int64)
    for _ in range(4):
        pairs = np.array(sorted({(int(p), int(c)) for p in level for c in r.integers(0, 300, r.integers(1, 9))}))
        trie.add(pairs[:, 0], pairs[:, 1])
        level = trie.child(pairs[:, 0], pairs[:, 1])
        known |= dict(zip(map(tuple, pairs.tolist()), level.tolist()))
    assert len(set(known.values())) == len(known)
    for (parent, child), node in known.items():
        assert trie.child(np.array([parent]), np.array([child]))[0] == node
        if (parent, child + 1) not in known:
            assert trie.child(np.array([parent]), np.array([child + 1]))[0] == prefix_trie.NONE


def test_no_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], COLUMNS)).count() == 0
