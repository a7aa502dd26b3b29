"""Prefix tree of conversations, held against a plain computation. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from carepulse.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    found, inner = [], {node[:-1] for node in members if node}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in inner]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    texts = ["", "hi", "où ça?", "🙂", "hi"]
    made = {i: tuple((draw.choice(["user", "", "bot"]), draw.choice(texts)) for _ in range(draw.randrange(1, 6))) for i in range(-3, 150)}
    made |= {i: made[5] for i in range(200, 260)}
    made[300] = made[5] + (("user", "more"),) * 300
    made[301] = made[5] + (("user", "more"),) * 299 + (("bot", "x" * 5000),)
    return made


def test_turns_to_tree(spark, conversations):
    rows = [(c, t, role or None, text or None, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "x", "y")]
    rows = [(c, t or None, *rest) for c, t, *rest in rows]  # the first turn has no number
    random.Random(1).shuffle(rows)
    paths = prefixes.conversation_paths(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, prefixes.shared_beginnings(paths).collect()), key=str) == plain_nodes(conversations)


@pytest.mark.parametrize("shard_paths", [1, 7, 40, 10_000])
def test_nodes_across_shards(spark, conversations, shard_paths):
    # The tree must not depend on where shards begin.
    def path(turns):
        return b"".join(hashlib.md5(repr(t).encode()).digest() + len(t[1]).to_bytes(4) for t in turns)

    made = {**conversations, 999: ()}
    table = spark.createDataFrame([(c, bytearray(path(t))) for c, t in made.items()], "conv_id long, path binary")
    columns = ("least", "depth", "parent_least", "members", "children", "leaves", "saved")
    found = [tuple(r[c] for c in columns) for r in prefixes.prefix_tree(table, shard_paths).collect()]
    assert sorted(found, key=str) == sorted((n[:-1] for n in plain_nodes(made)), key=str)


def test_no_conversations(spark):
    assert prefixes.shared_beginnings(prefixes.conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0
