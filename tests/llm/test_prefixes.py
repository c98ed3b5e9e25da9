"""The tree of shared conversation beginnings against a plain Python version, on made-up conversations."""

import hashlib
import random
import re

import pytest

from feedlake.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, name string, ends string"  # the last two clash with names used inside


def plain_version(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {node: ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node)))) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


@pytest.fixture(scope="module")
def conversations():
    """Few different turns, so that beginnings repeat; a third of the conversations are equal; some have no turns."""
    rng = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "user"), ("user", "a b c  d\x1ce\n")]
    made = [[rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for _ in range(400)]
    ids = rng.sample(range(-1000, 10_000), 600)
    return dict(zip(ids, made + [turns[:3]] * 199 + [turns * 300], strict=True))


@pytest.fixture(scope="module")
def tables(spark, conversations):
    rows = [(c, None if t == 0 else t, role or None, text or None, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return (spark.createDataFrame(rows, SCHEMA).repartition(3),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


@pytest.mark.parametrize("block", [1, 3000, prefixes.BLOCK_TURNS])
def test_every_figure(tables, conversations, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefixes, "BLOCK_ROWS", min(block, 7) if block < 5000 else 1000)
    got = prefixes.prefix_tree(*tables)
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[1])) == plain_version(conversations)


def test_rows_without_conversation_and_repeated_rows(spark):
    rows = [(None, 1, "user", "lost"), (4, 1, "user", "twice"), (4, 1, "user", "twice")]
    got = prefixes.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.depth: (r.n_convs, r.n_leaves) for r in got.collect()} == {0: (1, 1), 1: (1, 1), 2: (1, 1)}


def test_empty_table(tables):
    assert prefixes.prefix_tree(tables[0].limit(0), tables[1].limit(0)).count() == 0
