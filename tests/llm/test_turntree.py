"""The tree of turns equals one built from every beginning of every conversation. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from harrow.llm import turntree


def nodes(conversations):
    """The figures of every node, from a dictionary of all beginnings."""
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    ends = lambda p: ",".join(str(i) for i in members[p] if conversations[i] == p)
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p in members)


@pytest.fixture(params=[3, 10_000])
def batch_rows(spark, request):
    """Arrow batches of three rows give many shards and seams; every partition of the sort stays a task of its own."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_tree_matches_all_beginnings(spark, batch_rows):
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hé", "yes", "", "no no"]))
    conversations = {i: tuple(say() for _ in range(rng.randint(0, 6))) for i in range(150)}
    conversations |= {1000 + i: conversations[3] for i in range(40)}  # one group of copies over many shards
    conversations |= {2000 + i: (("user", "hé"), ("assistant", "yes"), ("user", str(i))) for i in range(60)}
    conversations[3000] = tuple(("user", str(i % 2)) for i in range(300))
    rows = [(i, t if t else None, role, text or None) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = turntree.shared_beginnings(turns, ids).fillna(-1).collect()
    assert sorted(map(tuple, got)) == nodes(conversations)


def test_roles_and_texts_are_not_run_together(spark):
    turns = spark.createDataFrame([(1, 0, "a", "bc"), (2, 0, "ab", "c")], "conv_id int, turn int, role string, text string")
    assert turntree.prefix_tree(turns).nodes.count() == 3


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string, node string")
    assert turntree.shared_beginnings(turns).count() == 0


def test_search_tree_is_balanced():
    order = list(turntree.medians(1000))
    assert sorted(order) == list(range(1000))
    tree = turntree.SearchTree()
    for i in order:
        tree.insert([i])
    height = [0] * len(tree.turn)
    for v in range(len(tree.turn) - 1, 0, -1):
        height[v] = 1 + max(height[tree.lo[v]], height[tree.hi[v]])
    assert max(height) <= 10
