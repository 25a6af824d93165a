"""The conversation trie against a plain Python version, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from weft.llm.conversation_trie import conversation_trie, end_list_digests
from weft.llm.running import running

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, place string"


def expected(turns, others=()):
    """Nodes and ending members, by listing every prefix of every conversation."""
    talks = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, *_ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            talks[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        worth = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += worth
            leaves[node[:depth]] += node not in children
    nodes = {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
              leaves[node], saved[node]) for node, ids in members.items()}
    ends = {(min(members[tuple(talk)]), len(talk), c) for c, talk in talks.items()}
    return nodes, ends


def random_turns(seed):
    pick = random.Random(seed)
    turns = []
    for conv_id in range(60):
        for turn in range(pick.randrange(7)):
            text = pick.choice(["", None, "é", "hello there", "b" * 40])
            turns.append((conv_id, turn or None, pick.choice(["user", None]), text, 1, "x"))
    turns += [(99, t, "user", "hello there", 1, "x") for t in range(300)]
    return turns + [(None, 1, "user", "lost", 1, "x")] * 3


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_listing_every_prefix(spark, seed):
    turns = random_turns(seed)
    random.Random(seed).shuffle(turns)
    nodes, ends = expected(turns, others=[500, 501])
    others = spark.createDataFrame([(500,), (501,), (None,), (99,)], "conv_id bigint")
    trie = conversation_trie(spark.createDataFrame(turns, SCHEMA), others)
    found = [tuple(r) for r in trie.nodes.collect()]
    assert len(found) == len(nodes) and set(found) == nodes
    assert {tuple(r) for r in trie.ends.collect()} == ends


def test_no_conversations_have_no_nodes(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_end_lists_are_hashed_in_runs(spark):
    ends = spark.createDataFrame([(0, 2, i) for i in range(0, 1000, 3)] + [(7, 1, 7)],
                                 "conv_id bigint, depth bigint, member bigint")
    want = {(0, 2): ",".join(map(str, range(0, 1000, 3))), (7, 1): "7"}
    found = {(r[0], r[1]): r[2] for r in end_list_digests(ends, run=10).collect()}
    assert found == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_running_values_cross_ranges(spark):
    """One group holds most rows, so it spreads over several ranges."""
    rows = [(5, i, i % 11 - 5, i) for i in range(5000)] + [(k, i, 1, i) for k in (1, 9) for i in range(10)]
    table = spark.createDataFrame(rows, "k bigint, at bigint, a bigint, b bigint").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r.k, r.at): r for r in running(table, "k", ["at"], {"a": 1, "b": 3}).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    held, total, chain, place = None, 0, 0, 0
    for k, at, a, b in sorted(rows):
        if k != held:
            held, total, chain, place = k, 0, 0, 0
        row = found[k, at]
        assert (row.a_before, row.b_before % 2**64) == (total, chain)
        total, chain, place = total + a, (chain * 3 + b) % 2**64, place + 1
        assert (row.a, row.b % 2**64, row.place) == (total, chain, place)
