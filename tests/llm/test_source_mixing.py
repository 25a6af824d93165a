"""Mixing sources, against plain Python versions, on rows made up for the test."""

import random
import re
from collections import defaultdict

import pytest

from weft.llm.source_mixing import BLOCK, apportioned, mixed_documents

SCHEMA = "doc_id bigint, text string, source string, size int, target string"


def targets(sizes):
    """Shares by weight; what is above three times a source's size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 3 * sizes[s] for s in over}
        free -= over


def corpus(seed, n=400):
    pick = random.Random(seed)
    sources = ["big"] * 6 + ["a", "b", "ç", "z", None, ""]
    return [(pick.choice([i, i, i, None, 7]), " \n".join(["wörd"] * int(pick.paretovariate(0.8) * 5)),
             pick.choice(sources), 1, "x") for i in range(n)] + [(-1, None, "a", 1, "x"), (-2, " \t", "nil", 1, "x")]


@pytest.mark.parametrize("shard", [1 << 24, 500])
def test_sources_reach_their_targets(spark, shard):
    rows = corpus(3)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixed_documents(table, shard=shard).collect()
    assert len(found) == len(rows)
    taken, shards = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size + r.part_words
        assert r.part_start is None or r.part_start + r.part_words <= r.size
        taken[r.source] += r.taken
        shards[r.source] = sizes[r.source] // shard + 1
    for source, words in want.items():
        assert abs(taken[source] - words) <= 2 * BLOCK * shards[source], source
    again = mixed_documents(table.repartition(5), shard=shard)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_seats_go_to_the_highest_quotients(spark):
    pick = random.Random(5)
    weights = {i: pick.choice([0.0, 1.0, 3.5, 3.5, 1000.0, pick.random() * 50]) for i in range(40)}
    shares = spark.createDataFrame(list(weights.items()), "id bigint, weight double")
    for seats in (0, 7, 100, 5003):
        ranked = sorted((-w / (k - 0.5), i, k) for i, w in weights.items() if w for k in range(1, seats + 1))
        want = defaultdict(int)
        for _, i, _ in ranked[:seats]:
            want[i] += 1
        assert dict(tuple(r) for r in apportioned(shares, ["id"], seats).collect()) == {i: want[i] for i in weights}


def test_no_words_are_mixed_to_nothing(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = mixed_documents(spark.createDataFrame([(1, " ", None, 1, "x")], SCHEMA)).first()
    assert (row.size, row.taken, row.target) == (0, 0, 0)
