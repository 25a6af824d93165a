"""Friend-graph jobs on small graphs worked out by hand, and against brute force."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from helpers import joined_rows, write_tables
from weft.operators import suggestions
from weft.operators.graph import common_neighbors, linked_pairs, passed_scores, triangle_total
from weft.operators.suggestions import suggested_friends
from weft.plans import graph

FL = "user_id bigint, friends string"


def _graph(spark, tmp_path):
    rows = [(1, "2,3,4"), (2, " 1, 3 ,4"), (3, "1,2,x17,3"), (4, "1,2,5,"), (5, "4"),
            (6, None), (7, "5,,5"), (1, "2")]
    return write_tables(spark, str(tmp_path / "g"), {"friend_lists": (rows, FL)})


def test_parse_and_pairs(spark, tmp_path):
    base = _graph(spark, tmp_path)
    sets = {r.user_id: r.friends for r in graph.parse_friend_lists(spark, base).collect()}
    assert sets == {1: [2, 3, 4], 2: [1, 3, 4], 3: [1, 2], 4: [1, 2, 5], 5: [4], 7: [5]}
    assert [tuple(r) for r in graph.invalid_friend_tokens(spark, base).collect()] == [(3, "x17")]
    pairs = sorted(tuple(r) for r in graph.friend_pairs(spark, base).collect())
    assert pairs == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (4, 5), (5, 7)]
    assert [tuple(r) for r in graph.one_sided_friendships(spark, base).collect()] == [(5, 7, 7)]
    counts = {r.user_id: r.n_friends for r in graph.friend_counts(spark, base).collect()}
    assert counts == {1: 3, 2: 3, 3: 2, 4: 3, 5: 2, 6: 0, 7: 1}


def test_mutual_jobs(spark, tmp_path):
    base = _graph(spark, tmp_path)
    lists = {(r.user_a, r.user_b): r.mutual for r in graph.mutual_friends_all_pairs(spark, base).collect()}
    assert lists == {(1, 2): [3, 4], (1, 3): [2], (1, 4): [2], (2, 3): [1], (2, 4): [1],
                     (4, 5): [], (5, 7): []}
    chosen = graph.mutual_friends(spark, base, pairs=[(2, 1), (1, 2), (3, 4), (5, 5), (5, 4)])
    assert sorted((r.user_a, r.user_b, tuple(r.mutual)) for r in chosen.collect()) == [
        (1, 2, (3, 4)), (4, 5, ())]
    # mean is 6 / 7: only the zero pairs are below it
    below = sorted(tuple(r) for r in graph.pairs_below_average(spark, base).collect())
    assert below == [(4, 5, 0), (5, 7, 0)]
    s = graph.mutual_count_summary(spark, base).first()
    assert (s.total_mutual, s.n_pairs) == (6, 7) and abs(s.mean_mutual - 6 / 7) < 1e-12
    assert graph.triangle_count(spark, base).first().n_triangles == 2


def _brute(lists):
    f = {}
    for u, txt in lists:
        for t in (txt or "").split(","):
            t = t.strip()
            if t.isdigit() and t.isascii() and int(t) != u:
                f.setdefault(u, set()).add(int(t))
    links = {(min(u, v), max(u, v)) for u, s in f.items() for v in s}
    mutual = {p: len(f.get(p[0], set()) & f.get(p[1], set())) for p in links}
    nb = {}
    for a, b in links:
        nb.setdefault(a, set()).add(b)
        nb.setdefault(b, set()).add(a)
    tri = sum(1 for a, b, c in itertools.combinations(sorted(nb), 3)
              if b in nb[a] and c in nb[a] and c in nb[b])
    return mutual, tri


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.lists(st.integers(0, 12), max_size=8)),
                min_size=1, max_size=14))
def test_counts_and_triangles_match_brute_force(spark, tmp_path_factory, lists):
    rows = [(u, ",".join(map(str, fs))) for u, fs in lists]
    base = write_tables(spark, str(tmp_path_factory.mktemp("h")), {"friend_lists": (rows, FL)})
    mutual, tri = _brute(rows)
    got = {(r.user_a, r.user_b): r.n_mutual for r in graph.mutual_friend_counts(spark, base).collect()}
    assert got == mutual
    assert graph.triangle_count(spark, base).first().n_triangles == tri


def test_common_neighbors_count_what_both_list(spark):
    """Chosen pairs need not be linked; of all linked pairs, those linked by one side count too."""
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 9), (2, 3), (2, 9), (4, 3), (4, 9), (5, 1), (5, 9), (9, 1)],
                                  "user_id bigint, friend_id bigint")
    pairs = spark.createDataFrame([(1, 2), (1, 4), (1, 9), (3, 9), (5, 9), (7, 8)], "user_a bigint, user_b bigint")
    assert sorted(tuple(r) for r in common_neighbors(pairs, edges).collect()) == [
        (1, 2, 3), (1, 2, 9), (1, 4, 3), (1, 4, 9), (5, 9, 1)]
    links = linked_pairs(edges)
    assert sorted(tuple(r) for r in common_neighbors(links, edges, all_linked=True).collect()) == [
        (1, 2, 3), (1, 2, 9), (1, 5, 9), (5, 9, 1)]
    assert common_neighbors(links.limit(0), edges.limit(0), all_linked=True).count() == 0


def test_triangles_are_looked_for_once(spark):
    """20 users who all know each other, and a hub of 300 more: 1140 triangles, and no more rows to find them.

    Links are as many as the graph has, so no join may broadcast them.
    """
    links = [(a, b) for a, b in itertools.combinations(range(20), 2)] + [(0, b) for b in range(20, 320)]
    pairs = spark.createDataFrame(links, "user_a bigint, user_b bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan holds the counts of its joins
    try:
        total = triangle_total(pairs)
        assert total.collect()[0].n_triangles == 1140
        assert joined_rows(total) == 1140
        assert "Broadcast" not in total._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_counts_look_for_common_friends_once(spark, tmp_path, monkeypatch):
    """20 users who all know each other are 1140 triangles, and no join makes more rows."""
    lists = [(u, ",".join(map(str, range(20)))) for u in range(20)] + [(0, "20,21,22"), (20, None), (21, "")]
    base = write_tables(spark, str(tmp_path / "in"), {"friend_lists": (lists, FL)})
    monkeypatch.setattr(graph, "write_table", lambda df, path: df)  # one plan for the whole job
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan holds the counts of its joins
    try:
        below = graph.pairs_below_average(spark, base)
        assert sorted(tuple(r) for r in below.collect()) == [(0, 20, 0), (0, 21, 0), (0, 22, 0)]
        assert joined_rows(below) == 1140
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_influence_matches_numpy(spark, tmp_path):
    import numpy as np
    lists = [(0, "1,2,3"), (1, "0"), (2, "0,1"), (4, ""), (5, "0"), (6, "7"), (7, None), (7, "6,8")]
    base = write_tables(spark, str(tmp_path / "in"), {"friend_lists": (lists, "user_id bigint, friends string")})
    got = {r.user_id: r.score for r in graph.user_influence(spark, base).collect()}
    listed = {0: [1, 2, 3], 1: [0], 2: [0, 1], 5: [0], 6: [7], 7: [6, 8]}
    step = np.full((9, 9), 1 / 9)  # users without a list pass their score to everyone
    for u, friends in listed.items():
        step[:, u] = [(v in friends) / len(friends) for v in range(9)]
    want = np.linalg.solve(np.eye(9) - 0.85 * step, np.full(9, 0.15 / 9))
    assert np.allclose([got[u] for u in range(9)], want, rtol=1e-4)


def test_influence_is_not_broadcast(spark, capsys):
    """Scores have a row per user: a broadcast in every round would send them all through Spark's driver."""
    edges = spark.createDataFrame([(1, 2, 2), (1, 3, 2), (2, 1, 1)], "user_id bigint, friend_id bigint, n bigint")
    scores = spark.createDataFrame([(1, 0.5), (2, 0.3), (3, 0.2)], "user_id bigint, score double")
    passed = passed_scores(edges, scores, 0.5)
    assert sorted(tuple(r) for r in passed.collect()) == [(1, 0.15), (2, 0.125), (3, 0.125)]
    passed.explain()
    assert "Broadcast" not in capsys.readouterr().out


def _common(links, k):
    """The best unlinked users by common friends, comparing all pairs."""
    friends = {}
    for a, b in links:
        friends.setdefault(a, set()).add(b)
    rows = set()
    for a in friends:
        shared = sorted((-len(friends[a] & friends[b]), b) for b in friends if b != a and b not in friends[a]
                        and friends[a] & friends[b])
        rows |= {(a, i + 1, b, -n) for i, (n, b) in enumerate(shared[:k])}
    return rows


@pytest.mark.parametrize("n_hubs", [0, 1, 4, 10])
def test_suggestions_with_few_and_many_hubs(spark, tmp_path, n_hubs):
    """Many users know nobody but hubs, and one hub knows nearly everyone."""
    pick = random.Random(n_hubs)
    pairs = {(h, u) for h in range(5) for u in range(5, 150) if pick.random() < (0.95 if h == 0 else 0.3)}
    pairs |= {(u, v) for u, v in (pick.sample(range(5, 80), 2) for _ in range(60)) if u < v}
    links = sorted(pairs | {(b, a) for a, b in pairs})
    table = spark.createDataFrame(links, "user_id bigint, friend_id bigint")
    found = suggested_friends(table, str(tmp_path / "out"), k=3, n_hubs=n_hubs)
    assert {tuple(r) for r in found.collect()} == _common(links, 3)
    best = spark.read.parquet(str(tmp_path / "out" / "by_people")).groupBy("user_id").count()
    assert best.where("count > 3").isEmpty()  # all other pairs stay in the task that counts them


def test_suggestions_of_a_block_in_small_parts(monkeypatch):
    monkeypatch.setattr(suggestions, "PAIRS", 50)
    pick = random.Random(1)
    pairs = {tuple(sorted(pick.sample(range(40), 2))) for _ in range(150)}
    links = sorted(pairs | {(b, a) for a, b in pairs})
    lists = [{"user_id": u, "friends": [b for a, b in links if a == u], "block": u % 2, "low": 0, "high": 1}
             for u in {a for a, _ in links}]
    across = suggestions._compare_blocks(pa.Table.from_pylist(lists), [], 40).to_pylist()
    assert {(r["user_id"], r["friend_id"], r["n_common"]) for r in across} == {
        (a, b, n) for a, _, b, n in _common(links, 40) if a % 2 != b % 2}


def test_chains_of_friends(spark, tmp_path):
    lists = [(0, "1,2"), (3, "2, 1"), (4, "3"), (7, "8"), (9, None), (20, "19")] + [(i, str(i - 1)) for i in range(11, 20)]
    base = write_tables(spark, str(tmp_path), {"friend_lists": (lists, "user_id bigint, friends string")})
    found = {r.user_id: (r.n_steps, r.previous_id) for r in graph.friend_chains(spark, base).collect()}
    assert found == {0: (0, None), 1: (1, 0), 2: (1, 0), 3: (2, 1), 4: (3, 3)} | {
        i: (None, None) for i in (7, 8, 9, *range(10, 21))}
    far = {r.user_id: r.n_steps for r in graph.friend_chains(spark, base, source=10).collect()}
    assert [far[i] for i in range(10, 21)] == list(range(11)) and far[0] is None
    assert {r.n_steps for r in graph.friend_chains(spark, base, source=-5).collect()} == {None}
