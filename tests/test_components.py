"""Connected components against union-find, and communities of the friend graph."""

import random

from helpers import write_tables
from weft.operators.components import connected_components
from weft.plans import graph


def smallest_reachable(edges):
    parent = {}

    def root(i):
        parent.setdefault(i, i)
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in list(parent)}


def test_components_of_random_graphs_paths_and_stars(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 2000 + i) for i in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    rows = spark.createDataFrame(edges + edges[:20] + [(1, 1), (None, 3)], "x bigint, y bigint")
    got = {r.node: r.component for r in connected_components(rows).collect()}
    assert got == smallest_reachable(edges)


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0


def test_communities_count_users_without_links(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {"friend_lists": (
        [(5, "7, 9"), (7, None), (1, ""), (3, "x,3"), (9, "11")], "user_id bigint, friends string")})
    got = {tuple(r) for r in graph.friend_communities(spark, base).collect()}
    assert got == {(5, 5, 4), (7, 5, 4), (9, 5, 4), (11, 5, 4), (1, 1, 1), (3, 3, 1)}
