"""Circles are checked by their definition, in plain Python."""

import os
from collections import Counter, defaultdict

from helpers import write_tables
from weft.plans import graph


def _checked(spark, base):
    """The circles, the share of users who fit best where they are, and the split's modularity and the communities'."""
    pairs = [tuple(r) for r in graph.friend_pairs(spark, base).collect()]
    rows = graph.friend_circles(spark, base).collect()
    circle = {r.user_id: r.circle_id for r in rows}
    sizes = Counter(circle.values())
    assert len(circle) == len(rows) and all(r.n_members == sizes[r.circle_id] for r in rows)
    assert all(circle[c] == c and c <= u for u, c in circle.items())
    friends = defaultdict(set)
    for a, b in pairs:
        friends[a].add(b)
        friends[b].add(a)
    ends = 2 * len(pairs)

    def modularity(split):
        total = Counter()
        for u, f in friends.items():
            total[split[u]] += len(f)
        return sum(split[a] == split[b] for a, b in pairs) / len(pairs) - sum((t / ends) ** 2 for t in total.values())

    total = Counter()
    for u in circle:
        total[circle[u]] += len(friends[u])
    content = 0
    for u, own in circle.items():
        inside, d = Counter(circle[f] for f in friends[u]), len(friends[u])
        fits = {c: inside[c] - d * (total[c] - d * (c == own)) / ends for c in sizes}
        content += max(fits.values()) <= fits[own] + 1e-9
    communities = {r.user_id: r.community_id for r in graph.friend_communities(spark, base).collect()}
    return circle, content / len(circle), modularity(circle), modularity(communities)


def test_circles_of_the_dirty_table(spark, data_root):
    _, content, split, communities = _checked(spark, os.path.join(data_root, "odd"))
    assert content >= 0.99 and split > communities + 0.1


def test_planted_circles_are_found(spark, tmp_path):
    """Three made-up groups of friends, joined in a ring by one friendship each, and a user alone."""
    rows = [(u, ",".join(str(v) for v in range(u - u % 10, u - u % 10 + 10)) + (f",{(u + 10) % 30}" if u % 10 == 0 else ""))
            for u in range(30)] + [(99, None)]
    base = write_tables(spark, str(tmp_path), {"friend_lists": (rows, "user_id bigint, friends string")})
    circle, content, _, _ = _checked(spark, base)
    assert circle == {u: u - u % 10 for u in range(30)} | {99: 99} and content == 1


def test_no_friends_no_circles(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {"friend_lists": ([(5, None)], "user_id bigint, friends string")})
    assert [tuple(r) for r in graph.friend_circles(spark, base).collect()] == [(5, 5, 1)]
