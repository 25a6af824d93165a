"""Friend-graph operators.

The graph arrives as raw friend lists. Everything here works on the long
form ``(user_id, friend_id)`` -- one row per listing -- so no step ever
copies a whole friend list to every edge of a hub.

Common friends of a chosen pair ``(a, b)`` are found by walking the
*shorter* of the two lists and probing the longer one with an equi-join on
``(owner, friend)``. The work is the sum over pairs of ``min(|F(a)|, |F(b)|)``
(the classic bound for triangle listing) instead of ``|F(a)| + |F(b)|``,
which is quadratic in the degree of a hub. Those of all linked pairs are found
as triangles of the graph, each looked for once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.parsing import digits_to_long, split_trimmed
from weft.session import write_table


def listing_edges(friend_lists: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: one row per distinct valid id a user lists.

    Tokens are trimmed; empty tokens, tokens that are not ASCII digits, the
    user's own id and repeats are dropped. Rows of one user are merged.
    """
    tok = friend_lists.select(
        "user_id", F.explode(split_trimmed(F.col("friends"))).alias("token"))
    return (tok.select("user_id", digits_to_long(F.col("token")).alias("friend_id"))
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
            .distinct())


def invalid_tokens(friend_lists: DataFrame) -> DataFrame:
    """``(user_id, token)``: distinct non-empty trimmed tokens that are not ids."""
    tok = friend_lists.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(split_trimmed(F.col("friends"))).alias("token"))
    return tok.where((F.length("token") > 0) & ~F.col("token").rlike("^[0-9]+$")).distinct()


def friend_sets(edges: DataFrame) -> DataFrame:
    """``(user_id, friends)``: each listing user's ids as an ascending array."""
    return edges.groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friends"))


def linked_pairs(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, a_lists_b, b_lists_a)``, one row per linked pair, a < b.

    A pair is linked when either side lists the other. The two flags say who
    lists whom; one aggregation (with map-side partial combining) yields both.
    """
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return (edges.select(a.alias("user_a"), b.alias("user_b"),
                         (F.col("user_id") == a).alias("by_a"))
            .groupBy("user_a", "user_b")
            .agg(F.max("by_a").alias("a_lists_b"), F.max(~F.col("by_a")).alias("b_lists_a")))


def symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every linked pair, as ``(user_id, friend_id)``."""
    return (pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(pairs.select(F.col("user_b").alias("user_id"),
                                      F.col("user_a").alias("friend_id"))))


def degrees(friend_lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(user_id, n_friends)`` in the symmetric graph.

    Users with a friend_lists row but no link get 0; ids that only appear as
    someone's friend are included too.
    """
    ends = (pairs.select(F.col("user_a").alias("user_id"), F.lit(1).alias("one"))
            .unionByName(pairs.select(F.col("user_b").alias("user_id"), F.lit(1).alias("one")))
            .unionByName(friend_lists.select("user_id", F.lit(0).alias("one"))))
    return ends.groupBy("user_id").agg(F.sum("one").cast("bigint").alias("n_friends"))


def common_neighbors(pairs: DataFrame, edges: DataFrame, all_linked: bool = False) -> DataFrame:
    """``(user_a, user_b, friend_id)``: each id in both lists of a pair.

    ``pairs`` holds ``(user_a, user_b)``; ``edges`` is a duplicate-free
    ``(user_id, friend_id)`` adjacency. For each pair the shorter list
    (ties: the smaller id) is walked and every entry is probed against the
    other user's list. Both steps are equi-joins on the long form, never on
    a collected list, so a hub's list is streamed (sort-merge joins spill)
    and AQE can split a hot key across tasks.

    With ``all_linked``, ``pairs`` are all rows and columns of
    ``linked_pairs(edges)``, and each triangle serves all its pairs at once.
    """
    if all_linked:
        return _common_in_triangles(pairs, edges)
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b"))
    p = (pairs.select("user_a", "user_b")
         .join(sa, "user_a").join(sb, "user_b"))
    a_short = (F.col("n_a") < F.col("n_b")) | (
        (F.col("n_a") == F.col("n_b")) & (F.col("user_a") < F.col("user_b")))
    p = p.select("user_a", "user_b",
                 F.when(a_short, F.col("user_a")).otherwise(F.col("user_b")).alias("walk"),
                 F.when(a_short, F.col("user_b")).otherwise(F.col("user_a")).alias("probe"))
    walked = edges.select(F.col("user_id").alias("walk"), "friend_id")
    cand = p.join(walked, "walk").select("user_a", "user_b", "probe", "friend_id")
    owned = edges.select(F.col("user_id").alias("probe"), "friend_id")
    return cand.join(owned, ["probe", "friend_id"], "left_semi").select("user_a", "user_b", "friend_id")


def _common_in_triangles(links: DataFrame, edges: DataFrame) -> DataFrame:
    """``common_neighbors`` of all ``links``, the ``linked_pairs`` of ``edges``.

    A linked pair and a common friend are a triangle of links. Each is looked for
    once, from its user in the fewest listings: every two of the links that lead
    from there to users in more listings are matched with the link between those
    two. Even a hub has few links of that kind, at most about twice the root of
    all links. A triangle then gives a row for each pair whose two users list the
    third. Links and users are as many as the graph has, so they are shuffled and
    never broadcast through Spark's driver.
    """
    sizes = (edges.select(F.explode(F.array("user_id", "friend_id")).alias("user_id"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    a_low = F.col("n_a") <= F.col("n_b")
    n_a = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a"))
    n_b = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b"))
    rising = (links.join(n_a.hint("merge"), "user_a").join(n_b.hint("merge"), "user_b")
              .select(F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("low"),
                      F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("high"),
                      F.when(a_low, F.col("a_lists_b")).otherwise(F.col("b_lists_a")).alias("low_lists"),
                      F.when(a_low, F.col("b_lists_a")).otherwise(F.col("a_lists_b")).alias("high_lists")))
    # Two links of ``low``, to a and b.
    forks = (rising.alias("a").join(rising.alias("b").hint("merge"), "low").where("a.high < b.high")
             .select("low", F.col("a.high").alias("user_a"), F.col("b.high").alias("user_b"),
                     F.col("a.low_lists").alias("low_lists_a"), F.col("b.low_lists").alias("low_lists_b"),
                     F.expr("a.high_lists AND b.high_lists").alias("both_list_low")))
    low, a, b = F.col("low"), F.col("user_a"), F.col("user_b")
    return (forks.join(links.hint("merge"), ["user_a", "user_b"])
            .select(F.stack(F.lit(3), a, b, low, F.col("both_list_low"),
                            F.least(low, a), F.greatest(low, a), b, F.expr("low_lists_b AND a_lists_b"),
                            F.least(low, b), F.greatest(low, b), a, F.expr("low_lists_a AND b_lists_a"))
                    .alias("user_a", "user_b", "friend_id", "common"))
            .where("common").drop("common"))


def mutual_lists(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual)`` for every pair, an empty array when none.

    The pairs themselves are unioned in with a null friend, so one
    aggregation keeps the zero rows without a second join.
    """
    common = common_neighbors(pairs, edges)
    base = pairs.select("user_a", "user_b", F.lit(None).cast("bigint").alias("friend_id"))
    return (common.unionByName(base).groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual")))


def mutual_counts(pairs: DataFrame, edges: DataFrame, all_linked: bool = False) -> DataFrame:
    """``(user_a, user_b, n_mutual)`` for every pair, zeros included; ``all_linked`` as in ``common_neighbors``."""
    common = common_neighbors(pairs, edges, all_linked)
    base = pairs.select("user_a", "user_b", F.lit(None).cast("bigint").alias("friend_id"))
    return (common.unionByName(base).groupBy("user_a", "user_b")
            .agg(F.count("friend_id").alias("n_mutual")))


def triangle_total(pairs: DataFrame) -> DataFrame:
    """One row ``n_triangles``: each triangle is found once per edge, so divide by 3."""
    links = pairs.select("user_a", "user_b", F.lit(True).alias("a_lists_b"), F.lit(True).alias("b_lists_a"))
    common = common_neighbors(links, symmetric_edges(pairs), all_linked=True)
    return common.agg((F.count(F.lit(1)) / 3).cast("bigint").alias("n_triangles"))


def passed_scores(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """``(user_id, got)``: what each listing passes on, an equal part of the lister's score.

    The scores have a row for every user and are joined anew each round, so they
    are shuffled to the listings and never broadcast through Spark's driver.
    """
    return edges.join(scores.hint("merge"), "user_id").select(
        F.col("friend_id").alias("user_id"), (damping * F.col("score") / F.col("n")).alias("got"))


def page_rank(edges: DataFrame, users: DataFrame, path: str, damping: float = 0.85,
              tolerance: float = 5e-5, max_rounds: int = 200) -> DataFrame:
    """``(user_id, score)``: PageRank of all ``users``, who pass score on to those they list.

    ``edges`` are distinct ``(user_id, friend_id)`` listings; users without any
    share theirs among all. Scores sum to 1. Rounds end when no score moves by
    more than ``tolerance`` of the least possible one, ``(1 - damping) / N``:
    then each is within that tolerance, relative to itself, of the solution.
    Each round is one join and one aggregation with map-side combining, written
    under ``path``; only sums over all users reach Spark's driver.
    """
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    edges = write_table(edges.join(sizes.hint("merge"), "user_id"), f"{path}/edges")
    n_users = users.count()
    scores = users.select("user_id", F.lit(1.0 / max(n_users, 1)).alias("score"))
    least = (1 - damping) / max(n_users, 1)
    for step in range(max_rounds):
        passed = passed_scores(edges, scores, damping).withColumn("before", F.lit(0.0))
        kept = scores.select("user_id", F.lit(0.0).alias("got"), F.col("score").alias("before"))
        flow = write_table(passed.unionByName(kept).groupBy("user_id").agg(
            F.sum("got").alias("got"), F.sum("before").alias("before")), f"{path}/round-{step}")
        moved = F.col("got") - F.col("before")
        total, low, high = flow.agg(F.sum("got"), F.min(moved), F.max(moved)).first()
        if total is None:
            break
        share = (1 - total) / n_users  # what everyone gets: the base and the users without a list
        scores = flow.select("user_id", (F.col("got") + share).alias("score"))
        if max(abs(low + share), abs(high + share)) <= tolerance * least:
            break
    return scores


def chains(links: DataFrame, users: DataFrame, source: int, path: str) -> DataFrame:
    """``(user_id, n_steps, previous_id)``: the shortest chain of links from ``source`` to each of ``users``.

    ``links`` has both directions. ``previous_id`` is the smallest id a step
    nearer; unreachable users have null in both. Each round joins the users found
    last with their links, so every link is followed once, and writes what is
    known under ``path``.
    """
    known = write_table(users.where(F.col("user_id") == source).select(
        "user_id", F.lit(0).alias("n_steps"), F.lit(None).cast("bigint").alias("previous_id")), f"{path}/steps-0")
    step, last = 0, known
    while not last.isEmpty():
        step += 1
        next_to = (links.join(last.select("user_id"), "user_id").groupBy("friend_id")
                   .agg(F.min("user_id").alias("previous_id")).withColumnRenamed("friend_id", "user_id"))
        new = next_to.join(known, "user_id", "left_anti").select("user_id", F.lit(step).alias("n_steps"), "previous_id")
        known = write_table(known.unionByName(new), f"{path}/steps-{step}")
        last = known.where(F.col("n_steps") == step)
    return users.join(known, "user_id", "left")


def requested_pairs(spark, pairs: list[tuple[int, int]]) -> DataFrame:
    """The caller's pairs as ``(user_a, user_b)`` with a < b; self-pairs and repeats dropped.

    Made from an Arrow table, whose size Spark knows when it plans the joins.
    """
    rows = sorted({(min(a, b), max(a, b)) for a, b in pairs if a != b})
    ends = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(pa.table({"user_a": pa.array(ends[0], pa.int64()),
                                           "user_b": pa.array(ends[1], pa.int64())}))


def lists_of(friend_lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """The raw lists of the users in ``pairs``: all that the common friends of these pairs need."""
    users = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return friend_lists.join(users, "user_id", "left_semi")


def restrict_pairs(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the linked pairs the caller asked for, before any list is joined."""
    return pairs.join(wanted, ["user_a", "user_b"], "left_semi")
