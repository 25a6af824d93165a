"""Friend-graph jobs over the ``friend_lists`` table.

Each job takes ``(spark, base_dir)`` plus its parameters and returns a
DataFrame with typed columns. Jobs whose product is a file write it under
the session's shared work folder and return the written table.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parsing import format_long_list
from weft.operators import graph as g
from weft.operators.circles import circles
from weft.operators.components import connected_components
from weft.operators.suggestions import suggested_friends
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_key_value

# Pairs looked up by the mutual-friends job when the caller names none.
DEFAULT_PAIRS = [(0, 1), (20, 28193), (1, 29826), (6222, 19272), (28041, 28056)]


def _edges(spark: SparkSession, base_dir: str, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """The raw lists and their long form. With ``reuse`` the long form is
    written once to the work folder, so jobs that join it several times parse
    the lists once instead of once per use."""
    fl = read_table(spark, base_dir, "friend_lists", ["user_id", "friends"])
    edges = g.listing_edges(fl)
    if reuse:
        edges = write_table(edges, run_dir(spark, "friend_edges"))
    return fl, edges


def parse_friend_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged, deduplicated, sorted friend set per user, written as a table."""
    _, edges = _edges(spark, base_dir)
    return write_table(g.friend_sets(edges), run_dir(spark, "parse_friend_lists"))


def invalid_friend_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens in friend lists that are not user ids, one row per user and token."""
    fl = read_table(spark, base_dir, "friend_lists", ["user_id", "friends"])
    return g.invalid_tokens(fl)


def friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every friendship once, smaller id first."""
    _, edges = _edges(spark, base_dir)
    return g.linked_pairs(edges).select("user_a", "user_b")


def one_sided_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked pairs listed by one side only, with the lister."""
    _, edges = _edges(spark, base_dir)
    p = g.linked_pairs(edges)
    return (p.where(F.col("a_lists_b") != F.col("b_lists_a"))
            .select("user_a", "user_b",
                    F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b"))
                    .alias("listed_by")))


def friend_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected communities of the friend graph; a user without links is one alone."""
    fl, edges = _edges(spark, base_dir, reuse=True)
    joined = connected_components(edges).select(F.col("node").alias("user_id"),
                                                F.col("component").alias("community_id"))
    users = fl.select("user_id").distinct().join(joined, "user_id", "full").select(
        "user_id", F.coalesce("community_id", "user_id").alias("community_id"))
    sizes = users.groupBy("community_id").agg(F.count(F.lit(1)).alias("n_members"))
    return users.join(sizes, "community_id").select("user_id", "community_id", "n_members")


def friend_circles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circles of users with far more friendships among themselves than chance gives; who has no friend is one alone."""
    fl, edges = _edges(spark, base_dir)
    out = run_dir(spark, "friend_circles")
    links = write_table(g.symmetric_edges(g.linked_pairs(edges)), out + "/links")
    joined = circles(links, out)
    names = joined.groupBy("circle").agg(F.min("user_id").alias("circle_id"), F.count(F.lit(1)).alias("n_members"))
    members = joined.join(names, "circle").select("user_id", "circle_id", "n_members")
    return fl.select("user_id").distinct().join(members, "user_id", "full").select(
        "user_id", F.coalesce("circle_id", "user_id").alias("circle_id"),
        F.coalesce("n_members", F.lit(1)).cast("bigint").alias("n_members"))


def user_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every user: being listed by influential users counts more."""
    fl, edges = _edges(spark, base_dir, reuse=True)
    users = (fl.select("user_id").where(F.col("user_id").isNotNull())
             .unionByName(edges.select(F.col("friend_id").alias("user_id"))).distinct())
    out = run_dir(spark, "user_influence")
    return g.page_rank(edges, write_table(users, out + "/users"), out)


def friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct friends per user in the symmetric graph, 0 for users without links."""
    fl, edges = _edges(spark, base_dir)
    return g.degrees(fl, g.linked_pairs(edges))


def requested_edges(pairs: DataFrame, base_dir: str) -> DataFrame:
    """The long form of the lists of the users in ``pairs`` alone, written once."""
    spark = pairs.sparkSession
    fl = read_table(spark, base_dir, "friend_lists", ["user_id", "friends"])
    return write_table(g.listing_edges(g.lists_of(fl, pairs)), run_dir(spark, "friend_edges"))


def mutual_friends(spark: SparkSession, base_dir: str,
                   pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Common friends of chosen linked pairs, also written as ``a, b<TAB>[x, y]`` lines."""
    wanted = pairs if pairs is not None else DEFAULT_PAIRS
    req = g.requested_pairs(spark, wanted)
    edges = requested_edges(req, base_dir)
    linked = g.restrict_pairs(g.linked_pairs(edges).select("user_a", "user_b"), req)
    out = run_dir(spark, "mutual_friends")
    table = write_table(g.mutual_lists(linked, edges), out + "/table")
    write_key_value(table, F.concat_ws(", ", "user_a", "user_b"), format_long_list(F.col("mutual")),
                    out + "/text", order_by=["user_a", "user_b"])
    return table


def mutual_friends_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common friends of every linked pair, written as a table."""
    _, edges = _edges(spark, base_dir, reuse=True)
    pairs = g.linked_pairs(edges).select("user_a", "user_b")
    return write_table(g.mutual_lists(pairs, edges), run_dir(spark, "mutual_friends_all_pairs"))


def _mutual_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    _, edges = _edges(spark, base_dir, reuse=True)
    links = write_table(g.linked_pairs(edges), run_dir(spark, "friend_links"))
    return g.mutual_counts(links, edges, all_linked=True)


def _pair_count_lines(table: DataFrame, path: str, text_order: bool = False) -> None:
    """``a,b<TAB>n`` lines, largest count first. ``text_order`` sorts the
    numbers as text instead, ascending (``10`` before ``9``), the order of
    tools that compare keys as strings."""
    if text_order:
        order = [F.col("n_mutual").cast("string"), F.col("user_a").cast("string"),
                 F.col("user_b").cast("string")]
    else:
        order = [F.desc("n_mutual"), "user_a", "user_b"]
    write_key_value(table, F.concat_ws(",", "user_a", "user_b"), F.col("n_mutual").cast("string"),
                    path, order_by=order)


def mutual_friend_counts(spark: SparkSession, base_dir: str, text_order: bool = False) -> DataFrame:
    """Common-friend count of every linked pair, written as ``a,b<TAB>n`` lines by count."""
    out = run_dir(spark, "mutual_friend_counts")
    table = write_table(_mutual_counts(spark, base_dir), out + "/table")
    _pair_count_lines(table, out + "/text", text_order)
    return table


def pairs_below_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose count is strictly below the mean count of all linked pairs.

    The comparison ``n < total / pairs`` is made exactly as
    ``n * pairs < total`` in integers; both totals are scalar subqueries of
    the written count table.
    """
    out = run_dir(spark, "pairs_below_average")
    counts = write_table(_mutual_counts(spark, base_dir), out + "/counts")
    total = counts.agg(F.sum("n_mutual")).scalar()
    n_pairs = counts.agg(F.count(F.lit(1))).scalar()
    below = counts.where(F.col("n_mutual") * n_pairs < total)
    table = write_table(below, out + "/table")
    _pair_count_lines(table, out + "/text")
    return table


def mutual_count_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, number and mean of common-friend counts over all linked pairs."""
    counts = _mutual_counts(spark, base_dir)
    return counts.agg(F.coalesce(F.sum("n_mutual"), F.lit(0)).cast("bigint").alias("total_mutual"),
                      F.count(F.lit(1)).alias("n_pairs"),
                      (F.sum("n_mutual") / F.count(F.lit(1))).cast("double").alias("mean_mutual"))


def friend_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users not yet linked to each user who share the most friends with them."""
    _, edges = _edges(spark, base_dir)
    out = run_dir(spark, "friend_recommendations")
    links = write_table(g.symmetric_edges(g.linked_pairs(edges)), out + "/links")
    return write_table(suggested_friends(links, out, k), out + "/best")


def friend_chains(spark: SparkSession, base_dir: str, source: int = 0) -> DataFrame:
    """The shortest chain of friendships from ``source`` to every user, as steps and the user before."""
    fl, edges = _edges(spark, base_dir)
    out = run_dir(spark, "friend_chains")
    links = write_table(g.symmetric_edges(g.linked_pairs(edges)), out + "/links")
    users = (fl.select("user_id").where(F.col("user_id").isNotNull())
             .unionByName(links.select("user_id")).distinct())
    return g.chains(links, write_table(users, out + "/users"), source, out)


def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of friend triangles in the symmetric graph."""
    _, edges = _edges(spark, base_dir)
    pairs = write_table(g.linked_pairs(edges).select("user_a", "user_b"),
                        run_dir(spark, "friend_links"))
    return g.triangle_total(pairs)


# DuckDB statements of the same results. EDGES is F(u) in long form.
EDGES_SQL = r"""
WITH tok AS (
  SELECT user_id, regexp_replace(t, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS t FROM friend_lists WHERE friends IS NOT NULL)
), edges AS (
  SELECT DISTINCT user_id, TRY_CAST(t AS BIGINT) AS friend_id FROM tok
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND TRY_CAST(t AS BIGINT) <> user_id
), pairs AS (
  SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM edges
), counts AS (
  SELECT p.user_a, p.user_b,
         (SELECT count(*) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
          WHERE x.user_id = p.user_a AND y.user_id = p.user_b)::BIGINT AS n_mutual
  FROM pairs p
)
"""

PARSED_FRIEND_LISTS_SQL = EDGES_SQL + """
SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id
"""

INVALID_FRIEND_TOKENS_SQL = r"""
SELECT DISTINCT user_id, t AS token FROM (
  SELECT user_id, regexp_replace(t, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS t FROM friend_lists WHERE friends IS NOT NULL))
WHERE length(t) > 0 AND NOT regexp_full_match(t, '[0-9]+')
"""

FRIEND_PAIRS_SQL = EDGES_SQL + "SELECT user_a, user_b FROM pairs"

ONE_SIDED_FRIENDSHIPS_SQL = EDGES_SQL + """
SELECT least(e.user_id, e.friend_id) AS user_a, greatest(e.user_id, e.friend_id) AS user_b,
       e.user_id AS listed_by
FROM edges e LEFT JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
WHERE r.user_id IS NULL
"""

FRIEND_COUNTS_SQL = EDGES_SQL + """
SELECT user_id, sum(one)::BIGINT AS n_friends FROM (
  SELECT user_a AS user_id, 1 AS one FROM pairs UNION ALL
  SELECT user_b, 1 FROM pairs UNION ALL
  SELECT user_id, 0 FROM friend_lists) GROUP BY user_id
"""

MUTUAL_LISTS_SQL = EDGES_SQL + """
SELECT p.user_a, p.user_b,
       coalesce((SELECT list_sort(list(x.friend_id)) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
                 WHERE x.user_id = p.user_a AND y.user_id = p.user_b), []::BIGINT[]) AS mutual
FROM pairs p
"""

MUTUAL_FRIENDS_SQL = MUTUAL_LISTS_SQL.replace(
    "FROM pairs p\n", "FROM pairs p WHERE (p.user_a, p.user_b) IN "
    "(SELECT (least(a, b), greatest(a, b)) FROM (VALUES "
    + ", ".join(f"({a}, {b})" for a, b in DEFAULT_PAIRS) + ") v(a, b))\n")

MUTUAL_FRIEND_COUNTS_SQL = EDGES_SQL + "SELECT user_a, user_b, n_mutual FROM counts"

PAIRS_BELOW_AVERAGE_SQL = EDGES_SQL + """
SELECT user_a, user_b, n_mutual FROM counts
WHERE n_mutual * (SELECT count(*) FROM counts) < (SELECT sum(n_mutual) FROM counts)
"""

MUTUAL_COUNT_SUMMARY_SQL = EDGES_SQL + """
SELECT coalesce(sum(n_mutual), 0)::BIGINT AS total_mutual, count(*)::BIGINT AS n_pairs,
       (sum(n_mutual) / count(*))::DOUBLE AS mean_mutual FROM counts
"""

FRIEND_RECOMMENDATIONS_SQL = EDGES_SQL + """
, sym AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, friend_id))::INT AS position,
       friend_id, n_common
FROM (SELECT x.u AS user_id, y.u AS friend_id, count(*)::BIGINT AS n_common
      FROM sym x JOIN sym y ON x.v = y.v AND x.u <> y.u GROUP BY x.u, y.u)
WHERE NOT EXISTS (SELECT 1 FROM sym WHERE u = user_id AND v = friend_id)
QUALIFY position <= 10
"""

TRIANGLE_COUNT_SQL = EDGES_SQL + """
, sym AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)
SELECT (count(*) / 3)::BIGINT AS n_triangles
FROM pairs p JOIN sym x ON x.u = p.user_a JOIN sym y ON y.u = p.user_b AND y.v = x.v
"""
