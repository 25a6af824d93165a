"""Profile and birth-date jobs over ``profiles`` (and ``friend_lists``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph as g
from weft.operators.profiles import ages, current_profiles
from weft.plans.graph import DEFAULT_PAIRS, EDGES_SQL, requested_edges
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_key_value, write_lines

# Day on which ages are measured when the caller names none.
DEFAULT_AS_OF = dt.date(2022, 3, 1)
# Birth years after this one are counted by the birthday jobs.
DEFAULT_YEAR = 1995


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles(read_table(spark, base_dir, "profiles",
                                       ["user_id", "dob", "updated_at"]))


def parse_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile of every user with its parsed birth date, written as a table."""
    cur = _current(spark, base_dir).select("user_id", "dob", "birth_year")
    return write_table(cur, run_dir(spark, "parse_profiles"))


def invalid_birth_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose current profile has no readable birth date, with the stored text."""
    return (_current(spark, base_dir).where(F.col("dob").isNull())
            .select("user_id", "dob_text", "updated_at"))


def user_ages(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in completed years on ``as_of`` of every user with a readable birth date."""
    return ages(_current(spark, base_dir), as_of)


def _friend_ages(spark: SparkSession, base_dir: str, as_of: dt.date) -> DataFrame:
    fl = read_table(spark, base_dir, "friend_lists", ["user_id", "friends"])
    edges = g.listing_edges(fl)
    known = ages(_current(spark, base_dir), as_of).select(
        F.col("user_id").alias("friend_id"), "age")
    return edges.join(known, "friend_id", "left").select("user_id", "friend_id", "age")


def friend_ages(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each user's listed friends with the friend's age; null without a usable profile."""
    return _friend_ages(spark, base_dir, as_of)


def youngest_friend_age(spark: SparkSession, base_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Least age among each user's listed friends, written as ``user<TAB>age`` lines."""
    mins = _friend_ages(spark, base_dir, as_of).groupBy("user_id").agg(
        F.min("age").alias("min_age"))
    out = run_dir(spark, "youngest_friend_age")
    table = write_table(mins, out + "/table")
    write_key_value(table, F.col("user_id").cast("string"),
                    F.coalesce(F.col("min_age").cast("string"), F.lit("")), out + "/text",
                    order_by=["user_id"])
    return table


def _reused_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    fl = read_table(spark, base_dir, "friend_lists", ["user_id", "friends"])
    return write_table(g.listing_edges(fl), run_dir(spark, "friend_edges"))


def _birthdays(spark: SparkSession, base_dir: str, pairs: DataFrame, edges: DataFrame,
               year: int, all_linked: bool = False) -> DataFrame:
    common = g.common_neighbors(pairs, edges, all_linked)
    dated = _current(spark, base_dir).where(F.col("dob").isNotNull()).select(
        F.col("user_id").alias("friend_id"), "dob")
    found = common.join(dated, "friend_id").select("user_a", "user_b", "dob")
    base = pairs.select("user_a", "user_b", F.lit(None).cast("date").alias("dob"))
    return (found.unionByName(base).groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("dob")).alias("dobs"),
                 F.count(F.when(F.year("dob") > year, 1)).alias("n_after")))


def mutual_friend_birthdays(spark: SparkSession, base_dir: str,
                            pairs: list[tuple[int, int]] | None = None,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Birth dates of the common friends of the given linked pairs and how many
    fall after ``year``; also written as ``a,b<TAB>[m/d/yyyy, ...] n`` lines."""
    wanted = pairs if pairs is not None else DEFAULT_PAIRS
    requested = g.requested_pairs(spark, wanted)
    edges = requested_edges(requested, base_dir)
    linked = g.restrict_pairs(g.linked_pairs(edges).select("user_a", "user_b"), requested)
    out = run_dir(spark, "mutual_friend_birthdays")
    table = write_table(_birthdays(spark, base_dir, linked, edges, year), out + "/table")
    dates = F.concat(F.lit("["), F.array_join(
        F.transform("dobs", lambda d: F.date_format(d, "M/d/yyyy")), ", "), F.lit("]"))
    write_lines(table, F.concat(F.concat_ws(",", "user_a", "user_b"), F.lit("\t"), dates,
                                F.lit(" "), F.col("n_after").cast("string")),
                out + "/text", order_by=["user_a", "user_b"])
    return table


def mutual_friend_birthdays_all_pairs(spark: SparkSession, base_dir: str,
                                      year: int = DEFAULT_YEAR) -> DataFrame:
    """Birth dates of the common friends of every linked pair, written as a table."""
    edges = _reused_edges(spark, base_dir)
    links = write_table(g.linked_pairs(edges), run_dir(spark, "friend_links"))
    return write_table(_birthdays(spark, base_dir, links, edges, year, all_linked=True),
                       run_dir(spark, "mutual_friend_birthdays_all_pairs"))


# DuckDB statements. CURRENT_PROFILES picks each user's current row.
CURRENT_PROFILES_SQL = r"""
WITH parsed AS (
  SELECT user_id, updated_at, dob AS dob_text,
         CASE WHEN regexp_full_match(regexp_replace(dob, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                     '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN TRY_STRPTIME(regexp_replace(dob, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '%m/%d/%Y')::DATE
         END AS dob
  FROM profiles
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY updated_at DESC, (dob IS NOT NULL) DESC, dob DESC, dob_text DESC) AS rn FROM parsed)
  WHERE rn = 1
)
"""

PARSE_PROFILES_SQL = CURRENT_PROFILES_SQL + """
SELECT user_id, dob, year(dob)::INT AS birth_year FROM cur
"""

INVALID_BIRTH_DATES_SQL = CURRENT_PROFILES_SQL + """
SELECT user_id, dob_text, updated_at FROM cur WHERE dob IS NULL
"""

_AGE = ("(year(DATE '2022-03-01') - year(dob) - CASE WHEN month(DATE '2022-03-01') < month(dob) OR "
        "(month(DATE '2022-03-01') = month(dob) AND day(DATE '2022-03-01') < day(dob)) "
        "THEN 1 ELSE 0 END)::INT")

USER_AGES_SQL = CURRENT_PROFILES_SQL + f"""
SELECT user_id, dob, {_AGE} AS age FROM cur WHERE dob IS NOT NULL
"""

_PROFILES_AND_EDGES = CURRENT_PROFILES_SQL.rstrip() + "," + EDGES_SQL.replace("WITH ", "", 1)

FRIEND_AGES_SQL = _PROFILES_AND_EDGES + f"""
SELECT e.user_id, e.friend_id, a.age FROM edges e LEFT JOIN
  (SELECT user_id, {_AGE} AS age FROM cur WHERE dob IS NOT NULL) a ON a.user_id = e.friend_id
"""

YOUNGEST_FRIEND_AGE_SQL = _PROFILES_AND_EDGES + f"""
SELECT e.user_id, min(a.age) AS min_age FROM edges e LEFT JOIN
  (SELECT user_id, {_AGE} AS age FROM cur WHERE dob IS NOT NULL) a ON a.user_id = e.friend_id
GROUP BY e.user_id
"""

_BIRTHDAYS = """
SELECT p.user_a, p.user_b,
  coalesce((SELECT list_sort(list(c.dob)) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
            JOIN cur c ON c.user_id = x.friend_id
            WHERE x.user_id = p.user_a AND y.user_id = p.user_b AND c.dob IS NOT NULL), []::DATE[]) AS dobs,
  (SELECT count(*) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
            JOIN cur c ON c.user_id = x.friend_id
            WHERE x.user_id = p.user_a AND y.user_id = p.user_b AND year(c.dob) > 1995)::BIGINT AS n_after
FROM pairs p
"""

MUTUAL_FRIEND_BIRTHDAYS_ALL_PAIRS_SQL = _PROFILES_AND_EDGES + _BIRTHDAYS

MUTUAL_FRIEND_BIRTHDAYS_SQL = _PROFILES_AND_EDGES + _BIRTHDAYS + (
    "WHERE (p.user_a, p.user_b) IN (SELECT (least(a, b), greatest(a, b)) FROM (VALUES "
    + ", ".join(f"({a}, {b})" for a, b in DEFAULT_PAIRS) + ") v(a, b))\n")
