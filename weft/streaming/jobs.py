"""Streaming jobs as functions of ``(spark, base_dir)``.

Each one streams the ``message_feed`` table to completion (``availableNow``)
into a fresh folder under the session's shared work folder, with its
checkpoint beside it, and returns the resulting table. The ``feed`` module
holds the query builders for standing queries with other triggers,
sources and sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.clustering import (DEFAULT_K, cluster_and_project, term_arrays, vectors_for,
                                   vectors_from_terms)
from weft.plans.messages import DEFAULT_KEYWORDS, lexicon_table
from weft.session import run_dir, write_table
from weft.sources.tables import table_path
from weft.streaming import feed

# Messages captured for one-shot clustering when the caller names none.
DEFAULT_FIRST_N = 1000
# Re-clustering period (seconds of arrival time) and number of rounds.
DEFAULT_EVERY_S = 30
DEFAULT_ROUNDS = 3
# Feed files per micro-batch of the jobs that stop before the feed ends.
DEFAULT_FILES = 64


def _stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed.read_feed_stream(spark, table_path(base_dir, "message_feed"), max_files_per_trigger)


def _unread(spark: SparkSession, base_dir: str) -> feed.UnreadFiles:
    return feed.UnreadFiles(spark, table_path(base_dir, "message_feed"))


def message_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages table keyed by msg_id, built from the feed as a stream."""
    out = run_dir(spark, "message_table_stream")
    feed.run_query(feed.message_table(_stream(spark, base_dir), out, out + "/_checkpoint"))
    return feed.read_message_table(spark, out)


def ingest_messages(spark: SparkSession, base_dir: str,
                    keywords: tuple[str, ...] = DEFAULT_KEYWORDS) -> DataFrame:
    """Published records of keyword-matching messages, once per seq."""
    out = run_dir(spark, "ingest_messages")
    feed.run_query(feed.ingest(_stream(spark, base_dir), list(keywords), out, out + "/_checkpoint"))
    return feed.read_batches(spark, out + "/topic",
                             "seq bigint, msg_id bigint, received_at timestamp, value binary")


def sentiment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged and indexed messages: tweet text, sentiment and topic per msg_id."""
    out = run_dir(spark, "sentiment_stream")
    feed.run_query(feed.tagged_stream(_stream(spark, base_dir), lexicon_table(spark, base_dir),
                                      out, out + "/_checkpoint", trigger={"availableNow": True}))
    return feed.read_index(spark, out)


def sentiment_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per sentiment in 20-second arrival windows."""
    out = run_dir(spark, "sentiment_window_counts")
    feed.run_query(feed.window_counts(_stream(spark, base_dir), lexicon_table(spark, base_dir),
                                      out, out + "/_checkpoint"))
    return feed.read_window_counts(spark, out)


def trending_tags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags and mentions used by the most messages in each five-minute arrival window."""
    out = run_dir(spark, "trending_tags")
    feed.run_query(feed.trending_tags(_stream(spark, base_dir), out, out + "/_checkpoint", k=k))
    return feed.read_trends(spark, out)


def _first(spark: SparkSession, base_dir: str, n: int, keywords: tuple[str, ...],
           out: str, max_files_per_trigger: int = DEFAULT_FILES) -> DataFrame:
    q, done = feed.capture_first(_stream(spark, base_dir, max_files_per_trigger), list(keywords), n,
                                 out, out + "/_checkpoint", unread=_unread(spark, base_dir))
    feed.run_query(q, done)
    return feed.read_captured(spark, out, n)


def first_messages(spark: SparkSession, base_dir: str, n: int = DEFAULT_FIRST_N,
                   keywords: tuple[str, ...] = DEFAULT_KEYWORDS,
                   max_files_per_trigger: int = DEFAULT_FILES) -> DataFrame:
    """The first n keyword-matching messages of the stream; it stops when no file can hold earlier ones.

    The stop is checked between micro-batches; on a large feed folder,
    ``max_files_per_trigger`` keeps the batches small so that reading ends
    soon after the n-th message."""
    return _first(spark, base_dir, n, keywords, run_dir(spark, "first_messages"),
                  max_files_per_trigger)


def cluster_messages(spark: SparkSession, base_dir: str, n: int = DEFAULT_FIRST_N,
                     keywords: tuple[str, ...] = DEFAULT_KEYWORDS, k: int = DEFAULT_K) -> DataFrame:
    """Cluster the first n matching messages and give their 2-D plot coordinates."""
    out = run_dir(spark, "cluster_messages")
    msgs = _first(spark, base_dir, n, keywords, out)
    vec = vectors_for(msgs.select("msg_id", "text"), lexicon_table(spark, base_dir), out)
    return cluster_and_project(vec, out, k)


def _rounds(spark: SparkSession, base_dir: str, name: str, every_s: int, rounds: int,
            keywords: tuple[str, ...], on_round) -> str:
    out = run_dir(spark, name)
    q, done = feed.snapshots(_stream(spark, base_dir, DEFAULT_FILES), list(keywords), out, out + "/_checkpoint",
                             every_s, rounds, on_round=on_round, unread=_unread(spark, base_dir))
    feed.run_query(q, done)
    feed.finish_rounds(spark, out, every_s, rounds, on_round)
    return out


def cumulative_snapshots(spark: SparkSession, base_dir: str, every_s: int = DEFAULT_EVERY_S,
                         rounds: int = DEFAULT_ROUNDS,
                         keywords: tuple[str, ...] = DEFAULT_KEYWORDS) -> DataFrame:
    """(round, msg_id) of every cumulative 30-second snapshot of matching messages."""
    out = _rounds(spark, base_dir, "cumulative_snapshots", every_s, rounds, keywords, None)
    return spark.read.parquet(out + "/rounds").select(F.col("round").cast("int"), "msg_id")


RECLUSTER_SCHEMA = "round int, msg_id bigint, cluster int, x double, y double"


def recluster_stream(spark: SparkSession, base_dir: str, every_s: int = DEFAULT_EVERY_S,
                     rounds: int = DEFAULT_ROUNDS, keywords: tuple[str, ...] = DEFAULT_KEYWORDS,
                     k: int = DEFAULT_K) -> DataFrame:
    """Re-cluster and project each cumulative snapshot from scratch as its round closes."""
    lexicon = lexicon_table(spark, base_dir)

    def on_round(snap: DataFrame, r: int) -> DataFrame:
        work = f"{run_dir(spark, 'recluster_stream_round')}-{r}"
        terms = write_table(term_arrays(snap.select("msg_id", "text"), lexicon), work + "/terms")
        n_msgs = terms.count()
        n_terms = terms.select(F.explode("terms")).distinct().count()
        if n_msgs < max(k, 3) or n_terms < 2:
            return spark.createDataFrame([], RECLUSTER_SCHEMA).drop("round")
        return cluster_and_project(vectors_from_terms(terms, work), work, k)

    out = _rounds(spark, base_dir, "recluster_stream", every_s, rounds, keywords, on_round)
    return spark.read.parquet(out + "/rounds").select(
        F.col("round").cast("int"), "msg_id", "cluster", "x", "y")


# DuckDB statements of the final results over the whole table.
def _msgs_sql():
    from weft.plans.messages import MESSAGES_SQL
    return MESSAGES_SQL


_MATCH = r"list_has_any(regexp_extract_all(lower({t}), '[\pL\pN_]+'), ['covid19', 'weather'])"

MESSAGE_TABLE_STREAM_SQL = _msgs_sql() + \
    "SELECT msg_id, seq, received_at, created_at, author_id, text FROM msgs"

INGEST_MESSAGES_SQL = _msgs_sql() + f"""
SELECT DISTINCT seq, TRY_CAST(json_extract_string(payload, '$.data.id') AS BIGINT) AS msg_id, received_at,
       encode(json_extract_string(payload, '$.data.text')) AS value
FROM parsed WHERE reason IS NULL AND {_MATCH.format(t="json_extract_string(payload, '$.data.text')")}
"""

FIRST_MESSAGES_SQL = _msgs_sql() + f"""
SELECT msg_id, seq, received_at, text FROM msgs WHERE {_MATCH.format(t="text")} ORDER BY seq LIMIT 1000
"""

CUMULATIVE_SNAPSHOTS_SQL = _msgs_sql().rstrip() + f""",
m AS (SELECT msg_id, seq, received_at FROM msgs WHERE {_MATCH.format(t="text")}),
t AS (SELECT arg_min(received_at, seq) AS t0 FROM m),
rr AS (SELECT unnest([1, 2, 3]) AS r),
c AS (SELECT rr.r, t.t0 + rr.r * INTERVAL 30 SECOND AS b,
             (SELECT min(seq) FROM m WHERE received_at >= t.t0 + rr.r * INTERVAL 30 SECOND) AS c FROM rr, t),
a AS (SELECT m.msg_id, min(c.r) AS r FROM m, c WHERE m.received_at < c.b AND (c.c IS NULL OR m.seq < c.c)
      GROUP BY m.msg_id)
SELECT rr.r::INT AS round, a.msg_id FROM a, rr WHERE rr.r >= a.r
"""


def _scores_sql():
    from weft.plans.messages import _SCORES, _TAG
    return _SCORES, _TAG


SENTIMENT_STREAM_SQL = _scores_sql()[0] + f"""
SELECT msg_id, regexp_replace(text, '[^\\x00-\\x7F]', '', 'g') AS tweet,
       CASE WHEN compound < 0 THEN 'negative' WHEN compound > 0 THEN 'positive' ELSE 'neutral' END AS sentiment,
       {_scores_sql()[1]} AS hash_tag
FROM msgs JOIN scored USING (msg_id)
"""

SENTIMENT_WINDOW_COUNTS_SQL = _scores_sql()[0] + """
SELECT to_timestamp(floor(epoch(received_at) / 20) * 20) AS window_start,
       to_timestamp(floor(epoch(received_at) / 20) * 20 + 20) AS window_end,
       CASE WHEN compound < 0 THEN 'negative' WHEN compound > 0 THEN 'positive' ELSE 'neutral' END AS sentiment,
       count(*)::BIGINT AS n_messages
FROM msgs JOIN scored USING (msg_id) GROUP BY ALL
"""

TRENDING_TAGS_SQL = _msgs_sql().rstrip() + """,
used AS (
  SELECT DISTINCT msg_id, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
         unnest(regexp_extract_all(lower(text), '[#@][a-z0-9_]+')) AS tag FROM msgs
), ranked AS (
  SELECT window_start, tag, count(*)::BIGINT AS n_messages,
         row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag)::INT AS position
  FROM used GROUP BY window_start, tag
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, position, tag, n_messages
FROM ranked WHERE position <= 10
"""
