"""Batch jobs over the raw ``message_feed`` (and the ``lexicon`` word lists)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import clean_text, strip_non_ascii, topic_tag
from weft.operators import messages as ms
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_lines

# Keywords that select messages for matching and clustering when the caller names none.
DEFAULT_KEYWORDS = ("covid19", "weather")
# Full-text queries when the caller names none.
DEFAULT_QUERIES = ("covid19 weather", "corona crisis")
# Search index that documents are exported for when the caller names none.
DEFAULT_INDEX = "hash_tags_sentiment_analysis"


def feed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "message_feed", ["seq", "received_at", "payload"])


def lexicon_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon", ["term", "kind", "valence"])


def load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean messages, one per msg_id, from their first delivery."""
    return ms.messages(feed_table(spark, base_dir))


def extract_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per message; skipped records go to a quarantine table and
    the messages are written as a table."""
    out = run_dir(spark, "extract_messages")
    parsed = write_table(ms.parse_deliveries(feed_table(spark, base_dir)), out + "/parsed")
    ms.malformed(parsed).write.parquet(out + "/quarantine")
    return write_table(ms.first_deliveries(parsed), out + "/messages")


def malformed_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries without a usable message, once per seq, with the first failing check."""
    return ms.malformed(ms.parse_deliveries(feed_table(spark, base_dir)))


def keyword_matches(spark: SparkSession, base_dir: str,
                    keywords: tuple[str, ...] = DEFAULT_KEYWORDS) -> DataFrame:
    """Messages with a whole-word (or hashtag) mention of any keyword."""
    return ms.keyword_filter(load_messages(spark, base_dir), list(keywords)).select(
        "msg_id", "received_at", "text")


def clean_message_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased, trimmed text without mentions, hashtags and links."""
    return load_messages(spark, base_dir).select(
        "msg_id", clean_text(F.col("text")).alias("clean_text"))


def topic_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One topic tag per message by the first matching substring rule."""
    return load_messages(spark, base_dir).select("msg_id", topic_tag(F.col("text")).alias("hash_tag"))


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon compound score and label of every message."""
    scored = ms.sentiment(load_messages(spark, base_dir).select("msg_id", "text"),
                          lexicon_table(spark, base_dir))
    return scored.select("msg_id", "compound", "sentiment")


def sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per (topic tag, sentiment label)."""
    scored = ms.sentiment(load_messages(spark, base_dir).select("msg_id", "text"),
                          lexicon_table(spark, base_dir))
    return (scored.select(topic_tag(F.col("text")).alias("hash_tag"), "sentiment")
            .groupBy("hash_tag", "sentiment").agg(F.count(F.lit(1)).alias("n_messages")))


def search_documents(spark: SparkSession, base_dir: str, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Every tagged message as a JSON document, also written as a bulk-load file.

    In the file each message has two lines: one that names the index and the
    message's id, then its document. Both are one row when written, so they
    stay together however the rows are split over part files.
    """
    scored = ms.sentiment(load_messages(spark, base_dir).select("msg_id", "text"),
                          lexicon_table(spark, base_dir))
    document = F.to_json(F.struct(strip_non_ascii(F.col("text")).alias("tweet"), "sentiment",
                                  topic_tag(F.col("text")).alias("hash_tag")))
    out = run_dir(spark, "search_documents")
    table = write_table(scored.select("msg_id", document.alias("document")), out + "/table")
    action = F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"),
                                         F.col("msg_id").cast("string").alias("_id")).alias("index")))
    write_lines(table, F.concat(action, F.lit("\n"), F.col("document")), out + "/bulk")
    return table


def search_messages(spark: SparkSession, base_dir: str, queries: tuple[str, ...] = DEFAULT_QUERIES,
                    k: int = 10) -> DataFrame:
    """The ``k`` messages that match each query best."""
    return ms.ranked_messages(load_messages(spark, base_dir), list(queries), k, run_dir(spark, "search_messages"))


def message_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag of words of each cleaned message without stop words."""
    return ms.term_counts(load_messages(spark, base_dir).select("msg_id", "text"),
                          ms.stop_words(lexicon_table(spark, base_dir)))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight of every term of every message."""
    msgs = write_table(load_messages(spark, base_dir).select("msg_id", "text"),
                       run_dir(spark, "tfidf_weights"))
    counts = ms.term_counts(msgs, ms.stop_words(lexicon_table(spark, base_dir)))
    n_docs = msgs.agg(F.count(F.lit(1))).scalar()
    return ms.tfidf(counts, n_docs)


# DuckDB statements. MESSAGES_SQL parses the feed and keeps first deliveries.
_WS = r"[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NWS = _WS.replace("[", "[^", 1)

MESSAGES_SQL = r"""
WITH parsed AS (
  SELECT seq, received_at, payload,
    CASE WHEN regexp_full_match(payload, '\s*') THEN 'blank'
         WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(payload, '$.data.id'), '') <> 'VARCHAR'
              OR NOT regexp_full_match(json_extract_string(payload, '$.data.id'), '[0-9]+')
              OR TRY_CAST(json_extract_string(payload, '$.data.id') AS BIGINT) IS NULL THEN 'no_id'
         WHEN coalesce(json_type(payload, '$.data.text'), '') <> 'VARCHAR' THEN 'no_text'
    END AS reason
  FROM message_feed
), msgs AS (
  SELECT DISTINCT ON (msg_id) * FROM (
    SELECT TRY_CAST(json_extract_string(payload, '$.data.id') AS BIGINT) AS msg_id, seq, received_at,
      CASE WHEN regexp_full_match(json_extract_string(payload, '$.data.created_at'),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
           THEN TRY_CAST(json_extract_string(payload, '$.data.created_at') AS TIMESTAMPTZ) END AS created_at,
      json_extract_string(payload, '$.data.author_id') AS author_id,
      json_extract_string(payload, '$.data.text') AS text
    FROM parsed WHERE reason IS NULL)
  ORDER BY msg_id, seq
)
"""

EXTRACT_MESSAGES_SQL = MESSAGES_SQL + "SELECT msg_id, seq, received_at, created_at, author_id, text FROM msgs"

MALFORMED_FEED_RECORDS_SQL = MESSAGES_SQL + """
SELECT DISTINCT seq, received_at, reason FROM parsed WHERE reason IS NOT NULL
"""

KEYWORD_MATCHES_SQL = MESSAGES_SQL + r"""
SELECT msg_id, received_at, text FROM msgs
WHERE list_has_any(regexp_extract_all(lower(text), '[\pL\pN_]+'), ['covid19', 'weather'])
"""

_CLEAN = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(text), "
          f"'^{_WS}+|{_WS}+$', '', 'g'), '@[a-z0-9_]+', '', 'g'), '#[a-z0-9_]+', '', 'g'), "
          f"'http{_NWS}+', '', 'g')")

CLEAN_MESSAGE_TEXT_SQL = MESSAGES_SQL + f"SELECT msg_id, {_CLEAN} AS clean_text FROM msgs"

_TAG = r"""CASE WHEN contains(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), 'blacklivesmatter') THEN '#blacklivesmatter'
     WHEN contains(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), 'covid19') THEN '#covid19'
     WHEN contains(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), 'corona') THEN 'corona'
     ELSE 'others' END"""

TOPIC_TAGS_SQL = MESSAGES_SQL + f"SELECT msg_id, {_TAG} AS hash_tag FROM msgs"

_SCORES = MESSAGES_SQL.rstrip() + r""",
toks AS (
  SELECT msg_id, unnest(t) AS term, generate_subscripts(t, 1) AS i FROM
    (SELECT msg_id, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+') AS t FROM msgs)
), neg AS (
  SELECT toks.msg_id, toks.i FROM toks JOIN lexicon l ON l.term = toks.term AND l.kind = 'negator'
), val AS (
  SELECT t.msg_id, l.valence * CASE WHEN EXISTS (SELECT 1 FROM neg n WHERE n.msg_id = t.msg_id
         AND n.i BETWEEN t.i - 3 AND t.i - 1) THEN -1 ELSE 1 END AS v
  FROM toks t JOIN lexicon l ON l.term = t.term AND l.kind = 'valence'
), sums AS (
  SELECT m.msg_id, round(coalesce(sum(v), 0), 9) AS s FROM msgs m LEFT JOIN val USING (msg_id) GROUP BY m.msg_id
), scored AS (
  SELECT msg_id, CASE WHEN s = 0 THEN 0.0 ELSE s / sqrt(s * s + 15) END AS compound FROM sums
)
"""

SENTIMENT_SCORES_SQL = _SCORES + """
SELECT msg_id, compound,
       CASE WHEN compound < 0 THEN 'negative' WHEN compound > 0 THEN 'positive' ELSE 'neutral' END AS sentiment
FROM scored
"""

SENTIMENT_BY_TOPIC_SQL = _SCORES + f"""
SELECT hash_tag, sentiment, count(*)::BIGINT AS n_messages FROM (
  SELECT {_TAG} AS hash_tag,
         CASE WHEN compound < 0 THEN 'negative' WHEN compound > 0 THEN 'positive' ELSE 'neutral' END AS sentiment
  FROM msgs JOIN scored USING (msg_id)) GROUP BY hash_tag, sentiment
"""

_TERMS = MESSAGES_SQL.rstrip() + rf""",
terms AS (
  SELECT msg_id, term, count(*)::BIGINT AS n FROM (
    SELECT msg_id, unnest(regexp_extract_all({_CLEAN}, '[\pL\pN_]{{2,}}')) AS term FROM msgs)
  WHERE term NOT IN (SELECT term FROM lexicon WHERE kind = 'stop')
  GROUP BY msg_id, term
)
"""

MESSAGE_TERMS_SQL = _TERMS + "SELECT msg_id, term, n FROM terms"

TFIDF_WEIGHTS_SQL = _TERMS + """
, raw AS (
  SELECT t.msg_id, t.term, t.n * (ln((1 + (SELECT count(*) FROM msgs)) / (1 + d.df)) + 1) AS w
  FROM terms t JOIN (SELECT term, count(*) AS df FROM terms GROUP BY term) d USING (term)
)
SELECT msg_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY msg_id)) AS weight FROM raw
"""

SEARCH_MESSAGES_SQL = MESSAGES_SQL.rstrip() + r""",
words AS (SELECT msg_id, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9]+') AS w FROM msgs),
q AS (SELECT * FROM (VALUES ('covid19 weather', 'covid19'), ('covid19 weather', 'weather'),
                            ('corona crisis', 'corona'), ('corona crisis', 'crisis')) v(query, term)),
tf AS (SELECT msg_id, len(w) AS length, term, len(list_filter(w, lambda x: x = term)) AS f
       FROM words, (SELECT DISTINCT term FROM q) WHERE list_contains(w, term)),
scores AS (
  SELECT query, msg_id, sum(ln(1 + ((SELECT count(*) FROM words) - n + 0.5) / (n + 0.5)) * f
                            / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(w)) FROM words)))) AS score
  FROM tf JOIN (SELECT term, count(*) AS n FROM tf GROUP BY term) USING (term) JOIN q USING (term) GROUP BY query, msg_id)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, msg_id))::INT AS position, msg_id, score
FROM scores QUALIFY position <= 10
"""
