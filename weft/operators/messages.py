"""Message-feed operators: parsing deliveries, de-duplication, lexicon
sentiment and TF-IDF.

All of it is built from native expressions (JSON goes through the VARIANT
parser) so it runs inside whole-stage code generation, and the same
functions serve the batch jobs and the streaming ``foreachBatch`` bodies.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.text import (ascii_words, clean_text, mentions_keyword, sentiment_label,
                                 word_terms)
from weft.session import write_table

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def utc_instant(text: Column) -> Column:
    """ISO-8601 text with an explicit zone: a time without one is read as UTC
    whatever the session time zone is."""
    return F.when(text.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))


def parse_deliveries(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every delivery with its message fields, or the reason it has none; ``extra`` columns are kept.

    ``reason`` is the first failing check: ``blank``, ``bad_json`` (not a
    JSON object), ``no_id`` (data.id missing, not a string or not digits),
    ``no_text`` (data.text missing, null or not a string); null when the
    record carries a usable message. Of a key that an object repeats, the last
    value counts; the session is set to read such objects.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parse sits in a generator (one value per row) so that filters on
    # the derived fields cannot be pushed below it and re-parse the payload.
    # The parser ignores what follows a value; in brackets, the payload must be
    # one whole element.
    v = F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))))
    fields = "STRUCT<id: VARIANT, text: VARIANT, created_at: VARIANT, author_id: VARIANT>"
    p = (feed.select("seq", "received_at", "payload", *(extra or []), v.alias("_v"))
         .withColumn("_data", F.expr(f"try_variant_get(_v, '$[0].data', '{fields}')")))
    kind = lambda name: F.coalesce(F.schema_of_variant(f"_data.{name}"), F.lit(""))
    text = lambda name: F.expr(f"try_variant_get(_data.{name}, '$', 'string')")
    msg_id = F.when(text("id").rlike("^[0-9]+$"), text("id").try_cast("bigint"))
    created = text("created_at")
    reason = (F.when(F.col("payload").rlike(r"^\s*$"), "blank")
              .when(F.col("_v").isNull() | ~F.col("payload").rlike(r"^\s*\{") | ~F.col("payload").rlike(r"\}\s*$")
                    | F.expr("variant_get(_v, '$[1]', 'variant')").isNotNull(), "bad_json")
              .when((kind("id") != "STRING") | msg_id.isNull(), "no_id")
              .when(kind("text") != "STRING", "no_text"))
    return p.select(
        "seq", "received_at", *(extra or []), reason.alias("reason"),
        msg_id.alias("msg_id"),
        F.when(created.rlike(ISO_TIME), utc_instant(created).try_cast("timestamp")).alias("created_at"),
        text("author_id").alias("author_id"), text("text").alias("text"))


def malformed(parsed: DataFrame) -> DataFrame:
    """``(seq, received_at, reason)`` of deliveries without a usable message, once per seq."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("seq", "received_at", "reason").dropDuplicates(["seq"]))


MESSAGE_FIELDS = ["seq", "received_at", "created_at", "author_id", "text"]


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per msg_id: the fields of its delivery with the smallest seq.

    ``min`` over a struct led by ``seq`` combines map-side, so replays and
    redeliveries of one id never gather in a single task.
    """
    best = (parsed.where(F.col("reason").isNull())
            .groupBy("msg_id").agg(F.min(F.struct(*MESSAGE_FIELDS)).alias("m")))
    return best.select("msg_id", *[F.col(f"m.{c}").alias(c) for c in MESSAGE_FIELDS])


def messages(feed: DataFrame) -> DataFrame:
    """Clean messages of a raw feed: ``(msg_id, seq, received_at, created_at, author_id, text)``."""
    return first_deliveries(parse_deliveries(feed))


def keyword_filter(msgs: DataFrame, keywords: list[str]) -> DataFrame:
    return msgs.where(mentions_keyword(F.col("text"), keywords))


def _compound(s: Column) -> Column:
    return F.when(s == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(15.0)))


def sentiment(msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``compound`` in (-1, 1) and ``sentiment`` to ``(msg_id, text, ...)``, one row per msg_id.

    Scoring: ASCII-only text, lower-cased runs of letters and digits; the sum
    of the valences of lexicon terms, each negated when one of the three
    tokens before it is a negator; ``s / sqrt(s^2 + 15)``.

    Words are joined to the lexicon in one pass over the messages. The row's
    own columns ride with its first word only, so a long text is not copied
    once per word.
    """
    kept = [c for c in msgs.columns if c != "msg_id"]
    words = ascii_words(F.col("text"))
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(None).cast("string")))
    occ = msgs.select("msg_id", F.explode(F.transform(words, lambda w, i: F.struct(
        i.alias("pos"), w.alias("term"), F.when(i == 0, F.struct(*kept)).alias("row")))).alias("w"))
    hits = (occ.select("msg_id", "w.pos", "w.term", "w.row")
            .join(lexicon.where(F.col("kind").isin("valence", "negator")), "term", "left")
            .where(F.col("kind").isNotNull() | (F.col("pos") == 0)))
    before = Window.partitionBy("msg_id").orderBy("pos").rangeBetween(-3, -1)
    negated = F.coalesce(F.max(F.col("kind") == "negator").over(before), F.lit(False))
    value = F.when(F.col("kind") == "valence", F.when(negated, -F.col("valence")).otherwise(F.col("valence")))
    # Rounded, so that valences that cancel out give 0 in any order of adding.
    total = F.round(F.coalesce(F.sum("v"), F.lit(0.0)), 9)
    scored = (hits.select("msg_id", "row", value.alias("v")).groupBy("msg_id")
              .agg(F.first("row", ignorenulls=True).alias("row"), total.alias("s"))
              .select("msg_id", "row.*", _compound(F.col("s")).alias("compound")))
    return scored.select(*msgs.columns, "compound", sentiment_label(F.col("compound")).alias("sentiment"))


def stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("kind") == "stop").select(F.col("term"))


def term_counts(msgs: DataFrame, stops: DataFrame) -> DataFrame:
    """``(msg_id, term, n)``: bag of words of the cleaned text without stop words."""
    occ = msgs.select("msg_id", F.explode(word_terms(clean_text(F.col("text")))).alias("term"))
    kept = occ.join(stops, "term", "left_anti")
    return kept.groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("n"))


def tfidf(counts: DataFrame, n_docs: Column) -> DataFrame:
    """``(msg_id, term, weight)``: ``n * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised
    per message. ``n_docs`` counts every message, including those with no terms."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = counts.join(df, "term").select(
        "msg_id", "term",
        (F.col("n") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0)).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("msg_id")))
    return raw.select("msg_id", "term", (F.col("w") / norm).alias("weight"))


def ranked_messages(msgs: DataFrame, queries: list[str], k: int, path: str) -> DataFrame:
    """``(query, position, msg_id, score)``: each query's ``k`` best messages by BM25 (k1 = 1.2, b = 0.75).

    Scores are compared to nine decimals, ties go to the smaller msg_id. Only
    the words that a query holds are kept of a message, with its length; these
    are written under ``path``.
    """
    asked = {q: set(re.findall("[a-z0-9]+", q.encode("ascii", "ignore").decode().lower())) for q in queries}
    wanted = sorted(set().union(*asked.values())) or [""]
    words = write_table(msgs.select("msg_id", ascii_words(F.col("text")).alias("words")).select(
        "msg_id", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(wanted)).alias("words")),
        path + "/words")
    n_docs, mean = words.agg(F.count(F.lit(1)), F.avg("length")).first()
    counts = (words.select("msg_id", "length", F.explode("words").alias("term"))
              .groupBy("msg_id", "length", "term").agg(F.count(F.lit(1)).alias("f")))
    rarity = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n")).select(
        "term", F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    terms = msgs.sparkSession.createDataFrame([(q, t) for q, ts in asked.items() for t in sorted(ts)],
                                              "query string, term string")
    weight = F.col("idf") * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / (mean or 1.0)))
    scores = counts.join(rarity, "term").join(terms, "term").groupBy("query", "msg_id").agg(F.sum(weight).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "msg_id")
    return (scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("query", "position", "msg_id", "score"))
