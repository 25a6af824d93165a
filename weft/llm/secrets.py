"""Secret scan: known shapes, and random-looking strings found by character Markov models.

Three patterns find assigned credentials, access keys and long hex runs. Any
other long string of identifier characters is judged by two first-order Markov
models, one of random strings and one of ordinary identifiers and words: the
log-likelihood ratio of its character pairs tells how much more random it is.
All of it is built-in column functions; only the ratio per character pair, a
table of fixed size, is computed outside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# A run shorter than asked for holds no longer one, so the length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{4,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Texts that the Markov models are trained on, chosen by a hash of id and text.
SAMPLE = 20_000
#: Least log-likelihood ratio, in nats, of a random string.
LEAST_RATIO = 15.0
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Matches that are placed together: a growing list is copied for every match, so it is kept short.
_TOGETHER = 256


def _bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _parts(items: Column) -> Column:
    """An array of one or more items in parts of ``_TOGETHER``."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(_TOGETHER)),
                       lambda i: F.slice(items, i, _TOGETHER))


def found_spans(text: Column, found: Column, value: Column, pattern: str, kind: str) -> Column:
    """Places of the matches ``found`` of ``pattern``: the text between matches gives the offsets."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("found"), value.alias("value")), 1, F.size(found))

    def place(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.length(x["found"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    def place_some(done: Column, some: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return _bound(F.aggregate(some, start, place), lambda x: F.struct(
            x["at"].alias("at"), F.concat(done["spans"], F.array(x["spans"])).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    spans = F.aggregate(_bound(steps, _parts), start, place_some, lambda done: F.flatten(done["spans"]))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def with_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text`` and the matches of all patterns; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    every = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    return rows.select("doc_id", "text", every(ASSIGN, 0).alias("assign"), every(ASSIGN, 2).alias("assigned"),
                       every(ACCESS, 0).alias("access"), every(HEX, 0).alias("hex"),
                       every(LONG, 0).alias("random"))


def _pairs(text: Column) -> Column:
    """Number of every pair of neighbouring characters, from 1."""
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return _bound(places, lambda at: F.zip_with(
        F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at)), lambda a, b: (a - 1) * len(ALPHABET) + b))


def fit_randomness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = SAMPLE) -> list[float]:
    """Log-likelihood ratio of every character pair, random strings against ordinary ones.

    Labelled samples come from about ``sample`` texts: values of the known
    shapes are random, words are ordinary.
    """
    n = max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << 30)) < int(min(1, sample / n) * (1 << 30))
    rows = with_matches(docs.where(draw), id_col, text_col)
    shapes = F.filter(F.concat("assigned", "access", "hex"), lambda v: F.length(v) >= 16)
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    strings = (rows.select(F.explode(shapes).alias("s"), F.lit(1).alias("random"))
               .unionByName(rows.select(F.explode(words).alias("s"), F.lit(0).alias("random")))
               .groupBy("s", "random").count())
    pairs = strings.select("random", "count", F.explode(_pairs(F.col("s"))).alias("pair"))
    size = len(ALPHABET)
    seen = [[0.5] * (size * size), [0.5] * (size * size)]
    for random, pair, count in pairs.groupBy("random", "pair").agg(F.sum("count")).collect():
        seen[random][pair - 1] += count
    logs = []
    for counts in seen:
        totals = [sum(counts[i:i + size]) for i in range(0, len(counts), size)]
        logs.append([math.log(c / totals[i // size]) for i, c in enumerate(counts)])
    return [a - b for a, b in zip(logs[1], logs[0])]


def secret_spans(docs: DataFrame, ratios: list[float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of every row, spans ``(start, kind, end, value)`` in order.

    Places count characters from 0, ``end`` is exclusive and ``kind`` numbers
    ``KINDS``. Random strings that overlap a known shape are left to it. A null
    or empty text has no spans; repeated rows are scanned row by row.
    """
    rows = with_matches(docs, id_col, text_col)
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    text = F.col("text")
    base = F.concat(
        F.filter(found_spans(text, F.col("assign"), F.col("assigned"), ASSIGN, "assign"),
                 lambda s: F.length(s["value"]) >= 8),
        found_spans(text, F.col("access"), F.col("access"), ACCESS, "access"),
        found_spans(text, F.col("hex"), F.col("hex"), HEX, "hex"))

    # Known shapes in parts with their reach, so that a string is compared with the nearest ones only.
    reaches = F.when(F.size("base") > 0, F.transform(_bound(F.sort_array("base"), _parts), lambda part: F.struct(
        F.get(part, F.lit(0))["start"].alias("start"), F.array_max(F.transform(part, lambda s: s["end"])).alias("end"),
        part.alias("spans"))))

    def random_ones(known: Column) -> Column:
        def is_random(s: Column) -> Column:
            meets = lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])
            overlaps = F.exists(known, lambda part: meets(part) & F.exists(part["spans"], meets))
            ratio = F.aggregate(_pairs(s["value"]), F.lit(0.0),
                                lambda total, pair: total + F.element_at(table, pair))
            return ~F.coalesce(overlaps, F.lit(False)) & (ratio >= LEAST_RATIO)
        return F.filter("long", is_random)

    rows = rows.select("doc_id", base.alias("base"),
                       found_spans(text, F.col("random"), F.col("random"), LONG, "random").alias("long"))
    return rows.select("doc_id", F.sort_array(F.concat("base", _bound(reaches, random_ones))).alias("spans"))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, counted by shape, with their places."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = secret_spans(docs, fit_randomness(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(written_spans(base), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
