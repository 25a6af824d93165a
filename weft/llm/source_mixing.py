"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks.

Every source has a target number of words. A source's documents are laid out
in a seeded order and cut into shards, and the blocks of the whole mix are
apportioned to the shards by highest quotients, ``target / (k - 1/2)`` for a
shard's k-th block. So each shard has a whole number of blocks to fill, and
fills it on its own: with its documents as often as they fit, and then with a
run of blocks that starts at a seeded place. The order being random, such a
run is a random set of documents, whole but for the first and the last.

Only sizes are shuffled, never texts. Sources, shards and documents stay in
tables of any length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import stored
from weft.llm.running import running
from weft.operators.ordering import number_rows
from weft.sources.tables import read_table

#: Words of a block, and of a shard that is not longer for its last document.
BLOCK = 16
SHARD = 1 << 18
#: A source stands at most so often in the mix.
MOST_COPIES = 3
NUMBERED_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0B\f\r", "")), F.lit(0)).cast("bigint")


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    rows = stored(rows, "mixing/rows")
    return number_rows(rows, order, name, 1 + rows.count() // NUMBERED_ROWS)


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_id, source_size, target`` of ``sizes`` (``source, size``).

    Sources by code point, null last, weigh 1, 2, 3 and so on again, and share
    the sum of all sizes. No target is above ``most_copies`` times its source;
    what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_numbered(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"],
                               "source_id"), "mixing/sources")
    weight, cap = (F.col("source_id") - 1) % 3 + 1, F.col("source_size") * most_copies
    level, last = 0.0, None
    while level != last:  # words for each unit of weight; rises as sources reach their cap
        free = weight * level < cap
        everything, capped, weights = sources.agg(
            F.sum("source_size"), F.sum(F.when(~free, cap)), F.sum(F.when(free, weight))).first()
        last, level = level, max(level, ((everything or 0) - (capped or 0)) / weights if weights else level)
    return sources.select("source", "source_id", "source_size",
                          F.least(weight * level, cap.cast("double")).alias("target"))


def apportioned(shares: DataFrame, keys: list[str], seats: int) -> DataFrame:
    """``keys`` and ``quota``: ``seats`` dealt by highest quotients ``weight / (k - 1/2)``, k from 1 on.

    Ties go to the smaller key. Seats whose quotient surely is among the highest
    are dealt at once; about two candidates a row remain to be ranked.
    """
    total, n = shares.where("weight > 0").agg(F.sum("weight"), F.count(F.lit(1))).first()
    if not total:
        return shares.select(*keys, F.lit(0).cast("bigint").alias("quota"))
    share = F.col("weight") / total
    sure = F.floor(share * max(0.0, seats - n / 2 - 1) + 0.5)
    most = F.floor(share * (seats + n / 2 + 1) + 0.5)
    bounds = stored(shares.select(*keys, "weight", sure.alias("sure"), most.alias("most")), "mixing/bounds")
    left = seats - bounds.agg(F.sum("sure")).first()[0]
    candidates = bounds.where("most > sure").select(
        *keys, "weight", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("k"))
    ranked = _numbered(candidates.select(*keys, "k", (-F.col("weight") / (F.col("k") - 0.5)).alias("quotient")),
                       ["quotient", *keys, "k"], "position")
    won = ranked.where(F.col("position") <= left).groupBy(*keys).agg(F.count(F.lit(1)).alias("won"))
    return bounds.join(won, keys, "left").select(*keys, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    block: int = BLOCK, shard: int = SHARD, seed: int = 0) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Columns: ``doc_id, source, size`` (words), ``source_size, target`` (words of
    the row's source, and how many the mix should take of it), ``copies`` (how
    often the whole text is taken), ``part_start, part_words`` (words taken once
    more, counted from 0) and ``taken``, the words in all. Null and empty texts
    have no words. Repeated rows and ids are taken row by row; null is a source
    like any other. The same rows and seed give the same mix.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "mixing/sizes")
    targets = source_targets(rows)
    named = targets.withColumnRenamed("source", "_source")
    drawn = (rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumns({"draw": F.xxhash64("doc_id", F.lit(seed)), "tie": F.monotonically_increasing_id(),
                           "end": F.col("size")}))
    laid = (running(drawn, "source_id", ["draw", "doc_id", "size", "tie"], {"end": 1})
            .withColumn("shard", F.floor(F.col("end_before") / shard)))
    shards = stored(laid.groupBy("source_id", "shard").agg(
        F.min("end_before").alias("first"), F.sum("size").alias("words"),
        (F.max("target") * F.sum("size") / F.greatest(F.max("source_size"), F.lit(1))).alias("weight")),
        "mixing/shards")
    seats = math.floor((shards.agg(F.sum("words")).first()[0] or 0) / block + 0.5)
    quotas = shards.join(apportioned(shards, ["source_id", "shard"], seats), ["source_id", "shard"])

    words, asked = F.greatest("words", F.lit(1)), F.col("quota") * block
    copies = F.least(F.floor(asked / words), F.lit(MOST_COPIES))
    blocks = F.ceil(words / block)
    more = F.when(copies < MOST_COPIES, F.least(F.round((asked - copies * words) / block).cast("bigint"), blocks))
    quotas = quotas.withColumns({"copies": copies, "blocks": blocks, "more": F.coalesce(more, F.lit(0))})
    begin = F.pmod(F.xxhash64("source_id", "shard", F.lit(seed)), F.col("blocks") - F.col("more") + 1)
    quotas = quotas.select("source_id", "shard", "copies", (F.col("first") + begin * block).alias("run_start"),
                           (F.col("first") + (begin + F.col("more")) * block).alias("run_end"))

    start = F.greatest("end_before", "run_start")
    part = F.greatest(F.least("end", "run_end") - start, F.lit(0))
    return laid.join(quotas, ["source_id", "shard"]).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        F.when(part > 0, start - F.col("end_before")).alias("part_start"), part.alias("part_words"),
        (F.col("copies") * F.col("size") + part).alias("taken"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    mixed = mixed_documents(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part_start",
                        "part_words")
