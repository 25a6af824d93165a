"""Inverted-index operators over comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.ordering import number_rows

#: Lines whose numbers one block of a posting list covers.
BLOCK_LINES = 65_536


def line_numbers(index_lines: DataFrame) -> DataFrame:
    """The lines with ``line_number``, their global number in (file_name, line_no) order."""
    return number_rows(index_lines.select("line_id", "file_name", "line_no", "line"),
                       ["file_name", "line_no", "line_id"], "line_number")


def split_tokens(line: Column) -> Column:
    """Split at every comma, keep inner empty tokens, drop trailing empty ones.

    A line of only commas has no tokens; an empty line has one empty token.
    """
    return F.when((F.length(line) > 0) & line.rlike("^,+$"), F.array().cast("array<string>")) \
        .otherwise(F.split(F.regexp_replace(line, ",+$", ""), ",", -1))


def token_occurrences(numbered: DataFrame) -> DataFrame:
    """``(line_number, position, token)``: one row per token occurrence."""
    return numbered.select("line_number", F.posexplode(split_tokens(F.col("line")))) \
        .select("line_number", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("col").alias("token"))


def posting_blocks(occurrences: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(token, block, n, first_line, last_line, postings)``: posting lists cut by ranges of lines.

    ``postings`` are the ascending line numbers, one per occurrence, on the
    ``block_lines`` lines of a block; ``n`` is how many. So a token on every line
    has many blocks of bounded size, which spread over tasks and files.
    """
    block = F.floor((F.col("line_number") - 1) / block_lines)
    lists = occurrences.groupBy("token", block.alias("block")).agg(
        F.array_sort(F.collect_list("line_number")).alias("postings"))
    return lists.select("token", "block", F.size("postings").cast("bigint").alias("n"),
                        F.get("postings", F.lit(0)).alias("first_line"),
                        F.element_at("postings", -1).alias("last_line"), "postings")


def joined_postings(blocks: DataFrame) -> DataFrame:
    """``(token, postings)``: every token's whole list in one row, as its readers expect it."""
    lists = F.array_sort(F.collect_list(F.struct("block", "postings")))
    return blocks.groupBy("token").agg(F.flatten(F.transform(lists, lambda b: b["postings"])).alias("postings"))


def _runs(postings: Column) -> Column:
    """The unbroken runs of line numbers in a posting list, as ``(start, end)``."""
    lines = F.array_distinct(postings)
    breaks = F.filter(F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.struct(
        a.alias("end"), b.alias("start"))), lambda x: x["start"].isNull() | (x["start"] > x["end"] + 1))
    starts = F.concat(F.slice(lines, 1, 1), F.transform(breaks, lambda x: x["start"]))
    return F.filter(F.zip_with(starts, F.transform(breaks, lambda x: x["end"]), lambda a, b: F.struct(
        a.alias("start"), b.alias("end"))), lambda x: x["start"].isNotNull())


def spread(blocks: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(token, n_lines, first_line, last_line, longest_run)`` from posting blocks.

    Runs are found block by block. Only those that touch an end of their block
    may go on in the next one: at most two a block, which are chained by their
    line numbers.
    """
    low = F.col("block") * block_lines + 1
    length = lambda run: run["end"] - run["start"] + 1
    found = blocks.select("token", "first_line", "last_line", low.alias("low"), _runs(F.col("postings")).alias("runs"))
    inner = found.groupBy("token").agg(
        F.sum(F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, run: n + length(run))).alias("n_lines"),
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        F.max(F.array_max(F.transform("runs", length))).alias("longest"))
    edges = found.select("token", F.explode(F.filter("runs", lambda run: (run["start"] == F.col("low")) | (
        run["end"] == F.col("low") + block_lines - 1))).alias("run")).select("token", "run.*")
    lines_before = F.sum(F.col("end") - F.col("start") + 1).over(
        Window.partitionBy("token").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    # Equal for runs that follow each other without a gap.
    chained = (edges.withColumn("chain", F.col("start") - F.coalesce(lines_before, F.lit(0)))
               .groupBy("token", "chain").agg((F.max("end") - F.min("start") + 1).alias("n"))
               .groupBy("token").agg(F.max("n").alias("across")))
    return inner.join(chained, "token", "left").select(
        "token", "n_lines", "first_line", "last_line", F.greatest("longest", "across").alias("longest_run"))


def frequencies(lines: DataFrame) -> DataFrame:
    """``(token, occurrences, n_lines)`` from ``(line_id, line)`` rows.

    Counted per (token, line) first, then per token; both steps combine
    map-side, so a token on most lines adds no hot task.
    """
    per_line = (lines.select("line_id", F.explode(split_tokens(F.col("line"))).alias("token"))
                .groupBy("token", "line_id").agg(F.count(F.lit(1)).alias("n")))
    return per_line.groupBy("token").agg(F.sum("n").cast("bigint").alias("occurrences"),
                                         F.count(F.lit(1)).alias("n_lines"))


def lines_with_all(blocks: DataFrame, tokens: list[str]) -> DataFrame:
    """``(line_number)``: the lines on which every one of ``tokens`` occurs.

    Only blocks in which all of them occur are opened.
    """
    wanted = sorted(set(tokens))
    held = blocks.where(F.col("token").isin(wanted))
    full = held.groupBy("block").count().where(F.col("count") == len(wanted)).select("block")
    found = held.join(full, "block", "left_semi").select(
        "token", F.explode(F.array_distinct("postings")).alias("line_number"))
    return (found.groupBy("line_number").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == len(wanted)).select("line_number"))
