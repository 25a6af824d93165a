"""Line-numbering and inverted-index jobs over ``index_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parsing import format_long_list
from weft.operators import text_index as ti
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_key_value

# Share of all token occurrences above which a token is reported as frequent.
DEFAULT_SHARE = 0.001
# Tokens looked up when the caller names none.
DEFAULT_TOKENS = ("CA", "US")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_lines", ["line_id", "file_name", "line_no", "line"])


def number_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global 1-based line number of every line, in (file_name, line_no) order."""
    return ti.line_numbers(_lines(spark, base_dir)).select("line_id", "line_number")


def token_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence: line number, position on the line, token."""
    return ti.token_occurrences(ti.line_numbers(_lines(spark, base_dir)))


def write_index(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Build the index as posting blocks, write it as a table under ``out``, and return that."""
    return write_table(ti.posting_blocks(ti.token_occurrences(ti.line_numbers(_lines(spark, base_dir)))),
                       out + "/blocks")


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted line numbers of every token's occurrences, also written as ``token<TAB>[1, 2]`` lines.

    The posting blocks stay beside them, for the jobs that read an index.
    """
    out = run_dir(spark, "inverted_index")
    table = write_table(ti.joined_postings(write_index(spark, base_dir, out)), out + "/table")
    write_key_value(table, F.col("token"), format_long_list(F.col("postings")), out + "/text")
    return table


def most_frequent_token_in(blocks: DataFrame) -> DataFrame:
    """The token with the longest posting list of a written index; ties to the
    smallest token. A top-1, not a sort."""
    return (blocks.groupBy("token").agg(F.sum("n").alias("occurrences"))
            .orderBy(F.desc("occurrences"), "token").limit(1))


def _written_index(spark: SparkSession, base_dir: str, index: str | None) -> DataFrame:
    """The posting blocks at ``index``, or those written now from the lines."""
    return spark.read.parquet(index) if index else write_index(spark, base_dir, run_dir(spark, "posting_blocks"))


def most_frequent_token(spark: SparkSession, base_dir: str, index: str | None = None) -> DataFrame:
    """The longest posting list of a written index.

    ``index`` is the ``blocks`` folder of an earlier ``inverted_index`` run;
    without it the index is written first.
    """
    return most_frequent_token_in(_written_index(spark, base_dir, index))


def posting_list_stats(spark: SparkSession, base_dir: str, index: str | None = None) -> DataFrame:
    """Per token: lines that hold it, the first, the last and the longest run of neighbours.

    Reads a written index (see ``most_frequent_token``); repeats of a line
    number count once.
    """
    return ti.spread(_written_index(spark, base_dir, index))


def search_lines(spark: SparkSession, base_dir: str, tokens: tuple[str, ...] = DEFAULT_TOKENS,
                 index: str | None = None) -> DataFrame:
    """The lines that hold all of the given tokens, found in a written index.

    ``index`` as in ``most_frequent_token``. The lines are numbered to be
    looked up, never split again.
    """
    numbers = ti.lines_with_all(_written_index(spark, base_dir, index), list(tokens))
    return (ti.line_numbers(_lines(spark, base_dir)).join(numbers, "line_number", "left_semi")
            .select("line_number", "file_name", "line_no", "line"))


def token_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and number of lines of every distinct token."""
    return ti.frequencies(_lines(spark, base_dir))


def approx_frequent_tokens(spark: SparkSession, base_dir: str,
                           share: float = DEFAULT_SHARE) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with their counts.

    Counts are exact (map-side combined per token), so every reported count
    is within any error bound and no token near the threshold is misjudged.
    The total is a scalar subquery over the same counts.
    """
    lines = _lines(spark, base_dir)
    counts = (lines.select(F.explode(ti.split_tokens(F.col("line"))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("approx_occurrences")))
    total = counts.agg(F.sum("approx_occurrences")).scalar()
    return counts.where(F.col("approx_occurrences") >= F.lit(share) * total)


# DuckDB statements. TOKENS splits a line the way the jobs do.
_NUMBERED = """
WITH numbered AS (
  SELECT line_id, line, row_number() OVER (ORDER BY file_name, line_no, line_id) AS line_number
  FROM index_lines
), toks AS (
  SELECT line_id, line_number,
         CASE WHEN length(line) > 0 AND regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
  FROM numbered
), occ AS (
  SELECT line_id, line_number, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token FROM toks
)
"""

NUMBER_LINES_SQL = _NUMBERED + "SELECT line_id, line_number FROM numbered"

TOKEN_OCCURRENCES_SQL = _NUMBERED + "SELECT line_number, position::INT AS position, token FROM occ"

SEARCH_LINES_SQL = _NUMBERED + """
SELECT n.line_number, l.file_name, l.line_no, l.line
FROM numbered n JOIN index_lines l USING (line_id)
WHERE n.line_id IN (SELECT line_id FROM occ WHERE token = 'CA')
  AND n.line_id IN (SELECT line_id FROM occ WHERE token = 'US')
"""

INVERTED_INDEX_SQL = _NUMBERED + """
SELECT token, list_sort(list(line_number)) AS postings FROM occ GROUP BY token
"""

MOST_FREQUENT_TOKEN_SQL = _NUMBERED + """
SELECT token, count(*)::BIGINT AS occurrences FROM occ GROUP BY token
ORDER BY occurrences DESC, token LIMIT 1
"""

TOKEN_FREQUENCIES_SQL = _NUMBERED + """
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS n_lines
FROM occ GROUP BY token
"""

APPROX_FREQUENT_TOKENS_SQL = _NUMBERED + """
SELECT token, count(*)::BIGINT AS approx_occurrences FROM occ GROUP BY token
HAVING count(*) >= 0.001 * (SELECT count(*) FROM occ)
"""

POSTING_LIST_STATS_SQL = _NUMBERED + """
, lines AS (SELECT DISTINCT token, line_number FROM occ),
runs AS (SELECT token, line_number,
                line_number - row_number() OVER (PARTITION BY token ORDER BY line_number) AS run FROM lines),
lengths AS (SELECT token, run, count(*) AS n, min(line_number) AS lo, max(line_number) AS hi
            FROM runs GROUP BY token, run)
SELECT token, sum(n)::BIGINT AS n_lines, min(lo) AS first_line, max(hi) AS last_line, max(n) AS longest_run
FROM lengths GROUP BY token
"""
