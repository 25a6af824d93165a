"""Matrix jobs over ``left_matrix`` and ``right_matrix``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import matrix as mx
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_lines

# Cells per row of the left factor, and the side of the square right factor.
WIDTH = 100


def _left(spark: SparkSession, base_dir: str, width: int) -> DataFrame:
    return mx.parse_rows(read_table(spark, base_dir, "left_matrix", ["row_id", "cells"]), width)


def parse_matrix_rows(spark: SparkSession, base_dir: str, width: int = WIDTH) -> DataFrame:
    """Valid left-matrix rows as numeric vectors, written as a table; invalid
    rows go to a quarantine table beside it with their cell counts."""
    out = run_dir(spark, "parse_matrix_rows")
    parsed = write_table(_left(spark, base_dir, width), out + "/parsed")
    parsed.where(~F.col("valid")).select("row_id", "n_cells", "n_bad").write.parquet(out + "/quarantine")
    return write_table(parsed.where("valid").select("row_id", "values"), out + "/rows")


def ragged_matrix_rows(spark: SparkSession, base_dir: str, width: int = WIDTH) -> DataFrame:
    """Left-matrix rows without exactly ``width`` numeric cells, with their counts."""
    return _left(spark, base_dir, width).where(~F.col("valid")).select("row_id", "n_cells", "n_bad")


def _product(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    b = mx.load_right_factor(read_table(spark, base_dir, "right_matrix", ["row_id", "cells"]), WIDTH)
    parsed = write_table(_left(spark, base_dir, WIDTH), out + "/parsed")
    parsed.where(~F.col("valid")).select("row_id", "n_cells", "n_bad") \
        .write.parquet(out + "/quarantine")
    return write_table(mx.multiply_rows(parsed.where("valid"), b), out + "/table")


def matrix_product_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left matrix times the 100 x 100 right matrix, one row per valid left row;
    written as ``row_id<TAB>[v0, v1, ...]`` lines in row order, as one file."""
    out = run_dir(spark, "matrix_product_rows")
    table = _product(spark, base_dir, out)
    line = F.concat(F.col("row_id").cast("string"), F.lit("\t["),
                    F.array_join(F.transform("values", lambda v: v.cast("string")), ", "), F.lit("]"))
    write_lines(table, line, out + "/text", order_by=["row_id"], single_file=True)
    return table


def matrix_product_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same product in long form: one row per result cell."""
    table = _product(spark, base_dir, run_dir(spark, "matrix_product_entries"))
    return table.select("row_id", F.posexplode("values")).select(
        "row_id", F.col("pos").cast("int").alias("col_id"), F.col("col").alias("value"))


def blocked_matrix_product(spark: SparkSession, base_dir: str, side: int = 64) -> DataFrame:
    """Valid left-matrix rows times the right matrix, block by block, whatever the right matrix's size.

    Rows of the left matrix count as valid if they have as many numbers as the right one has rows.
    """
    out = run_dir(spark, "blocked_matrix_product")
    right = read_table(spark, base_dir, "right_matrix", ["row_id", "cells"])
    height = right.count()
    left = write_table(_left(spark, base_dir, height).where("valid").select("row_id", "values"), out + "/left")
    width = right.select(F.max(F.size(mx.cells(F.col("cells"))))).first()[0]
    right = write_table(mx.parse_rows(right, width or 0).select("row_id", "values"), out + "/right")
    return write_table(mx.blocked_product(left, right, side), out + "/product")


def transposed_matrix_product(spark: SparkSession, base_dir: str, width: int = WIDTH) -> DataFrame:
    """The left matrix transposed times itself, as covariances and least squares need."""
    return mx.transposed_product(_left(spark, base_dir, width).where("valid"), width)


# DuckDB statements. CELLS parses both factors into long form.
_CELLS = r"""
WITH lc AS (
  SELECT row_id, CASE WHEN trim(regexp_replace(cells, '[ \t\r\n]+', ' ', 'g')) = '' THEN []::VARCHAR[]
                      ELSE string_split(trim(regexp_replace(cells, '[ \t\r\n]+', ' ', 'g')), ' ') END AS c
  FROM left_matrix
), lvalid AS (
  SELECT row_id, c, len(c) AS n_cells,
         len(list_filter(c, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS n_bad
  FROM lc
), rc AS (
  SELECT row_id AS k, string_split(trim(regexp_replace(cells, '[ \t\r\n]+', ' ', 'g')), ' ') AS c FROM right_matrix
), a AS (
  SELECT row_id, generate_subscripts(c, 1) - 1 AS k, unnest(c)::DOUBLE AS x FROM lvalid WHERE n_cells = 100 AND n_bad = 0
), b AS (
  SELECT k, generate_subscripts(c, 1) - 1 AS j, unnest(c)::DOUBLE AS y FROM rc
), prod AS (
  SELECT a.row_id, b.j, sum(a.x * b.y) AS v FROM a JOIN b ON a.k = b.k GROUP BY a.row_id, b.j
)
"""

PARSE_MATRIX_ROWS_SQL = _CELLS + """
SELECT row_id, list_transform(c, lambda x: x::DOUBLE) AS values FROM lvalid WHERE n_cells = 100 AND n_bad = 0
"""

RAGGED_MATRIX_ROWS_SQL = _CELLS + """
SELECT row_id, n_cells::INT AS n_cells, n_bad::INT AS n_bad FROM lvalid WHERE NOT (n_cells = 100 AND n_bad = 0)
"""

MATRIX_PRODUCT_ROWS_SQL = _CELLS + """
SELECT row_id, list(v ORDER BY j) AS values FROM prod GROUP BY row_id
"""

MATRIX_PRODUCT_ENTRIES_SQL = _CELLS + """
SELECT row_id, j::INT AS col_id, v AS value FROM prod
"""

TRANSPOSED_MATRIX_PRODUCT_SQL = r"""
WITH lc AS (
  SELECT string_split(trim(regexp_replace(cells, '[ \t\r\n]+', ' ', 'g')), ' ') AS c FROM left_matrix
), a AS (
  SELECT row_number() OVER () AS r, c FROM lc
  WHERE len(c) = 100 AND len(list_filter(c, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) = 0
), cell AS (SELECT r, generate_subscripts(c, 1) - 1 AS i, unnest(c)::DOUBLE AS x FROM a),
product AS (SELECT p.i, q.i AS j, sum(p.x * q.x) AS v FROM cell p JOIN cell q USING (r) GROUP BY p.i, q.i)
SELECT i::BIGINT AS row_id, list(v ORDER BY j) AS values FROM product GROUP BY i
"""
