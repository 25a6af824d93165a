"""Readers of plain-text inputs and a converter to the table layout the jobs read.

Text inputs have no header or quoting: friend lists as ``user<TAB>f1,f2``,
profiles as ten comma-separated fields with the birth date last, business,
review, reviewer and rating records separated by ``::``, matrices as one
space-separated row per line, and inverted indexes as ``token<TAB>[1, 2]``.

Line numbers come from ``number_file_lines``: each file split is numbered in
scan order and offset by the line counts of the earlier splits of its file,
so no step sorts or windows the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.parsing import digits_to_long, trim_space
from weft.operators.ordering import number_rows


def number_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)``: every line of the files under ``path``
    with its 1-based position in its file.

    Rows of one split arrive consecutively in one task, so their scan id
    minus the split's first id is the position inside the split; the split's
    offset is the sum of the line counts of the file's earlier splits, from
    a table with one row per split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))
    splits = raw.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    return (raw.join(splits, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, file_name, line_no, line)`` in the ``index_lines`` layout.

    ``line_id`` packs the file's rank among the file names with the line
    number (``rank << 40 | line_no``): unique without a hash that could
    collide, and in file order."""
    numbered = number_file_lines(spark, path)
    ranks = number_rows(numbered.select("file_name").distinct(), ["file_name"], "_file")
    return numbered.join(ranks, "file_name").select(
        (F.shiftleft(F.col("_file"), 40) + F.col("line_no")).alias("line_id"),
        "file_name", "line_no", "line")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, friends)`` from ``user<TAB>f1,f2,...`` lines, the
    ``friend_lists`` layout. A line without a tab lists no friends; a line
    whose user is not a number is dropped."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    user = digits_to_long(trim_space(F.get(parts, 0)))
    return (lines.select(user.alias("user_id"), F.get(parts, 1).alias("friends"))
            .where(F.col("user_id").isNotNull()))


PROFILE_FIELDS = ["user_id", "first_name", "last_name", "street", "city", "state", "zip",
                  "country", "username", "dob"]


def read_profile_lines(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from ten comma-separated fields per line, in the ``profiles``
    layout. Lines with another field count are dropped. ``updated_at`` is the
    line's position (file name, then line number) as a timestamp, so a later
    line for the same user wins, as in file order."""
    numbered = number_file_lines(spark, path)
    files = number_rows(numbered.select("file_name").distinct(), ["file_name"], "_file")
    fields = F.split(F.col("line"), ",", -1)
    rows = numbered.where(F.size(fields) == len(PROFILE_FIELDS)).join(files, "file_name")
    cols = [digits_to_long(trim_space(F.get(fields, 0))).alias("user_id")]
    cols += [F.get(fields, i).alias(n) for i, n in enumerate(PROFILE_FIELDS) if i > 0]
    order = F.timestamp_micros(F.shiftleft(F.col("_file"), 32) + F.col("line_no"))
    return rows.select(*cols, order.alias("updated_at")).where(F.col("user_id").isNotNull())


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "::") -> DataFrame:
    """Headerless, unquoted records split on ``sep`` with the given DDL schema;
    extra trailing fields are ignored, and an empty or unreadable field
    becomes null."""
    return (spark.read.option("sep", sep).option("quote", "").option("header", "false")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_matrix_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(row_id, cells)`` from one space-separated row per line, rows numbered
    from 0 in file order (files in name order), the ``left_matrix`` layout."""
    numbered = number_file_lines(spark, path)
    files = numbered.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select("file_name", F.coalesce(F.sum("_n").over(
        Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (numbered.join(offsets, "file_name")
            .select((F.col("_offset") + F.col("line_no") - 1).alias("row_id"),
                    F.col("line").alias("cells")))


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """``(token, postings)`` from ``token<TAB>[1, 2, 3]`` lines written by the
    inverted-index job."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse(F.col("value"))) + 1
    token = F.substring(F.col("value"), F.lit(1), cut - 1)
    body = F.substring(F.col("value"), cut + 1, F.length("value"))
    inner = F.regexp_replace(body, r"^\[|\]$", "")
    postings = F.when(F.length(inner) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(inner, ", "), lambda x: x.cast("bigint")))
    return lines.select(token.alias("token"), postings.alias("postings"))


TEXT_SCHEMAS = {
    "businesses": "business_id string, address string, categories string",
    "reviews": "review_id string, user_id string, business_id string, stars double",
    "reviewers": "user_id string, name string",
    "ratings": "user_id bigint, item_id bigint, rating double",
}


def import_text_tables(spark: SparkSession, sources: dict[str, str], base_dir: str) -> None:
    """Convert text inputs to the Parquet tables the jobs read.

    ``sources`` maps a table name to a text path: ``friend_lists`` (tab and
    comma lists), ``profiles`` (ten comma fields), ``index_lines`` (any
    lines), ``left_matrix`` / ``right_matrix`` (space-separated rows), and
    ``businesses``, ``reviews``, ``reviewers``, ``ratings`` (``::`` records).
    Columns the text does not carry (review and rating times, reviewer join
    dates) are null.
    """
    for name, path in sources.items():
        if name == "friend_lists":
            df = read_adjacency(spark, path)
        elif name == "profiles":
            df = read_profile_lines(spark, path)
        elif name == "index_lines":
            df = read_lines(spark, path)
        elif name in ("left_matrix", "right_matrix"):
            df = read_matrix_lines(spark, path)
        elif name in TEXT_SCHEMAS:
            df = read_delimited(spark, path, TEXT_SCHEMAS[name])
            if name == "reviews":
                df = df.withColumn("posted_at", F.lit(None).cast("timestamp"))
            elif name == "reviewers":
                df = df.withColumn("joined_at", F.lit(None).cast("timestamp"))
            elif name == "ratings":
                df = df.withColumn("rated_at", F.lit(None).cast("timestamp"))
        else:
            raise ValueError(f"no text reader for table {name}")
        df.write.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
