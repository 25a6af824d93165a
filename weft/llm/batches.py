"""Small helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import run_dir


def record_batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 4096,
                   max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into batches bounded in rows and in bytes of text or binary."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(getattr(v, "nbytes", 0) or len(v) for v in row if hasattr(v, "__len__"))
        if len(held) >= max_rows or size >= max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, without copying."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, content)``: the id and the UTF-8 bytes of the text, null texts as empty."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("content"))


def row_keyed(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a bigint ``row_key`` that is unique and never null.

    It is the id where ids are so. If any is missing or repeated, the rows are
    written once with numbers of their own.
    """
    ids = docs.select(F.col(id_col).cast("bigint").alias("id"))
    if ids.groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty():
        return docs.withColumn("row_key", F.col(id_col).cast("bigint"))
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "row_keyed")
