"""Dense matrix operators: text rows to vectors, products with a small right
factor and with one of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHITE = r"[ \t\r\n]"


def cells(text: Column) -> Column:
    """Maximal runs of non-white-space characters; blank text has none."""
    trimmed = F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", "")
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, f"{WHITE}+"))


def parse_rows(matrix: DataFrame, width: int) -> DataFrame:
    """``(row_id, values, n_cells, n_bad, valid)`` for every text row."""
    c = matrix.select("row_id", cells(F.col("cells")).alias("c"))
    return c.select(
        "row_id",
        F.transform("c", lambda x: x.try_cast("double")).alias("values_raw"),
        F.size("c").cast("int").alias("n_cells"),
        F.size(F.filter("c", lambda x: ~x.rlike(DECIMAL))).cast("int").alias("n_bad"),
    ).select("row_id", "n_cells", "n_bad",
             ((F.col("n_cells") == width) & (F.col("n_bad") == 0)).alias("valid"),
             F.when((F.col("n_cells") == width) & (F.col("n_bad") == 0),
                    F.col("values_raw")).alias("values"))


def load_right_factor(matrix: DataFrame, size: int) -> np.ndarray:
    """Read and check a fixed-size right factor (``size`` rows of ``size`` numbers).

    The factor is bounded by ``size``; anything else (missing, extra or
    ragged rows, non-numbers) raises, so no unbounded table reaches the
    driver.
    """
    parsed = parse_rows(matrix, size)
    n = parsed.count()
    if n != size:
        raise ValueError(f"right factor has {n} rows, expected {size}")
    rows = parsed.select("row_id", "valid", "values").collect()
    ids = sorted(r["row_id"] for r in rows)
    if ids != list(range(size)):
        raise ValueError("right factor rows must be numbered 0 to %d" % (size - 1))
    bad = [r["row_id"] for r in rows if not r["valid"]]
    if bad:
        raise ValueError(f"right factor rows {bad[:5]} do not hold {size} numbers")
    b = np.zeros((size, size))
    for r in rows:
        b[r["row_id"]] = r["values"]
    return b


def multiply_rows(rows: DataFrame, b: np.ndarray) -> DataFrame:
    """``(row_id, values)`` with ``values = row . B``.

    Runs as an Arrow-batched pandas UDF: each batch of rows becomes one
    dense block multiplied by B with NumPy, so the work is one BLAS call per
    batch instead of interpreted per-cell expressions. B rides along with
    the function; its size was checked by ``load_right_factor``.
    """
    bt = np.ascontiguousarray(b)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def times_b(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=object)
        block = np.stack(v.to_numpy())
        return pd.Series(list(block @ bt))

    return rows.select("row_id", times_b(F.col("values")).alias("values"))


def blocked_product(left: DataFrame, right: DataFrame, side: int = 256) -> DataFrame:
    """``(row_id, values)`` of left times right, for factors of any size.

    Both hold ``row_id`` and ``values``. Those of ``right`` are numbered from 0,
    as many as ``left`` has columns; anything else raises. Both are cut into
    blocks of at most ``side`` x ``side`` cells and joined on the inner block, so a
    task holds a few blocks at a time and no factor reaches Spark's driver. The
    products for one block of the result arrive one after another and are
    added up as they come.
    """
    n, first, last, distinct, narrow, wide = right.agg(
        F.count(F.lit(1)), F.min("row_id"), F.max("row_id"), F.count_distinct("row_id"),
        F.min(F.size("values")), F.max(F.size("values"))).first()
    if not n or (first, last, distinct, narrow) != (0, n - 1, n, wide):
        raise ValueError("right factor needs rows of one width, numbered from 0")
    if not left.where(F.col("row_id").isNull() | ~F.size("values").eqNullSafe(n)).isEmpty():
        raise ValueError(f"left factor needs numbered rows of {n} cells")

    pieces = F.posexplode(F.transform(F.sequence(F.lit(0), F.floor((F.size("values") - 1) / side)),
                                      lambda i: F.slice("values", (i * side + 1).cast("int"), side)))
    band = F.floor(F.col("row_id") / side)
    gathered = F.sort_array(F.collect_list(F.struct("row_id", "piece")))
    tall = (left.select(band.alias("band"), "row_id", pieces.alias("inner", "piece"))
            .groupBy("band", F.col("inner").cast("bigint")).agg(gathered.alias("a")))
    flat = (right.select(band.alias("inner"), "row_id", pieces.alias("strip", "piece"))
            .groupBy("inner", "strip").agg(gathered.alias("b")))
    pairs = (tall.join(flat, "inner").select("band", "strip", "a", "b")
             .repartition("band", "strip").sortWithinPartitions("band", "strip"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, total = None, None, None
        for batch in batches:
            for i, at in enumerate(zip(batch["band"].to_pylist(), batch["strip"].to_pylist())):
                a, b = batch["a"][i].values, batch["b"][i].values
                product = _block(a) @ _block(b)
                if at == place:
                    total += product
                    continue
                if place:
                    yield _result_block(ids, place[1], total)
                place, ids, total = at, a.flatten()[0], product
        if place:
            yield _result_block(ids, place[1], total)

    blocks = pairs.mapInArrow(add_up, "row_id bigint, strip int, piece array<double>")
    return blocks.groupBy("row_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("strip", "piece"))), lambda p: p["piece"]))
        .alias("values"))


def _block(rows: pa.StructArray) -> np.ndarray:
    return rows.flatten()[1].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _result_block(ids: pa.Array, strip: int, block: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array([strip] * len(ids), pa.int32()), pa.array(list(block))],
                                      ["row_id", "strip", "piece"])


def transposed_product(rows: DataFrame, width: int) -> DataFrame:
    """``(row_id, values)`` of A transposed times A, for the rows ``values`` of A; none if A has no rows.

    Each task adds up its own rows' product, ``width`` x ``width`` cells however
    many rows there are, and the tasks' products are summed cell by cell.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            block = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += block.T @ block
            n += len(block)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int64()), pa.array(list(total))],
                                             ["row_id", "values"])

    parts = rows.select("values").mapInArrow(add_up, "row_id bigint, values array<double>")
    cells = parts.select("row_id", F.posexplode("values")).groupBy("row_id", "pos").agg(F.sum("col").alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "value")))
    return cells.groupBy("row_id").agg(F.transform(ordered, lambda c: c["value"]).alias("values"))
