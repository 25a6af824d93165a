"""Running sums and running hashes within groups of any size.

A window puts each group into one task. Here rows are sorted into ranges, so
one large group spreads over many tasks: every range is summed by itself, and
what a group brings along from earlier ranges is added afterwards. Only one
row per range reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import stored
from weft.llm.hashing import U, power


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo 2**64, for exponents of any size."""
    result, exponents = np.ones(len(exponents), U), exponents.astype(U)
    while exponents.any():
        result = np.where(exponents & U(1), result * U(base), result)
        base, exponents = base * base % 2**64, exponents >> U(1)
    return result


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False).astype(np.int64)


def _replaced(batch: pa.RecordBatch, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    names = batch.schema.names + [c for c in columns if c not in batch.schema.names]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c].view(np.int64)) if c in columns else batch[c] for c in names], names)


def running(rows: DataFrame, key: str, order: list[str], bases: dict[str, int]) -> DataFrame:
    """``rows`` with each row's ``place`` in its group, from 1, and running values of some columns.

    ``key`` is a bigint without nulls and ``order`` sorts a group; rows that
    tie come in any order. ``bases`` maps bigint columns without nulls to an odd
    number: a column ``c`` becomes ``c * base**0`` plus the earlier rows' values
    times rising powers of the base, modulo 2**64, and ``c_before`` is the same
    without the row itself. Base 1 gives sums; any other gives a hash of the
    sequence so far.
    """
    inverse = {c: pow(base, -1, 2**64) for c, base in bases.items()}
    extra = ["place", *(f"{c}_before" for c in bases)]
    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema),
                     *(f"`{c}` bigint" for c in extra)])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place, carry = None, 0, dict.fromkeys(bases, U(0))
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, at = _column(batch, key), np.arange(batch.num_rows)
            new = np.concatenate(([True], keys[1:] != keys[:-1]))
            begin = np.maximum.accumulate(np.where(new, at, 0))
            goes_on = (begin == 0) & (keys[0] == held)
            done = {"place": at - begin + 1 + np.where(goes_on, place, 0)}
            for c, base in bases.items():
                values = _column(batch, c).view(U)
                scaled = values * power(inverse[c], len(at))
                total = np.cumsum(scaled, dtype=U)
                done[c] = (total - (total - scaled)[begin]) * power(base, len(at))
                done[c] += np.where(goes_on, carry[c] * power(base, len(at) + 1)[1:], U(0))
                done[f"{c}_before"] = (done[c] - values) * U(inverse[c])
                carry[c] = done[c][-1]
            held, place = keys[-1], done["place"][-1]
            yield _replaced(batch, done)

    ranges = stored(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                    .mapInArrow(within, ddl).withColumn("_range", F.spark_partition_id()), "running")
    brought = _brought(ranges, key, bases)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, part = _column(batch, key), _column(batch, "_range")
            done = {c: _column(batch, c).copy() for c in ["place", *bases, *(f"{c}_before" for c in bases)]}
            for at in np.unique(part).tolist():
                if at not in brought:
                    continue
                group, earlier, values = brought[at]
                rows_ = np.flatnonzero((part == at) & (keys == group))
                for c, base in bases.items():
                    for name, less in ((c, 0), (f"{c}_before", 1)):
                        done[name].view(U)[rows_] += U(values[c]) * powers(base, done["place"][rows_] - less)
                done["place"][rows_] += earlier
            yield _replaced(batch, done).drop_columns(["_range"])

    return ranges.mapInArrow(across, ddl)


def _brought(ranges: DataFrame, key: str, bases: dict[str, int]) -> dict:
    """For ranges that begin within a group: its key, rows and running values in earlier ranges."""
    last = F.max(F.struct(key, "place", *bases)).alias("last")
    brought, held = {}, None
    for part, first, end in sorted(ranges.groupBy("_range").agg(F.min(key), last).collect()):
        values = {c: end[c] % 2**64 for c in bases}
        place = end["place"]
        if held and held[0] == first:
            brought[part] = held
            if end[key] == first:
                values = {c: (held[2][c] * pow(bases[c], place, 2**64) + v) % 2**64 for c, v in values.items()}
                place += held[1]
        held = end[key], place, values
    return brought
