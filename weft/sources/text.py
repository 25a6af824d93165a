"""Text sinks: one line per row, as plain part files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column, path: str,
                order_by: list | None = None, single_file: bool = False) -> None:
    """Write ``line`` of every row of ``df`` as a text file set at ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in order. ``single_file`` asks for one part file; use it only
    for reports whose size is bounded (a top-k list, a fixed-size matrix).
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, key: Column, value: Column, path: str,
                    order_by: list | None = None, single_file: bool = False) -> None:
    """``key<TAB>value`` lines."""
    write_lines(df, F.concat_ws("\t", key, value), path, order_by, single_file)
