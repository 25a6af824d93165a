"""Build small input tables for tests in a fresh folder."""

from __future__ import annotations

import os


def write_tables(spark, base: str, tables: dict) -> str:
    """``tables``: name -> (rows, DDL schema). Each becomes ``base/name.parquet``."""
    os.makedirs(base, exist_ok=True)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def joined_rows(df):
    """The most rows that a join made while ``df`` was collected."""
    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    return max(node.metrics().apply("numOutputRows").value() for node in nodes(df._jdf.queryExecution().executedPlan())
               if "Join" in node.nodeName())
