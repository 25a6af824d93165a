"""Connected components of an edge table, by repeated contraction.

In every round each vertex hooks onto the smallest vertex it is linked to,
parents are jumped until they are roots, and the edges are rewritten between
the roots. Only vertices that are the smallest of their neighbourhood remain,
at most half of those that had an edge, so the number of rounds is logarithmic. All steps are aggregations with map-side combining and
equi-joins; each round's small tables are written to the shared work folder,
so lineage stays short and no edge reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import run_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex with an edge to another one.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and self-links allowed; edges with a null end are ignored.
    ``component`` is the smallest vertex reachable from ``node``.
    """
    folder = run_dir(edges.sparkSession, "components")
    a, b = edges.columns
    left = _tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
    left = write_table(left, f"{folder}/edges-0")
    labels = write_table(left.limit(0).select(F.col("a").alias("node"), F.col("a").alias("component")),
                         f"{folder}/labels-0")
    step = 0
    while not left.isEmpty():
        step += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = (both.groupBy("a").agg(F.min("b").alias("b"))
                .select(F.col("a").alias("node"), F.least("a", "b").alias("parent")))
        hook = _roots(write_table(hook, f"{folder}/hooks-{step}-0"), f"{folder}/hooks-{step}")
        moved = hook.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = write_table(
            labels.join(moved, "component", "left")
            .select("node", F.coalesce("next", "component").alias("component"))
            .unionByName(hook.join(labels.select("node"), "node", "left_anti")),
            f"{folder}/labels-{step}")
        left = write_table(
            _tidy(left.join(moved.withColumnRenamed("component", "a").withColumnRenamed("next", "x"), "a")
                  .join(moved.withColumnRenamed("component", "b").withColumnRenamed("next", "y"), "b")
                  .select(F.col("x").alias("a"), F.col("y").alias("b"))),
            f"{folder}/edges-{step}")
    return labels


def _roots(hook: DataFrame, path: str) -> DataFrame:
    """``(node, component)``: follow ``parent`` to the root, doubling the distance each time."""
    jump = 0
    while True:
        jump += 1
        above = hook.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        far = write_table(hook.join(above, "parent").select("node", "parent", "next"),
                          f"{path}-{jump}")
        hook = far.select("node", F.col("next").alias("parent"))
        if far.where(F.col("parent") != F.col("next")).isEmpty():
            return hook.withColumnRenamed("parent", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
