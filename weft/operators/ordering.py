"""Global row numbering without a single-partition window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned on the ordering key and sorted within each
partition, and written with their partition and position; a row's position
plus the number of rows in all earlier partitions gives its global number.
Writing matters: range bounds are sampled anew whenever a plan runs, so sizes
and rows must come from one run. Only the small
table of per-partition counts (one row per partition) is combined on one
side, and it is broadcast with a size bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.session import run_dir, write_table

TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# The optimizer puts the size of rows that come from no file near the largest long.
UNKNOWN_BYTES = 1 << 50


def partitions_for(df: DataFrame) -> int:
    """Range partitions for ``df``: at least the session's shuffle partitions,
    and enough that each holds about ``TARGET_PARTITION_BYTES`` by the
    optimizer's size estimate, if it has one."""
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        size = 0
    return base if size >= UNKNOWN_BYTES else max(base, -(-size // TARGET_PARTITION_BYTES))


def number_rows(df: DataFrame, order_cols: list[str], name: str = "row_number",
                n_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    ``order_cols`` must determine a total order (end it with a unique key);
    then the numbering is the same however the input is stored or split,
    and a recomputed partition gets the same numbers.
    """
    spark = df.sparkSession
    n = n_partitions or partitions_for(df)
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    ranged = write_table(
        ranged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)),
        run_dir(spark, "numbered_rows"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_part", "_mid", "_pos", "_offset"))
