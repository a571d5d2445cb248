"""Exact global positions without funnelling rows through one task.

A window with no ``PARTITION BY`` sends every row to a single task. Here the
rows are range-partitioned on the sort keys and sorted within partitions,
each row takes its index inside its partition, and a table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count) gives each partition its offset. The indexed rows are checkpointed to
the shared checkpoint folder first, so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_global_position(df: DataFrame, order: list[Column], name: str = "rank",
                         partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, as a number of type ``kind``.

    ``order`` should identify rows uniquely; equal keys get distinct,
    arbitrary positions. Keys should be short: to find the ranges, Spark
    collects a sample of them on its driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast(kind))
            .drop("_part", "_row", "_offset"))
