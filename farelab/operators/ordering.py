"""Global row positions without funnelling all rows through one task.

A window with no partition puts every row in one task. Here the data is
range-partitioned by the sort key, checkpointed so that the partitioning is
fixed, and each row's position is its partition's offset plus its place
within the partition. Only one small row per partition (its count) is
combined on the driver side of the plan and broadcast back; its size is the
number of partitions, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.sources.workspace import ensure_checkpoint_dir


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the global order given by `order`.

    Returns a checkpointed DataFrame whose partitions are in position order,
    so writing it produces files that read back in that order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    frozen = sorted_df.checkpoint(eager=True)
    sizes = frozen.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        frozen.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first") + 1)
        .drop("_part", "_row", "_offset", "_first", "_n")
    )
