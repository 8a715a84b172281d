"""First-n rows per group, safe for a group holding a large share of all rows.

A bounded rank filter is planned as a partial top-n in every map task
before the shuffle (WindowGroupLimit), so each task sends at most n rows per
group. For a hot group that still means n rows from every map task arriving
at one reducer. A first round therefore ranks within (group, bucket), the
bucket being the map task's partition id modulo `fan_in`; a second round
ranks within the group. Any row of a group's first n is also among the first
n of its bucket, so the answer is the same, and no task receives more than
about n * fan_in rows of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(
    df: DataFrame,
    group: Column,
    order: list,
    n: int,
    place: str = "place",
    fan_in: int = 256,
) -> DataFrame:
    """Rows ranked 1..n within each group by `order`, with their rank in `place`.

    `order` must make the ranking deterministic (ties only between identical
    rows), so the result does not depend on how rows are split into tasks.
    """
    keyed = df.withColumn("_group", group).withColumn(
        "_bucket", F.spark_partition_id() % F.lit(fan_in)
    )
    by_bucket = Window.partitionBy("_group", "_bucket").orderBy(*order)
    narrowed = (
        keyed.withColumn("_r", F.row_number().over(by_bucket))
        .where(F.col("_r") <= n)
        .drop("_r", "_bucket")
    )
    by_group = Window.partitionBy("_group").orderBy(*order)
    return (
        narrowed.withColumn(place, F.row_number().over(by_group))
        .where(F.col(place) <= n)
        .drop("_group")
    )
