"""Column summaries computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric columns, one row each.

    All statistics come from one aggregation pass; the wide result row is
    then turned into one row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"),
                        F.col(f"min{i}").alias("min_value"),
                        F.col(f"max{i}").alias("max_value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
