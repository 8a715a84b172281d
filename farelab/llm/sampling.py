"""Samples of bounded size that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` distinct rows, those with the smallest hashes.

    Only hashes are sorted; the rows themselves are filtered where they are
    read. Repeated rows count once, however many there are.
    """
    ranked = rows.withColumn("_rank", F.xxhash64(*rows.columns))
    lowest = ranked.select("_rank").distinct().orderBy("_rank").limit(most)
    last = lowest.agg(F.max("_rank")).first()[0]
    if last is None:
        return rows.limit(0)
    return ranked.where(F.col("_rank") <= last).dropDuplicates(["_rank"]).drop("_rank")
