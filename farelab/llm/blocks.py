"""Compare the members of groups in blocks, so that no task holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.store import stored


def in_block_pairs(members: DataFrame, keys: list[str], node: str, rows: int) -> DataFrame:
    """Deal the members of each group out to pairs of blocks of about `rows` members.

    Adds block (the member's own), first and second (the pair of blocks, first
    <= second). Any two members of a group meet in exactly one pair if their
    blocks differ; two of the same block meet in the pair of that block with
    itself. A group of one block has one pair.
    """
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    dealt = members.join(stored(sizes, "block_counts"), keys).withColumn(
        "block", F.pmod(F.xxhash64(node, F.lit("block")), F.col("blocks")).cast("int")
    )
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
