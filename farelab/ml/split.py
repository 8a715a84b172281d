"""Seeded train/test splits and folds that do not depend on partitioning.

`randomSplit` draws per partition, so the same seed gives other sides after
a repartition. Here a row's side comes from a hash of its unit key (trip or
request) and the seed, so all rows of a unit share a side and the split is
the same however the data is laid out. Rows without a unit key are assigned
one by one by a hash of their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 52


def uniform_draw(key: Column, seed: int, salt: str) -> Column:
    """A deterministic draw in [0, 1) from a key, a seed and a purpose salt."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), key)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def unit_key(df: DataFrame, unit: str) -> Column:
    """The unit key, or a hash of the whole row when the key is null."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return F.coalesce(F.col(unit), row_hash)


def assign_split(
    df: DataFrame, unit: str, test_fraction: float, seed: int, folds: int
) -> DataFrame:
    """Add `side` ('train' or 'test') and, for training rows, `fold` (0..folds-1)."""
    key = unit_key(df, unit)
    side = F.when(uniform_draw(key, seed, "split") < test_fraction, "test").otherwise("train")
    fold = F.floor(uniform_draw(key, seed, "fold") * folds).cast("int")
    return df.withColumn("side", side).withColumn(
        "fold", F.when(F.col("side") == "train", fold)
    )
