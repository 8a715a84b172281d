"""Find out which rows may have a key of another table, without shuffling them.

The other table's keys set bits of a bitmap of fixed size, at most 8 MB, which
goes to all tasks. It may let other rows pass but never misses one, so a join
behind it gives the same result and deals out only the rows that may match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.store import stored

#: Bits of the bitmap. The more of them the keys set, the more other rows pass.
BITS = 1 << 26


def with_possible_member(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Add the column possible: false only if the row's key is null or surely not in `members`."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    bits = (
        members.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(bit).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bucket", "left")
    return found.withColumn("possible", F.col(key).isNotNull() & F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bits")


def without_repeats(rows: DataFrame) -> DataFrame:
    """Each different row once. Only rows that may occur again are shuffled."""
    keyed = rows.withColumn("_row", F.xxhash64(*rows.columns))
    repeated = stored(keyed.groupBy("_row").count().where("count > 1").select("_row"), "repeated_rows")
    marked = with_possible_member(keyed, "_row", repeated)
    once = marked.where("possible").dropDuplicates(["_row"])
    return marked.where("not possible").unionByName(once).select(*rows.columns)
