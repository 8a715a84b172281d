"""Sharding through a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small table maps slots to
shards. Where a record goes is looked up, never recomputed, so shards can be
rebalanced by editing the table: only the records of slots that moved change
their shard. Every edit makes a new version of the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelab.llm.store import stored
from farelab.sources.workspace import path_exists

#: Virtual slots. The map has one row for each, so its size never grows with the data.
SLOTS = 8192
#: Bytes that a record takes in a shard besides its text.
RECORD_BYTES = 16
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long"


def with_virtual_slots(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add size, text_crc32 and virtual_slot to records with doc_id and text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = records.withColumn("size", (F.octet_length(text) + RECORD_BYTES).cast("long"))
    sized = sized.withColumn("text_crc32", F.crc32(text.cast("binary")))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_bytes(slotted: DataFrame) -> dict[int, int]:
    """The bytes in each slot: at most one number per slot comes to the driver."""
    return {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balanced_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: the largest slot goes to the shard with the fewest bytes, and so on."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = loads[0]
        placed[slot] = shard
        heapq.heapreplace(loads, (load + max(1, sizes.get(slot, 0)), shard))
    return placed


def rebalanced_map(placed: dict[int, int], sizes: dict[int, int], shards: int, within: float = 0.01) -> dict[int, int]:
    """Edit a map so that no shard exceeds the mean by more than `within`, moving few slots.

    Slots leave the fullest shard for the emptiest as long as that brings the
    two closer together. `shards` may be larger than before: new shards start
    empty. Slots on shards that no longer exist are placed anew.
    """
    placed = dict(placed)
    loads = dict.fromkeys(range(shards), 0)
    slots_of: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    for slot in sorted(placed, key=lambda s: (placed[s] < shards, -sizes.get(s, 0), s), reverse=True):
        if placed[slot] >= shards:
            placed[slot] = min(loads, key=lambda shard: (loads[shard], shard))
        loads[placed[slot]] += sizes.get(slot, 0)
        slots_of[placed[slot]].append(slot)
    mean = sum(loads.values()) / shards
    while True:
        full = max(loads, key=lambda shard: (loads[shard], -shard))
        free = min(loads, key=lambda shard: (loads[shard], shard))
        room = loads[full] - loads[free]
        movable = [s for s in slots_of[full] if 0 < sizes.get(s, 0) < room]
        if loads[full] <= mean * (1 + within) or not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(sizes[s] - room / 2), s))
        slots_of[full].remove(slot)
        slots_of[free].append(slot)
        placed[slot] = free
        loads[full] -= sizes[slot]
        loads[free] += sizes[slot]


def save_map(spark: SparkSession, path: str, placed: dict[int, int], sizes: dict[int, int]) -> int:
    """Append a map to the versions kept under `path`; returns its version."""
    try:
        last = spark.read.schema(MAP_SCHEMA).parquet(path).agg(F.max("version")).first()[0] or 0
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        last = 0
    rows = [(last + 1, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return last + 1


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the slot map, by default the latest."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    wanted = versions.agg(F.max("version")).first()[0] if version is None else version
    return versions.where(F.col("version") == wanted).select("virtual_slot", "shard")


def shard_records(records: DataFrame, map_path: str, shards: int = 40, slots: int = SLOTS) -> DataFrame:
    """Put every record into a shard so that the shards' bytes are nearly equal.

    Takes doc_id and text; other columns are ignored. If `map_path` has a slot
    map already, it is edited so that few slots move, else a first one is made;
    either is saved as its next version. Returns one row per input row: doc_id,
    size, text_crc32, virtual_slot, shard and slot (the record's place in its
    shard, from 0 and without gaps). A null text has no bytes. Records with
    equal doc_id and text share a virtual slot, a single record is never
    split, and an empty table gives no rows.
    """
    spark = records.sparkSession
    slotted = with_virtual_slots(records, slots)
    slotted = stored(
        slotted.select("doc_id", "size", "text_crc32", "virtual_slot").withColumn(
            "lane", F.pmod(F.monotonically_increasing_id(), F.lit(16)).cast("int")
        ),
        "slotted_records",
    )
    sizes = slot_bytes(slotted)
    earlier_map = dict(map(tuple, load_map(spark, map_path).collect())) if path_exists(spark, map_path) else {}  # one row per slot
    edited = rebalanced_map(earlier_map, sizes, shards) if len(earlier_map) == slots else balanced_map(sizes, shards, slots)
    version = save_map(spark, map_path, edited, sizes)
    placed = F.broadcast(load_map(spark, map_path, version))  # one small row per slot
    # A slot's records are numbered in lanes, so that no single key meets in one task.
    lanes = slotted.groupBy("virtual_slot", "lane").agg(F.count("*").alias("n")).join(placed, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("n").over(earlier)
    lanes = lanes.select("virtual_slot", "lane", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    in_lane = Window.partitionBy("virtual_slot", "lane").orderBy("doc_id", "text_crc32", "size")
    return (
        slotted.withColumn("place", F.row_number().over(in_lane))
        .join(stored(lanes, "slot_lanes"), ["virtual_slot", "lane"])
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )
