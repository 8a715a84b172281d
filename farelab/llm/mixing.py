"""Interleave sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks of nearly equal bytes. Block k of
a source with share w may be released from turn floor(k / w) on and is due by
turn ceil((k + 1) / w). Each turn takes the released block that is due first.
At any turn, every source then has had its share of the turns so far, to
within less than one block. Shares are kept as whole numbers of any size, so
this holds for the smallest share and after any number of turns.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.store import stored

#: Bytes of a block.
BLOCK_BYTES = 1 << 16
#: Parts of a block in which a source's lead or delay is carried on when another one runs out.
_PARTS = 1 << 32


def whole_shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights, without those of 0; all alike if all are 0."""
    exact = {s: Fraction(w) for s, w in weights.items() if w} or dict.fromkeys(weights, Fraction(1))
    scale = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def plan_turns(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, int, int]]:
    """The source, block, turn and phase of every block, turn by turn.

    When a source runs out, a new phase starts, in which the others share its
    turns by their weights. What each of them was ahead or behind is carried on.
    """
    given, owed = dict.fromkeys(blocks, 0), dict.fromkeys(blocks, 0)
    turn = phase = 0
    while left := [s for s in sorted(blocks) if given[s] < blocks[s]]:
        shares = whole_shares({s: weights[s] for s in left})
        total, first, began = sum(shares.values()), dict(given), turn
        rest = sum(owed[s] for s in shares)
        for s, share in shares.items():
            owed[s] -= rest * share // total

        def at(s: str, blocks_had: int) -> tuple[int, int]:
            """When the source's share comes to so many blocks of this phase, as a fraction of turns."""
            return (blocks_had * _PARTS - owed[s]) * total, shares[s] * _PARTS

        def release(s: str) -> tuple[int, str]:
            above, below = at(s, given[s] - first[s])
            return above // below, s

        waiting, released = [release(s) for s in shares], []
        heapq.heapify(waiting)
        running = True
        while running:
            while waiting and waiting[0][0] <= turn - began:
                _, s = heapq.heappop(waiting)
                above, below = at(s, given[s] - first[s] + 1)
                heapq.heappush(released, (-(-above // below), s))
            _, s = heapq.heappop(released)
            yield s, given[s], turn, phase
            given[s] += 1
            turn += 1
            running = given[s] < blocks[s]
            heapq.heappush(waiting, release(s))
        for s, share in shares.items():
            owed[s] += (turn - began) * share * _PARTS // total - (given[s] - first[s]) * _PARTS
        phase += 1


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    columns: list[str] | None = None,
) -> DataFrame:
    """An order of all documents in which every source keeps to its target weight.

    Needs doc_id, text and source. `weights` are the sources' shares of the
    bytes (they need not add up to 1); a source without a weight gets the
    square root of its share of all bytes, which favours small sources, and
    one with a weight of 0 comes after all others.
    Returns one row per input row: doc (a struct of `columns`, by default all),
    size (bytes of the text and 1), block (of its source, from 0), turn (of the
    block in the whole mix), phase (how many times a source had run out
    before) and within (bytes of the block before this document). Sorting by
    turn and within gives the mix.

    No document is left out or repeated, so the targets hold until a source
    runs out; from then on they hold among the others. A null source is a
    source of its own. Documents of a source are taken in the order of a hash
    of their id and text; a document belongs to the block in which it starts,
    so a long one delays its source's next block. An empty table gives no rows.
    """
    # Running sums of a large source: whole stretches of its hash order first, then the rows of each.
    stretches = max(1, docs.count() // 2_000)
    rank = F.xxhash64("doc_id", "text")
    sized = docs.select(
        F.struct(*(columns or docs.columns)).alias("doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("\0")).alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        rank.alias("rank"),
        F.pmod(F.shiftrightunsigned(rank, 33), F.lit(stretches)).alias("stretch"),
    )
    sums = stored(sized.groupBy("key", "stretch").agg(F.sum("size").alias("bytes")), "stretch_sums")
    totals = {r["key"]: r["n"] for r in sums.groupBy("key").agg(F.sum("bytes").alias("n")).collect()}
    whole = sum(totals.values())
    shares = {s: (weights or {}).get(s, (n / whole) ** 0.5) for s, n in totals.items()}
    if any(w < 0 for w in shares.values()):
        raise ValueError("a source's weight is below 0")
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("key", "stretch", "bytes", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    blocks = {s: -(-n // block_bytes) for s, n in totals.items()}

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            turns = plan_turns(shares, blocks)
            while rows := list(islice(turns, 50_000)):
                yield pd.DataFrame(rows, columns=["key", "block", "turn", "phase"])

    # One short row per block; each stretch of documents then gets the turns of the few blocks that it touches.
    one = docs.sparkSession.range(0, 1, 1, 1)
    turns = stored(one.mapInPandas(plan, "key string, block long, turn long, phase int"), "block_turns")
    touched = F.sequence(F.floor(F.col("base") / block_bytes), F.floor((F.col("base") + F.col("bytes") - 1) / block_bytes))
    places = stored(
        bases.select("key", "stretch", "base", F.explode(touched).alias("block"))
        .join(turns, ["key", "block"])
        .groupBy("key", "stretch", "base")
        .agg(F.sort_array(F.collect_list(F.struct("block", "turn", "phase"))).alias("turns")),
        "stretch_turns",
    )
    inside = Window.partitionBy("key", "stretch").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(places, ["key", "stretch"])
        .withColumn("start", F.col("base") + F.col("before"))
        .withColumn("block", F.floor(F.col("start") / block_bytes))
        .withColumn("p", F.get("turns", (F.col("block") - F.get("turns", F.lit(0))["block"]).cast("int")))
    )
    return placed.select("doc", "size", "block", "p.turn", "p.phase", (F.col("start") % block_bytes).alias("within"))
