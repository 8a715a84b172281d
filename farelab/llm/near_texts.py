"""Near-duplicate texts: SuperMinHash signatures, banding, exact check, grouping.

A text stands for the set of its distinct word shingles. Texts with equal
sets collapse to one node first, so a text copied a million times costs no
more than one. Nodes whose signatures agree on a whole band are candidates;
candidates that hang together form a family, and within each family all sets
are compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.blocks import in_block_pairs
from farelab.llm.components import connected_components, forest
from farelab.llm.memory import give_back, lean
from farelab.llm.members import with_possible_member
from farelab.llm.shingles import mix, shingle_sets
from farelab.llm.store import stored

#: Components of a signature, and how often two texts at the least similarity may share no band of them.
COMPONENTS, MISSES = 256, 5e-6
#: Texts of one block when a family is compared.
BLOCK_TEXTS = 512
_RANK_SHIFT = np.uint64(48)


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of the sets values[bounds[i]:bounds[i + 1]].

    Each element visits the components in an order of its own and offers the
    n-th of them the value n plus a random fraction; a component keeps its
    least offer. Offers of round n exceed n, so a set is finished as soon as
    all its components hold less than that.
    """
    sets = len(bounds) - 1
    least = np.full(sets * COMPONENTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    start, step = order, (order >> np.uint64(20)) | np.uint64(1)
    for rank in range(COMPONENTS):
        n, salt = np.uint64(rank), np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64)
        offer = (n << _RANK_SHIFT) | (mix(values + salt) >> np.uint64(16))
        place = ((start + n * step) & np.uint64(COMPONENTS - 1)).astype(np.int64)
        np.minimum.at(least, owner * COMPONENTS + place, offer)
        worst = least.reshape(sets, COMPONENTS).max(axis=1)
        open_ = (worst >= (n + np.uint64(1)) << _RANK_SHIFT)[owner]
        if not open_.any():
            break
        values, owner, start, step = values[open_], owner[open_], start[open_], step[open_]
    return least.reshape(sets, COMPONENTS)


def band_size(percent: int) -> int:
    """The most components that a band can have for texts of this similarity to share one."""
    same = percent / 100
    return max(n for n in range(1, 17) if n == 1 or (1 - same**n) ** (COMPONENTS // n) <= MISSES)


def band_keys(signature: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each band of `size` components of each signature; keys of different bands differ."""
    bands = COMPONENTS // size
    rows = signature[:, : bands * size].reshape(-1, bands, size)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(size):
        keys = mix(keys ^ rows[:, :, k]) + np.uint64(k)
    return keys.view(np.int64)


def _set_nodes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set, equal for equal sets; 0 for an empty one."""
    if not len(values):
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    sums = np.add.reduceat(np.append(mix(values), np.uint64(0)), bounds[:-1])
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(sums + sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame], words: int, size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, values, bounds in shingle_sets(batch["text"].tolist(), words):
            sizes = np.diff(bounds)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[first : first + len(sizes)].array,
                    "n_shingles": sizes,
                    "node": _set_nodes(values, bounds),
                    "bands": list(band_keys(signatures(values, bounds), size)),
                }
            )


def _links_in_blocks(
    group: pd.DataFrame, words: int, percent: int, columns: int = 4096
) -> pd.DataFrame:
    """Links between the texts of two blocks, thinned to a forest."""
    sets, nodes, blocks = [], [], []
    for first, values, bounds in shingle_sets(group["text"].tolist(), words):
        ids = _set_nodes(values, bounds)
        for i, node in enumerate(ids):
            if node == group["node"].iat[first + i]:
                sets.append(values[bounds[i] : bounds[i + 1]])
                nodes.append(node)
                blocks.append(group["block"].iat[first + i])
    nodes, blocks = np.array(nodes, dtype=np.int64), np.array(blocks)
    if len(nodes) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    owner, column = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, width, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        has = np.zeros((len(sets), min(columns, width - low)), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common
    i, j = np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * either.astype(np.float64), 1))
    if group["first"].iat[0] != group["second"].iat[0]:
        across = blocks[i] != blocks[j]
        i, j = i[across], j[across]
    return forest(nodes[i], nodes[j])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to.

    Takes doc_id (long) and text; other columns are ignored. Two texts are
    linked if they share at least `percent` per cent of the distinct runs of
    `words` words that either has. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to, its own
    included) and kept (whether that is the document itself).

    A null or empty text, or one without words, has no shingle and links with
    nothing, so it is kept. Repeated rows are copies of each other and share
    their component; all rows with its smallest doc_id are kept. A null doc_id
    is never a component's smallest id unless the component has no other.
    """
    signed = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            lean(partial(_sign, words=words, size=band_size(percent))), "doc_id long, n_shingles long, node long, bands array<long>"
        ),
        "signed_texts",
    )
    filled = signed.where("n_shingles > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "text_nodes")
    banded = filled.join(nodes, ["node", "doc_id"]).select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most"))
    shared = stored(shared.where("b <> most").select("band", "b"), "shared_bands")
    candidates = banded.join(shared, "band").select(F.col("node").alias("a"), "b")
    families = stored(connected_components(candidates), "families")
    members = stored(in_block_pairs(families.join(nodes, "node"), ["root"], "node", BLOCK_TEXTS), "family_blocks")
    texts = with_possible_member(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", members)
    texts = texts.where("possible").drop("possible").join(members, "doc_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = _links_in_blocks(group, words, percent)
        give_back()
        return found

    links = texts.groupBy("root", "first", "second").applyInPandas(compare, "a long, b long")
    # Written first, so that no task runs the comparison and the search for components at once.
    roots = stored(connected_components(stored(links, "text_links")), "text_components")
    rooted = stored(
        nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root")),
        "rooted_texts",
    )
    least = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "least_ids")
    grouped = stored(rooted.join(least, "root").select("node", "component_id"), "grouped_texts")
    return signed.join(grouped, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Keeps all columns. Repeated rows of one doc_id and text become one row.
    Documents without a doc_id are compared too, but always stay.
    """
    groups = near_duplicates(docs, words, percent)
    gone = stored(groups.where("not kept").select("doc_id").distinct(), "dropped_documents")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = stored(repeated, "repeated_ids")
    # Rows that surely stay take no part in the joins.
    marked = with_possible_member(
        docs.select(F.struct("*").alias("doc"), "doc_id"), "doc_id", gone.unionByName(repeated)
    )
    unsure = marked.where("possible").join(gone, "doc_id", "left_anti")
    if not repeated.isEmpty():
        again = unsure.join(repeated, "doc_id", "left_semi").withColumn("text", F.col("doc.text")).dropDuplicates(["doc_id", "text"]).drop("text")
        unsure = unsure.join(repeated, "doc_id", "left_anti").unionByName(again)
    return marked.where("not possible").unionByName(unsure).select("doc.*")
