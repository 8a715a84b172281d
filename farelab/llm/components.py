"""Connected components of links between nodes with 64-bit ids.

Links are first merged inside each task with a union-find over the links that
the task holds, which leaves a forest. The forest's trees are then joined by
alternating two star steps: each node hands its larger neighbours to the
smallest node it knows, then its smaller ones, until nothing changes. The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.memory import lean
from farelab.llm.store import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of n nodes over links a[i] - b[i]."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            return root
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while not np.array_equal(above := root[root], root):
            root = above


def forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that join the same nodes as those given, one for each node but the roots."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(len(nodes), places[: len(a)], places[len(a) :])
    below = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[below], "b": nodes[root[below]]})


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield forest(batch["a"].to_numpy(), batch["b"].to_numpy())


def _star(links: DataFrame, name: str) -> DataFrame:
    """Link every b that is linked to an a with the smallest node known to a.

    The smallest nodes are written first, so that the join deals out both
    sides anew and Spark can split a node with very many links.
    """
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), name)
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link: node, root (the smallest node of it).

    `links` has the columns a and b, both long and not null; repeated links,
    links to itself and an empty table are fine.
    """
    links = links.where("a <> b").mapInPandas(lean(_forests), "a long, b long").distinct()
    links = stored(links, "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = _star(links.unionByName(flipped), "large_star").where("a > b").distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "small_star")
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
