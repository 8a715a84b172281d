"""Near-duplicate vectors: an inverted multi-index, of which a search visits the nearest cells.

Unit vectors are cut into halves, and each half has a codebook of its own. The
pairs of nearest codewords form a grid of cells, with as many cells as the
product of the codebooks' sizes, so codebooks that grow with the root of the
table keep the cells equally full. For each half, a search works out how far
beyond each word's border the vector lies. It visits the cells with the
smallest sums of both, up to the sum that the target recall needs. Every pair
that it meets is verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.blocks import in_block_pairs
from farelab.llm.components import connected_components, forest
from farelab.llm.store import stored

#: Vectors that the codebooks are fitted on, and codewords of each half, at most.
SAMPLE, MOST_CODEWORDS = 20_000, 2048
#: Share of the neighbours at exactly the least cosine that a search should reach.
RECALL = 0.9999
#: Made-up neighbours by which the reach is measured, and vectors looked at together.
_TRIALS, _AT_ONCE = 100_000, 2048
#: Vectors of one block when the vectors that meet in a row of cells are compared.
BLOCK_VECTORS = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to length 1, first by their largest part so that no square overflows."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_codewords(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means from a fixed start."""
    points = np.unique(points, axis=0)
    chosen = np.random.default_rng(7).permutation(len(points))[:count]
    words = points[chosen].copy()
    for _ in range(rounds):
        nearest = ((words**2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        for k in range(len(words)):
            if (own := nearest == k).any():
                words[k] = points[own].mean(axis=0)
    return words


@dataclass
class Half:
    """One half's codebook: which words a vector may share with its neighbours."""

    words: np.ndarray

    @cached_property
    def gaps(self) -> np.ndarray:
        """The distances between all words."""
        squares = (self.words**2).sum(axis=1)
        return np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.words @ self.words.T, 0))

    def __getstate__(self) -> dict:
        return {"words": self.words}  # tasks work the distances out anew

    def nearest(self, part: np.ndarray) -> np.ndarray:
        return ((self.words**2).sum(axis=1) - 2 * part @ self.words.T).argmin(axis=1)

    def beyond(self, part: np.ndarray) -> np.ndarray:
        """Squared distance to each word's side of its border with the nearest word."""
        squares = (part**2).sum(axis=1)[:, None] + (self.words**2).sum(axis=1) - 2 * part @ self.words.T
        nearest = squares.argmin(axis=1)
        gaps = self.gaps[nearest]
        excess = squares - squares[np.arange(len(part)), nearest][:, None]
        far = np.divide(excess, 2 * gaps, out=np.zeros_like(excess), where=gaps > 0)
        return np.maximum(far, 0) ** 2


@dataclass
class GridIndex:
    """Both codebooks, and how far a search goes: `reach` for vectors of `parts` parts, `radius` for all others."""

    left: Half
    right: Half
    cosine: float
    parts: int
    reach: float = 0.0

    @property
    def radius(self) -> float:
        """Squared distance of unit vectors at the least cosine, with room for rounding."""
        return 2 - 2 * self.cosine + 1e-9

    def reach_of(self, parts: int) -> float:
        return self.reach if parts == self.parts else self.radius

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The halves of unit vectors, filled up or cut to the index's width, which brings none farther apart."""
        cut = self.left.words.shape[1]
        width = cut + self.right.words.shape[1]
        unit = np.pad(unit[:, :width], ((0, 0), (0, max(0, width - unit.shape[1]))))
        return unit[:, :cut], unit[:, cut:]


def needed_reach(index: GridIndex, unit: np.ndarray, recall: float) -> float:
    """How far searches must go to find this share of neighbours at exactly the least cosine.

    Measured on neighbours made up for the given vectors in random directions.
    Nearer neighbours are found more often. A recall of 1 gives the radius,
    beyond which no neighbour can lie.
    """
    if recall >= 1 or unit.shape[1] < 2:
        return index.radius
    rng, needed = np.random.default_rng(11), []
    for low in range(0, _TRIALS, _AT_ONCE):
        own = unit[np.arange(low, low + _AT_ONCE) % len(unit)]
        aside = rng.normal(size=own.shape)
        aside -= (aside * own).sum(axis=1, keepdims=True) * own
        aside /= np.sqrt((aside**2).sum(axis=1, keepdims=True))
        other = index.cosine * own + (1 - index.cosine**2) ** 0.5 * aside
        rows = np.arange(len(own))
        sums = 0
        for half, part, moved in zip((index.left, index.right), index.halves(own), index.halves(other)):
            sums = sums + half.beyond(part)[rows, half.nearest(moved)]
        needed.append(sums)
    return min(index.radius, float(np.quantile(np.concatenate(needed), recall)) + 1e-9)


def fit_index(sample: np.ndarray, cosine: float, codewords: int, recall: float = RECALL) -> GridIndex:
    unit = unit_rows(sample)
    cut = max(1, unit.shape[1] // 2)
    left, right = (Half(fit_codewords(half, codewords)) for half in (unit[:, :cut], unit[:, cut:]))
    index = GridIndex(left, right, cosine, unit.shape[1])
    index.reach = needed_reach(index, unit, recall)
    return index


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _place(batches: Iterator[pd.DataFrame], index: GridIndex) -> Iterator[pd.DataFrame]:
    """Send each vector to its own row of cells and to each earlier row that its search comes to."""
    for batch in batches:
        for parts, alike in batch.groupby("parts"):
            for low in range(0, len(alike), _AT_ONCE):
                own = alike.iloc[low : low + _AT_ONCE]
                left, _ = index.halves(unit_rows(_matrix(own["embedding"])))
                home = index.left.nearest(left)
                reached = index.left.beyond(left) <= index.reach_of(parts)
                reached[np.arange(len(home)), home] = True
                vector, row = np.nonzero(reached & (np.arange(reached.shape[1]) <= home[:, None]))
                yield own.iloc[vector].assign(row=row, at_home=home[vector] == row)


def _search_rows(group: pd.DataFrame, index: GridIndex) -> pd.DataFrame:
    """Search the cells of one grid row, each vector its nearest ones; count and link neighbours.

    Of two vectors that live in different cells of the row, the one in the
    later cell searches for the other, so both get the same answer.
    """
    unit = unit_rows(_matrix(group["embedding"]))
    left, right = index.halves(unit)
    reach, row = index.reach_of(group["parts"].iat[0]), group["row"].iat[0]
    cells = index.right.nearest(right)
    at_home, nodes = group["at_home"].to_numpy(), group["node"].to_numpy()
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    within = group["first"].iat[0] == group["second"].iat[0]
    lived_in = np.unique(cells[at_home])
    visits = np.empty((len(unit), len(lived_in)), dtype=bool)
    for low in range(0, len(unit), _AT_ONCE):
        part = slice(low, low + _AT_ONCE)
        sums = index.left.beyond(left[part])[:, row, None] + index.right.beyond(right[part])[:, lived_in]
        later = ~at_home[part, None] | (cells[part, None] > lived_in)
        visits[part] = (sums <= reach) & later | at_home[part, None] & (cells[part, None] == lived_in)
    links, a, b = np.zeros(len(unit), dtype=np.int64), [], []
    for place, cell in enumerate(lived_in):
        inside, search = np.flatnonzero(at_home & (cells == cell)), np.flatnonzero(visits[:, place])
        near = unit[search] @ unit[inside].T >= index.cosine
        near &= nodes[search][:, None] != nodes[inside]
        if not within:
            near &= block[search][:, None] != block[inside]
        i, j = np.nonzero(near)
        i, j = search[i], inside[j]
        np.add.at(links, i, copies[j])
        guests = ~at_home[i] | (cells[i] != cell)
        np.add.at(links, j[guests], copies[i[guests]])
        a.append(nodes[i])
        b.append(nodes[j])
    found = forest(np.concatenate(a), np.concatenate(b)) if a else pd.DataFrame({"a": [], "b": []})
    counted = pd.DataFrame({"a": nodes, "b": nodes, "n_links": links})[links > 0]
    return pd.concat([found.assign(n_links=0), counted]).astype("int64")


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    codewords: int | None = None,
    sample: int = SAMPLE,
    recall: float = RECALL,
) -> DataFrame:
    """The vectors that each vector is linked with, and the group that they form.

    Takes vec_id (long), embedding (array of floats) and label; other columns
    are ignored. Two vectors are linked if their labels are equal and not null
    and their cosine is at least `cosine`, for which they must be equally long. Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links lead to, its own included) and kept (whether it is that).

    A vector that is null, empty or all zero, or holds a null, NaN or infinite
    part links with nothing. The codebooks are fitted on at most `sample`
    distinct vectors of the most common length, taken by hash. Each has
    `codewords` words, by default the root of the number of distinct vectors.
    Searches go far enough to find the share `recall` of neighbours that are
    just similar enough, and more of nearer ones; vectors of other lengths,
    and all if `recall` is 1, miss none.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label"
    )
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    usable = rows.where(sound)
    common = usable.groupBy(F.size("embedding").alias("parts")).count().orderBy(F.desc("count"), "parts").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if common is None:
        return alone.withColumn("kept", F.lit(True))
    distinct = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("label", "embedding")),
        "distinct_vectors",
    )
    if codewords is None:
        codewords = min(MOST_CODEWORDS, max(16, math.isqrt(distinct.count())))
    fitted = distinct.where(F.size("embedding") == common["parts"]).orderBy("node").limit(sample).select("embedding").toPandas()
    index = fit_index(_matrix(fitted["embedding"]), cosine, codewords, recall)
    placed = stored(
        distinct.select("label", F.size("embedding").alias("parts"), "embedding", "node", "copies").mapInPandas(
            partial(_place, index=index),
            f"label {dict(distinct.dtypes)['label']}, parts int, embedding array<double>, node long, copies long, row int, at_home boolean",
        ),
        "placed_vectors",
    )
    found = stored(
        in_block_pairs(placed, ["label", "parts", "row"], "node", BLOCK_VECTORS)
        .groupBy("label", "parts", "row", "first", "second")
        .applyInPandas(lambda group: _search_rows(group, index), "a long, b long, n_links long"),
        "vector_links",
    )
    counts = found.where("n_links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    roots = stored(connected_components(found.where("a <> b").select("a", "b")), "vector_components")
    nodes = stored(
        distinct.select("node", "least_id", "copies")
        .join(roots, "node", "left")
        .join(counts, "node", "left")
        .select(
            "node",
            "least_id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "vector_nodes",
    )
    least = stored(nodes.groupBy("root").agg(F.min("least_id").alias("component_id")), "least_ids")
    known = stored(nodes.join(least, "root").select("node", "n_links", "component_id"), "grouped_vectors")
    return (
        rows.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("node"))
        .join(known, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
