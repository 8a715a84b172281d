"""Mine hard negatives: vectors of another class that are almost as near as one of the same.

Anchors and candidates meet in blocks of bounded size. There, the components
of several candidates are packed side by side into one wide whole number, so
that one multiplication by an anchor's component serves all of them
(Kronecker substitution). The sums unpack to exact inner products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.store import stored

#: Anchors and candidates of a block, and anchors whose scores are held at a time.
ANCHORS, CANDIDATES, _AT_ONCE = 1 << 14, 1 << 13, 256
#: Bits up to which a double holds every whole number.
_DOUBLE_BITS = 53
#: Scores beyond this are taken for it; it leaves room for percentages in 64 bits.
_MOST = 1 << 56


def whole_vectors(vectors: pd.Series, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) for each component, as doubles; missing components are 0."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.floor(np.clip(out, -1e300, 1e300) * scale)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner products of all anchors and candidates, both whole numbers.

    A bias makes all components positive, so that the fields of a packed number
    never borrow from each other. Packed numbers are doubles as long as these
    hold them exactly, and Python's unbounded ones for huge components.
    """
    low_a, low_c = (int(abs(x).max(initial=1)) for x in (anchors, candidates))
    width = anchors.shape[1]
    field = (4 * width * low_a * low_c).bit_length()
    fields = _DOUBLE_BITS // field
    if not fields:
        anchors, candidates = (np.vectorize(int, otypes=[object])(x) for x in (anchors, candidates))
    biased, others = anchors + low_a, candidates + low_c
    size = len(others)
    fields = max(fields, 1)
    others = np.concatenate([others, np.zeros((-size % fields, width), dtype=others.dtype)]).reshape(-1, fields, width)
    packed = sum(others[:, k] * 2 ** (k * field) for k in range(fields))
    sums = biased @ packed.T
    if sums.dtype != object:
        sums = sums.astype(np.int64)
    scores = np.stack([sums >> k * field & (1 << field) - 1 for k in range(fields)], axis=2).reshape(len(anchors), -1)[:, :size]
    scores = scores - low_c * biased.sum(axis=1)[:, None].astype(scores.dtype) - low_a * candidates.sum(axis=1).astype(scores.dtype)
    return np.clip(scores, -_MOST, _MOST).astype(np.int64)


def _ranked(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's scores from high to low, and their columns; the smaller column first among equals.

    Only the pairs that `counts` marks are ranked: they come first, and the
    third array has their number in each row.
    """
    scores = np.where(counts, scores, scores.min(initial=0) - 1)
    bits = max(1, scores.shape[1] - 1).bit_length()
    if abs(scores).max(initial=0) < 1 << (62 - bits):
        last = (1 << bits) - 1
        packed = np.sort(scores << bits | (last - np.arange(scores.shape[1])), axis=1)[:, ::-1]
        return packed >> bits, last - (packed & last), counts.sum(axis=1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), order, counts.sum(axis=1)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, scale: int, most: int) -> pd.DataFrame:
    """The best `most` candidates of each anchor's own label."""
    found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype="int64")]
    width = max((len(v) for v in [*anchors["vector"], *rows["vector"]]), default=0)
    rows = rows.sort_values("vec_id")
    for label, own in anchors.groupby("label"):
        others = rows[rows["label"] == label]
        ids, vectors = others["vec_id"].to_numpy(), whole_vectors(others["vector"], scale, width)
        for low in range(0, len(own) if len(ids) else 0, _AT_ONCE):
            part = own.iloc[low : low + _AT_ONCE]
            scores = packed_products(whole_vectors(part["vector"], scale, width), vectors)
            part_ids = part["vec_id"].to_numpy()
            scores, columns, usable = _ranked(scores, part_ids[:, None] != ids)
            row, k = np.nonzero(np.arange(min(most, len(ids))) < usable[:, None])
            found.append(pd.DataFrame({"anchor_id": part_ids[row], "vec_id": ids[columns[row, k]], "score": scores[row, k]}))
    return pd.concat(found)


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, scale: int, most: int, low: int, high: int) -> pd.DataFrame:
    """For each positive of each anchor, the best `most` candidates of other labels in its range of scores."""
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = []
    if len(anchors) and len(rows):
        width = max(len(v) for v in [*anchors["vector"], *rows["vector"]])
        rows = rows.sort_values("vec_id")
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), whole_vectors(rows["vector"], scale, width)
        for first in range(0, len(anchors), _AT_ONCE):
            part = anchors.iloc[first : first + _AT_ONCE]
            scores = packed_products(whole_vectors(part["vector"], scale, width), vectors)
            ranked = _ranked(scores, part["label"].to_numpy()[:, None] != labels)
            for anchor, positives, own, at, usable in zip(part["vec_id"], part["positives"], *ranked):
                for positive in positives:
                    limit = positive["score"] * high // 100
                    begin = len(own) - int(np.searchsorted(own[::-1], limit, side="right"))
                    for k in range(begin, min(begin + most, usable)):
                        if 100 * int(own[k]) >= low * positive["score"]:
                            found.append((anchor, positive["vec_id"], ids[at[k]], positive["score"], own[k]))
    return pd.DataFrame(found, columns=names).astype("int64")


def _best(found: DataFrame, keys: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest vectors of the same label.

    Takes vec_id (long), embedding (array of numbers) and label; `is_anchor`
    says from these which rows are anchors. Components are multiplied by
    `scale` and rounded down, and a score is the inner product of these whole
    numbers. An anchor's positives are the `positives` other rows of its label
    with the highest scores. For each of them, the `negatives` rows of other
    labels are returned whose scores are highest among those from `low` to
    `high` per cent of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Equal scores are ranked by
    vec_id.

    Rows without a vec_id, label or vector, and vectors with a null or
    non-finite component, take no part. A shorter vector counts as filled up
    with zeros. Of rows with the same vec_id one counts, the smallest by label
    and vector. Scores beyond 2**56 count as 2**56. An anchor whose label has
    no other row, and one without a negative in range, has no row; an empty
    table gives none.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = F.min(F.struct("label", F.col("embedding").alias("vector"), is_anchor.alias("is_anchor"))).alias("row")
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "row.*"), "mined_vectors")
    total, anchor_count = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    across, down = (max(1, -(-n // size)) for n, size in ((total, CANDIDATES), (anchor_count, ANCHORS)))

    def deal(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Deal rows to blocks, with a copy of each block for every block of the other side."""
        dealt = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")
    candidates = deal(rows.select("vec_id", "label", "vector"), "across", across, "down", down).groupBy("down", "across")
    near = (
        deal(anchors, "down", down, "across", across)
        .groupBy("down", "across")
        .cogroup(candidates)
        .applyInPandas(partial(_positives, scale=scale, most=positives), "anchor_id long, vec_id long, score long")
    )
    near = _best(near, ["anchor_id"], "score", "vec_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = stored(anchors.join(near, "vec_id"), "anchors_with_positives")
    found = (
        deal(paired, "down", down, "across", across)
        .groupBy("down", "across")
        .cogroup(candidates)
        .applyInPandas(
            partial(_negatives, scale=scale, most=negatives, low=low, high=high),
            "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        )
    )
    best = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
