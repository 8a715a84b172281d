"""The work and the recall of the vector index. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np

from farelab.llm.near_vectors import fit_index, near_duplicate_vectors, unit_rows


def families(seed: int, count: int, parts: int = 32) -> np.ndarray:
    """Vectors in families of four, most of which are near the least cosine to each other."""
    rng = np.random.default_rng(seed)
    first = unit_rows(rng.normal(size=(count // 4, parts)))
    return np.repeat(first, 4, axis=0) + rng.normal(size=(count // 4 * 4, parts)) * 0.1 / math.sqrt(parts)


def compared(vectors: np.ndarray) -> float:
    """Vectors that an average search meets."""
    unit = unit_rows(vectors)
    index = fit_index(vectors[:4000], 0.98, math.isqrt(len(vectors)))
    (left, right), met = index.halves(unit), 0
    rows, cells = index.left.nearest(left), index.right.nearest(right)
    for low in range(0, 2000, 500):
        part = slice(low, low + 500)
        sums = index.left.beyond(left[part])[:, rows] + index.right.beyond(right[part])[:, cells]
        met += (sums <= index.reach).sum()
    return met / 2000


def test_work_for_a_vector_stays_nearly_level():
    small, large = compared(families(1, 4000)), compared(families(1, 20_000))
    assert large < 2 * small and large < 0.02 * 20_000


def test_nearest_cells_hold_the_neighbours(spark):
    made = families(4, 2000)
    rows = [(i, v.tolist(), i % 3 // 2) for i, v in enumerate(made)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    labels, unit = np.array([r[2] for r in rows]), unit_rows(made)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    truth = (links.sum(axis=1) - 1).tolist()
    assert sum(truth) > 500
    for recall in (0.9999, 1.0):
        got = dict(near_duplicate_vectors(frame, recall=recall).select("vec_id", "n_links").collect())
        found = [got[i] for i in range(len(made))]
        assert all(n <= t for n, t in zip(found, truth)) and sum(found) >= 0.999 * sum(truth)
        assert recall < 1 or found == truth
