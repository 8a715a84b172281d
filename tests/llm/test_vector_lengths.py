"""Near vectors of several lengths in one table. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from farelab.llm.near_vectors import near_duplicate_vectors


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(2)
    rows = []
    for length, count in ((8, 60), (3, 20), (12, 20), (1, 3)):
        for _ in range(count):
            vector = rng.normal(0, 1, length)
            rows += [(len(rows) + k, (vector * (k + 1) + rng.normal(0, 0.01, length)).tolist(), 1) for k in range(2)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def cosine(a: list, b: list) -> float:
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else -1

    for i, vector, _ in rows:
        links = [j for j, other, _ in rows if j != i and cosine(vector, other) >= 0.98]
        assert got[i].n_links == len(links) >= 1
        assert got[i].component_id <= min([i, *links])
