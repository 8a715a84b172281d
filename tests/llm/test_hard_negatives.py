"""Hard negatives against all pairs. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelab.llm import hard_negatives
from farelab.llm.hard_negatives import mine_negatives, packed_products

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def expected(rows: list, every: int) -> set:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score]
            found |= {(i, positive, k, x[1], -score, -x[0]) for k, x in enumerate(near[:3], 1)}
    return found


@pytest.mark.parametrize("most", [1, 300, 10**6, 10**9])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most % 97)
    a, c = rng.integers(-most, most + 1, (5, 12)), rng.integers(-most, most + 1, (9, 12))
    exact = [[max(-(2**56), min(2**56, sum(int(x) * int(y) for x, y in zip(u, v)))) for v in c] for u in a]
    assert packed_products(a.astype(float), c.astype(float)).tolist() == exact


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 6).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(30)]  # copies: equal scores
    rows += [(500, None, 1), (505, [0.0] * 6, 1), (510, [math.nan] * 6, 1), (515, [None] * 6, 1), (520, [1.0] * 6, None), (525, [math.inf] * 6, 1), (530, [1.0] * 6, 9)]
    table = spark.createDataFrame([(*r, "other") for r in rows] + [(*rows[0], "other"), (None, [1.0] * 6, 1, "other")], SCHEMA)
    got = mine_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected(rows, 5)


def test_short_and_huge_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.9], 2, ""), (3, [1e200], 1, ""), (4, [], 2, "")]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
