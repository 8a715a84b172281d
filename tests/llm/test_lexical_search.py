"""Lexical search against scoring every document. All texts are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from farelab.llm import lexical_search
from farelab.llm.lexical_search import count_terms, search_documents
from farelab.llm.term_grid import TermGrid

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def expected(docs: list, items: list, top: int) -> set:
    found = [(i, terms(t)) for i, t in docs]
    having = Counter(t for _, own in found for t in own)
    n, total = sum(bool(own) for _, own in found), sum(own.total() for _, own in found)
    best = set()
    for item_id, text in items:
        scored = []
        for doc_id, own in found:
            m = 75 + 25 * own.total() * n // total
            parts = [
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t, times in terms(text).items()
            ]
            scored.append((-sum(parts), doc_id is None, doc_id))
        best |= {(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(x for x in scored if x[0])[:top], 1)}
    return best


@pytest.mark.parametrize("piece", [1 << 20, 3])
def test_terms_are_counted_by_their_numbers(monkeypatch, piece):
    monkeypatch.setattr(lexical_search, "_PIECE_BYTES", piece)
    every = "".join(map(chr, range(0x250)))
    for text in (every, "a A\x00b\x1fa\x85c\xa0d\u2003e", "The naïve THE, the_ÉTÉ x1", " ", "", None):
        found = {t.encode(): n for t, n in terms(text).items()}
        assert count_terms(text) == found
        numbers = {t: i for i, t in enumerate(sorted(found)[::2])} | {b"unseen": 99}
        known = {i: found[t] for t, i in numbers.items() if t in found}
        rest = sum(found.values()) - sum(known.values())
        assert count_terms(text, numbers) == known | ({None: rest} if rest else {})


def test_grid_finds_the_best_sums():
    rng = np.random.default_rng(5)
    for rows, columns in ((1, 1), (5, 700), (300, 40)):
        weights = rng.integers(0, 6, (rows, columns)) * (rng.random((rows, columns)) < 0.4)
        term, document = np.nonzero(weights)
        grid = TermGrid(term, document, weights[term, document])
        for top in (1, 7):
            own, factors = rng.permutation(rows + 900)[: rows + 500], rng.integers(0, 3, rows + 500)
            inside = own < rows
            sums = factors[inside] @ weights[own[inside]]
            order = np.lexsort((np.arange(columns), -sums))[:top]
            best, scores = grid.best(own, factors, top)
            assert [*zip(best, scores)] == [(i, sums[i]) for i in order if sums[i] > 0]


def test_quarters_without_a_cell_lead_to_an_empty_square():
    outer, inner = TermGrid(np.array([1, 3]), np.array([0, 2]), np.array([5, 7])).levels
    assert outer.quarters.tolist() == [0, 2, 2, 1, 2, 2, 2, 2] and outer.peaks.tolist() == [5, 7, 0]
    assert inner.quarters.tolist() == [2, 2, 0, 2, 2, 2, 1, 2, 2, 2, 2, 2] and inner.peaks.tolist() == [5, 7, 0]


def test_a_block_answers_all_items_in_one_table():
    block = lexical_search._Block(ids=[7, None], lengths=[2, 1], terms=[0, 1, 0], documents=[0, 0, 1], times=[1, 1, 1])
    queries = [(np.array(own, dtype=np.int64), np.ones(len(own), dtype=np.int64)) for own in ([0], [], [1], [2])]
    (row,) = block.row().itertuples(index=False)
    found = lexical_search._search_block(row, queries, 2, 3, 5)
    assert found["item"].tolist() == [0, 0, 2] and found["doc_id"].tolist() == [pd.NA, 7, 7]


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_search_matches_scoring_all(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    rng = np.random.default_rng(8)
    vocabulary = ["The", "the", "café", "x1", "naïve", "Ω", "b_c", "d-e", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 60)))) for i in range(60)]
    docs += [(100 + i, "the same copy") for i in range(30)] + [(200, None), (201, ""), (202, " .,"), (None, "the same copy"), (203, "w1 " * 200_000)]
    items = [(1, "The SAME copy copy"), (2, "w1 w2 w3, w1"), (3, "unseen"), (4, None), (5, ""), (6, "Ω naïve b"), (2, "w1 w2 w3, w1")]
    table = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    got = search_documents(table, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert set(map(tuple, got)) == expected(docs, items[:-1], 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs, items).count() == 0
    assert search_documents(docs.union(items), items.limit(0)).count() == 0
