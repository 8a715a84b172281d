"""Dropping shared lines, against a plain count of all lines. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from farelab.llm import frequent_lines
from farelab.llm.frequent_lines import drop_frequent_lines
from farelab.llm.minimal_hash import MinimalHash

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(texts: dict, least: int) -> dict:
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    documents = Counter(k for lines in split.values() for k in {key(x) for x in lines})
    kept = {i: [x for x in lines if not key(x) or documents[key(x)] < least] for i, lines in split.items()}
    return {i: ("\n".join(k), len(split[i]), len(split[i]) - len(k)) for i, k in kept.items()}


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 40_000])
def test_minimal_hash_numbers_keys_without_gaps(n):
    keys = np.unique(np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n))
    numbering = MinimalHash.of(keys)
    assert sorted(numbering.numbers(keys)) == list(range(len(keys)))
    assert len(numbering.words) * 64 <= 6 * len(keys) + 640


def test_frequent_lines_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(frequent_lines, "SHARD_LINES", 50)
    monkeypatch.setattr(frequent_lines, "TASK_LINES", 64)  # the common line is looked up by several tasks
    rng = np.random.default_rng(3)
    texts = {i: "\n".join([f"line {x}" for x in rng.integers(0, 80, 6)] + ["\tSAME Footer \r"]) for i in range(200)}
    texts |= {1000: None, 1001: "", 1002: "\n \n\x0b", 1003: "same footer\n same footer\nÄ", 1004: "same footer", 1005: "x" * 300_000}
    texts |= {2000 + i: "Ä\nä\n" * (i + 1) for i in range(9)}
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, n_lines string")
    got = {r.doc.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_frequent_lines(docs).collect()}
    assert got == expected(texts, 10)
    assert got[1004] == ("", 1, 1) and got[1002] == ("\n \n\x0b", 3, 0)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a\nb")] * 2 + [(None, "a\nc")], schema)
    got = sorted((r.doc.doc_id or 0, r.text, r.n_dropped) for r in drop_frequent_lines(docs, 3).collect())
    assert got == [(0, "c", 1), (1, "b", 1), (1, "b", 1)]
    assert drop_frequent_lines(spark.createDataFrame([], schema)).count() == 0
