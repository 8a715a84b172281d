"""The quality network learns from all of a text, however long."""

from __future__ import annotations

import numpy as np

from farelab.llm import quality


def test_all_chunks_of_a_long_text_are_used_in_turn(monkeypatch):
    seen = []
    real = quality._gradients
    monkeypatch.setattr(quality, "_gradients", lambda net, chunks, *rest: seen.append(chunks) or real(net, chunks, *rest))
    long = np.arange(100, dtype=np.uint8)[:, None].repeat(quality.CHUNK, 1)
    quality.train([long, long[:1]], np.array([1, 0]), steps=4, batch=8)
    assert set(np.concatenate(seen)[:, 0]) == set(range(100))
    assert max(map(len, seen)) <= 8 * quality.STEP_CHUNKS


def test_the_middle_of_a_long_text_takes_part_in_training(spark, monkeypatch):
    given = []
    monkeypatch.setattr(quality, "train", lambda texts, labels: given.extend(zip(texts, labels)))
    text = "a" * 40_000 + "needle" + "b" * 40_000
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None), (4, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1), (4, None)], "doc_id long, label int")
    quality.fit_quality(docs, labels)
    assert [label for _, label in given] == [1, 0]
    assert any(b"needle" in chunk.tobytes() for chunk in given[0][0]) and len(given[0][0]) > 300
