"""The five stages of the corpus pipeline, one after another. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelab.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing and tion er th st re".split(), "es": "la de que ción ñe os ar í".split()}


def prose(seed: int, lang: str, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_rare_language_stays(spark):
    rows = [(i, prose(i, "en", 12), "en", "a", 0) for i in range(12_000)]
    rows += [(20_000 + i, "ωμέγα αλφα βήτα γάμμα " * 5 + "δέλτα" * i, "el", "a", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.where("doc_id >= 20000").count() == 3
    assert kept.count() == len(rows)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Clean texts in two languages, junk, copies, a null and an empty text, a long one, and a repeated row."""
    rows = [(i, prose(i, "en" if i % 3 else "es", 80 + i % 50), "en" if i % 3 else "es", "ab"[i % 2], 0) for i in range(400)]
    noise = np.random.default_rng(1)
    rows += [(1000 + i, "".join(noise.choice(list("#%$*=<>{}|~^0123456789"), 500)), None, "b", 0) for i in range(200)]
    rows += [(2000, rows[1][1], "en", "a", 0), (2001, rows[1][1] + " more", "en", None, 0)]
    rows += [(2002, None, "en", "a", 0), (2003, "", None, "a", 0), (2004, prose(9, "en", 40_000), "en", "a", 0), rows[2]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000)) for i, *_ in rows if i < 1200 and i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), f"test_{name}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name in ("quality", "language", "near_duplicates"):
            assert docs.columns == columns
    clean = {*range(400), 2004}
    assert clean <= set(ids["quality"]) and not set(ids["quality"]) & set(range(1000, 1200))
    assert clean <= set(ids["language"]) and not {2002, 2003} & set(ids["language"])
    assert sorted(ids["near_duplicates"]) == sorted(clean)
    assert sorted(ids["mixing"]) == sorted(clean) == sorted(set(ids["packing"]))
    whole = docs.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max(F.col("start") + F.col("length")).alias("end"))
    assert whole.where("n <> end").count() == 0
    assert docs.where(F.size("ids") != F.col("length")).count() == 0
