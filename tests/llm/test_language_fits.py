"""What is learned about languages comes from all labelled texts. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelab.llm.languages import fit_languages, label_languages, usual_fits, words_of


@pytest.fixture(scope="module")
def texts():
    """More short texts of one language than any sample would need, no two alike."""
    rng = np.random.default_rng(3)
    return [" ".join("".join(rng.choice(list("etaoinshr"), 6)) for _ in range(2 + i % 9)) for i in range(4_000)]


@pytest.fixture(scope="module")
def labelled(spark, texts):
    rows = [(t, "a") for t in texts] + [(texts[0], "a")] * 500 + [(None, "a"), ("zzz", None), ("12", "a")]
    return spark.createDataFrame(rows, "text string, lang string").repartition(5)


def test_triples_of_all_texts_count(labelled, texts):
    times = sum(np.bincount(w.triples, minlength=1 << 16) for w in words_of(texts)) + 0.1
    assert np.allclose(fit_languages(labelled).triples[:, 0], np.log(times / times.sum()), atol=1e-5)


def test_usual_fit_is_that_of_all_texts(spark, labelled, texts):
    model = fit_languages(labelled)
    language = label_languages(F.col("text"), model)
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(language.alias("x")).select("x.*").toPandas()
    weight = 1 / (1 / found["letters"] + 1 / 50)
    mean = np.average(found["fit"], weights=weight)
    got = usual_fits(labelled, model)
    assert list(got) == ["a"] and got["a"][0] == pytest.approx(mean, rel=1e-9)
    ready = labelled.select("text", "lang", language.alias("language"))
    assert usual_fits(ready, model, F.col("language"))["a"] == pytest.approx(got["a"], rel=1e-9)
