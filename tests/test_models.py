import os

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from farelab.ml.features import category_index_table, feature_names, fit_feature_stages
from farelab.ml.metrics import regression_metrics
from farelab.ml.scoring import score
from farelab.ml.settings import ModelSettings
from farelab.ml.split import assign_split
from farelab.ml.training import ensure_trained, load_model, ridge

SMALL = ModelSettings(
    name="small",
    numeric=("distance", "duration"),
    categorical=("name",),
    label="cost",
    unit="request_id",
    test_fraction=0.3,
)


def _quotes(spark, n=600):
    """Made-up quotes: cost = 2.5 + 2 per mile + 0.01 per second (+3 for product B) + noise."""
    return spark.range(n).select(
        F.floor(F.col("id") / 2).alias("request_id"),
        (F.rand(1) * 10 + 0.5).alias("distance"),
        (F.rand(2) * 1500 + 100).cast("int").alias("duration"),
        F.when(F.rand(3) < 0.6, "A").otherwise("B").alias("name"),
    ).withColumn(
        "cost",
        2.5 + 2 * F.col("distance") + 0.01 * F.col("duration")
        + F.when(F.col("name") == "B", 3.0).otherwise(0.0) + (F.rand(4) - 0.5) * 0.2,
    )


def test_categories_index_by_frequency_then_value(spark):
    df = spark.createDataFrame([("c",), ("c",), ("a",), ("b",)], "name string")
    table = {r["value"]: r["idx"] for r in category_index_table(df, "m", ["name"]).collect()}
    assert table == {"c": 0, "a": 1, "b": 2}
    settings = ModelSettings("m", (), ("name",), "y", "name", 0.1)
    stages = fit_feature_stages(df, settings)
    vecs = {r[0]: r[1] for r in stages.transform(df).select("name", vector_to_array("name_vec")).collect()}
    assert vecs == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}
    assert feature_names(stages) == ["name=c", "name=a"]


def test_single_category_column_adds_no_feature(spark):
    df = spark.createDataFrame([(1.0, "N"), (2.0, "N")], "x double, flag string")
    settings = ModelSettings("m", ("x",), ("flag",), "y", "x", 0.1)
    stages = fit_feature_stages(df, settings)
    assert feature_names(stages) == ["x"]


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) * [1.0, 5.0, 0.2]
    x = np.column_stack([x, np.full(400, 4.0)])
    y = x @ [1.5, -0.3, 4.0, 0.0] + 2.0 + rng.normal(size=400)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, k double, label double")
    assembled = VectorAssembler(inputCols=["a", "b", "c", "k"], outputCol="features").transform(df)
    for lam in (0.0, 0.01, 1.0, 10.0):
        model = ridge(lam).fit(assembled)
        cov = np.cov(x[:, :3].T, bias=True)
        c = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(3)])
        w = np.linalg.solve(cov + (lam / y.std()) * np.diag(np.diag(cov)), c)
        assert np.allclose(model.coefficients.toArray()[:3], w, rtol=1e-7, atol=1e-9)
        assert model.coefficients[3] == 0.0
        assert abs(model.intercept - (y.mean() - x[:, :3].mean(axis=0) @ w)) < 1e-7


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(6000).select(F.floor(F.col("id") / 3).alias("request_id"), F.col("id").alias("row"))
    a = assign_split(df, "request_id", 0.3, 11, 5)
    b = assign_split(df.repartition(17), "request_id", 0.3, 11, 5)
    left = {r["row"]: (r["side"], r["fold"]) for r in a.collect()}
    right = {r["row"]: (r["side"], r["fold"]) for r in b.collect()}
    assert left == right
    per_unit = a.groupBy("request_id").agg(F.countDistinct("side").alias("n")).where("n > 1").count()
    assert per_unit == 0
    share = a.where("side = 'test'").select("request_id").distinct().count() / 2000
    assert abs(share - 0.3) < 0.02
    folds = a.where("side = 'train'").groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert a.where("side = 'test' and fold is not null").count() == 0


def test_train_saves_one_artifact_and_reuses_it(spark, tmp_path):
    root = str(tmp_path / "small")
    data = _quotes(spark)
    paths = ensure_trained(spark, lambda: data, SMALL, root)
    metrics = spark.read.parquet(paths.metrics).first()
    assert metrics["train_rows"] + metrics["test_rows"] == 600
    assert metrics["r2"] > 0.99

    cv = spark.read.parquet(paths.cv).collect()
    assert len(cv) == 15 and sum(r["is_best"] for r in cv) == 1
    best = [r for r in cv if r["is_best"]][0]
    assert (best["reg_param"], best["max_iter"]) == (metrics["reg_param"], metrics["max_iter"])
    assert best["max_iter"] == 10

    model = load_model(spark, paths.model)
    test_rows = spark.read.parquet(paths.assignment).where("side = 'test'")
    scored = score(model, test_rows, SMALL, keep=["cost"])
    again = regression_metrics(scored, label="cost").first()
    for k in ("r2", "explained_variance", "mae", "rmse"):
        assert abs(again[k] - metrics[k]) < 1e-9

    def must_not_train():
        raise AssertionError("a saved model exists, training must be skipped")

    assert ensure_trained(spark, must_not_train, SMALL, root).root == paths.root
    # an interrupted attempt (no _READY marker) is ignored
    os.makedirs(os.path.join(root, "attempt-0"), exist_ok=True)
    assert ensure_trained(spark, must_not_train, SMALL, root).root == paths.root

    weights = spark.read.parquet(paths.weights).collect()
    named = {r["feature"]: r["weight"] for r in weights}
    assert set(named) == {"(intercept)", "distance", "duration", "name=A"}
    assert abs(named["distance"] - 2.0) < 0.05 and abs(named["name=A"] + 3.0) < 0.1


def test_scoring_marks_rows_it_cannot_score(spark, tmp_path):
    paths = ensure_trained(spark, lambda: _quotes(spark), SMALL, str(tmp_path / "small"))
    model = load_model(spark, paths.model)
    questions = spark.createDataFrame(
        [(1, 3.0, 600, "A"), (2, None, 600, "A"), (3, 3.0, 600, "C"), (4, float("nan"), 600, "B")],
        "query_id bigint, distance double, duration int, name string",
    )
    out = {r["query_id"]: r for r in score(model, questions, SMALL, keep=["query_id"]).collect()}
    assert out[1]["status"] == "ok" and abs(out[1]["prediction"] - (2.5 + 6 + 6)) < 0.2
    assert (out[2]["status"], out[2]["prediction"]) == ("missing_feature", None)
    assert (out[3]["status"], out[3]["prediction"]) == ("unseen_category", None)
    assert out[4]["status"] == "missing_feature"


def test_missing_or_damaged_model_fails_loudly(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        load_model(spark, str(tmp_path / "no-such-model"))
    paths = ensure_trained(spark, lambda: _quotes(spark, 200), SMALL, str(tmp_path / "small"))
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "metadata").mkdir()
    (damaged / "metadata" / "part-00000").write_text("not a model\n")
    with pytest.raises(Exception):
        load_model(spark, str(damaged))
    assert load_model(spark, paths.model) is not None


def test_rebound_model_predicts_the_same(spark, tmp_path):
    from farelab.ml.scoring import rebind

    paths = ensure_trained(spark, lambda: _quotes(spark, 300), SMALL, str(tmp_path / "small"))
    model = load_model(spark, paths.model)
    rows = _quotes(spark, 50).drop("cost")
    plain = sorted(
        (r["request_id"], r["distance"], r["duration"], r["name"], r["prediction"])
        for r in model.transform(rows).collect()
    )
    prefixed = rows.select("request_id", *[F.col(c).alias("p__" + c) for c in SMALL.features])
    rebound = sorted(
        (r["request_id"], r["p__distance"], r["p__duration"], r["p__name"], r["p__prediction"])
        for r in rebind(model, "p__").transform(prefixed).collect()
    )
    assert rebound == plain
    assert model.stages[-1].getPredictionCol() == "prediction"
