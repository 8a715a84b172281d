"""Models trained on SQL queries, and models tested day by day, against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelab.ml import settings as cfg
from farelab.ml.backtest import backtest
from farelab.ml.training import load_model
from farelab.operators import quotes as ops
from farelab.plans import models, quotes, trips
from farelab.plans.query_models import DEFAULT_MODELS, QueryModel, train_from_sql_queries, trained_on_query, training_rows


def test_default_models_match_their_test_rows(spark, sf0001):
    rows = {r.model: r for r in train_from_sql_queries(spark, sf0001).collect()}
    assert set(rows) == {"taxi_all", "lyft_second"}
    for model in DEFAULT_MODELS:
        paths, got = trained_on_query(spark, sf0001, model), rows[model.settings.name]
        assigned = spark.read.parquet(paths.assignment)
        assert got.train_rows + got.test_rows == training_rows(spark, sf0001, model).count() == assigned.count()
        test = load_model(spark, paths.model).transform(assigned.where("side = 'test'"))
        pairs = np.array([tuple(r) for r in test.select("prediction", F.col(model.settings.label).cast("double")).collect()])
        gap = pairs[:, 0] - pairs[:, 1]
        spread = ((pairs[:, 1] - pairs[:, 1].mean()) ** 2).sum()
        expected = [1 - (gap**2).sum() / spread, ((pairs[:, 0] - pairs[:, 1].mean()) ** 2).mean(), abs(gap).mean(), (gap**2).mean() ** 0.5]
        assert np.allclose([got.r2, got.explained_variance, got.mae, got.rmse], expected)
        assert assigned.where("trip_id is not null" if "taxi" in model.settings.name else "request_id is not null").groupBy(
            model.settings.unit
        ).agg(F.countDistinct("side").alias("n")).where("n > 1").count() == 0


def test_default_queries_give_the_training_sets(spark, sf0001):
    taxi, lyft = (training_rows(spark, sf0001, m) for m in DEFAULT_MODELS)
    from farelab.operators.trips import taxi_training_set

    every = taxi_training_set(trips.curated_trips(spark, sf0001), limit=None)
    assert sorted(map(tuple, taxi.select(every.columns).collect())) == sorted(map(tuple, every.collect()))
    second = ops.lyft_training_set(quotes.scan_lyft_quotes(spark, sf0001), include_second=True)
    assert sorted(map(tuple, lyft.select(second.columns).collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)


def test_a_changed_query_or_file_trains_anew(spark, sf0001, tmp_path):
    data = str(tmp_path / "data")
    spark.read.parquet(f"{sf0001}/lyft_quotes.parquet").limit(600).write.parquet(f"{data}/lyft_quotes.parquet")
    settings = cfg.LYFT.renamed("short_trips")
    sql = "SELECT request_id, displayname AS name, journeyduration AS duration, distancemiles AS distance, primetime, hour, minute, cost FROM lyft_quotes"
    first = trained_on_query(spark, data, QueryModel(settings, sql))
    assert trained_on_query(spark, data, QueryModel(settings, sql)) == first
    near = trained_on_query(spark, data, QueryModel(settings, sql + " WHERE distancemiles < 5"))
    assert near != first
    assert spark.read.parquet(near.assignment).count() < spark.read.parquet(first.assignment).count()
    spark.read.parquet(f"{sf0001}/lyft_quotes.parquet").limit(100).write.mode("append").parquet(f"{data}/lyft_quotes.parquet")
    assert trained_on_query(spark, data, QueryModel(settings, sql)) != first


def ridge(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Ridge on standardized columns, straight from the rows."""
    deviation, s = x.std(axis=0), y.std()
    used = deviation > 1e-12
    weights = np.zeros(x.shape[1])
    if s > 0:
        z = (x[:, used] - x[:, used].mean(axis=0)) / deviation[used]
        weights[used] = np.linalg.solve(z.T @ z / len(z) + reg / s * np.eye(used.sum()), z.T @ (y - y.mean()) / len(z)) / deviation[used]
    return weights, y.mean() - x.mean(axis=0) @ weights


@pytest.mark.parametrize("service", ["uber", "lyft"])
def test_backtest_matches_fits_on_the_rows(spark, sf001, service):
    got = {r.quote_date: r for r in models.backtest_quote_models(spark, sf001).where(F.col("provider") == service).collect()}
    scanned = (quotes.scan_uber_quotes if service == "uber" else quotes.scan_lyft_quotes)(spark, sf001)
    build = ops.uber_training_set if service == "uber" else ops.lyft_training_set
    rows = build(scanned, keep=("currentdate",)).toPandas()
    names = rows["name"].value_counts()
    order = sorted(names.index, key=lambda n: (-names[n], n))
    x = np.column_stack([rows[c] for c in cfg.MODELS[service].numeric] + [rows["name"] == n for n in order[:-1]]).astype(float)
    y, day = rows["cost"].to_numpy(float), rows["currentdate"].dt.date.to_numpy()
    assert set(got) == set(day) - {min(day)}
    for date, r in got.items():
        before, own = day < date, day == date
        weights, intercept = ridge(x[before], y[before], 0.01)
        gap = x[own] @ weights + intercept - y[own]
        assert (r.train_rows, r.test_rows) == (before.sum(), own.sum())
        assert np.allclose([r.mae, r.rmse, r.bias], [abs(gap).mean(), (gap**2).mean() ** 0.5, gap.mean()], rtol=1e-6, atol=1e-8)


def test_equal_labels_and_single_days(spark):
    schema = "day date, x array<double>, y double"
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    rows = [(days[0], [1.0, 5.0], 0.1), (days[0], [2.0, 5.0], 0.1), (days[1], [3.0, 6.0], 0.3), (days[2], [3.0, 6.0], 0.3)]
    got = backtest(spark.createDataFrame(rows, schema), 2, 0.01).orderBy("day").collect()
    assert [(r.train_rows, r.test_rows) for r in got] == [(2, 1), (3, 1)]
    assert got[0].bias == pytest.approx(-0.2)
    assert backtest(spark.createDataFrame(rows[:2], schema), 2, 0.01).count() == 0
