"""Model jobs over the sf0.01 tables, checked by brute force in Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelab.plans import models, trips


@pytest.fixture(scope="module")
def features(spark, sf001):
    rows = models.assemble_taxi_features(spark, sf001).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return x, y


def _closed_form(x, y, lam):
    keep = x.std(axis=0) > 0
    xs = x[:, keep]
    cov = np.cov(xs.T, bias=True)
    c = ((xs - xs.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
    w_keep = np.linalg.solve(cov + (lam / y.std()) * np.diag(np.diag(cov)), c)
    w = np.zeros(x.shape[1])
    w[keep] = w_keep
    return w, y.mean() - x.mean(axis=0) @ w


def test_fit_ridge_taxi_matches_closed_form(spark, sf001, features):
    x, y = features
    got = {r["position"]: r["weight"] for r in models.fit_ridge_taxi(spark, sf001).collect()}
    w, b = _closed_form(x, y, 0.01)
    assert np.allclose([got[i] for i in range(len(w))], w, rtol=1e-6, atol=1e-8)
    assert abs(got[-1] - b) < 1e-6


def test_evaluate_fare_predictions_matches_numpy(spark, sf001, features):
    x, y = features
    w, b = _closed_form(x, y, 0.01)
    p = x @ w + b
    row = models.evaluate_fare_predictions(spark, sf001).first()
    assert row["n"] == len(y)
    assert abs(row["r2"] - (1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-9
    assert abs(row["explained_variance"] - ((p - y.mean()) ** 2).mean()) < 1e-6
    assert abs(row["mae"] - np.abs(y - p).mean()) < 1e-9
    assert abs(row["rmse"] - math.sqrt(((y - p) ** 2).mean())) < 1e-9


def test_training_reports_are_consistent(spark, sf001):
    trained = {r["model"]: r for name in ("taxi", "uber", "lyft")
               for r in getattr(models, f"train_{name}_fare_model")(spark, sf001).collect()}
    cv = models.cross_validate_fare_models(spark, sf001).collect()
    for name, metrics in trained.items():
        rows = [r for r in cv if r["model"] == name]
        assert len(rows) == 15 and sum(r["is_best"] for r in rows) == 1
        best = min(rows, key=lambda r: (r["mean_rmse"], r["max_iter"], [0.1, 0.01, 0.001, 1.0, 10.0].index(r["reg_param"])))
        assert best["is_best"] and (best["reg_param"], best["max_iter"]) == (metrics["reg_param"], metrics["max_iter"])
    sizes = {"taxi": trips.taxi_training_set(spark, sf001).count(),
             "uber": models.uber_training_set(spark, sf001).count(),
             "lyft": models.lyft_training_set(spark, sf001).count()}
    for name, n in sizes.items():
        assert trained[name]["train_rows"] + trained[name]["test_rows"] == n


def test_predictions_equal_weights_times_encoded_features(spark, sf001):
    report = [r for r in models.fare_model_report(spark, sf001).collect() if r["model"] == "taxi"]
    weights = {r["feature"]: r["weight"] for r in report}
    index = {(r["column_name"], r["value"]) for r in models.index_categories(spark, sf001).collect() if r["model"] == "taxi"}
    questions = spark.read.parquet(f"{sf001}/fare_queries.parquet").where("service = 'taxi'").collect()
    predicted = {r["query_id"]: r for r in models.predict_taxi_fare(spark, sf001).collect()}
    assert set(predicted) == {q["query_id"] for q in questions}
    for q in questions:
        values = {"trip_distance": q["distance"], "duration": q["duration"], "start_hour": q["hour"],
                  "start_minute": q["minute"], "start_second": q["second"]}
        rate = None if q["ratecodeid"] is None else str(int(q["ratecodeid"]))
        cats = {"store_and_fwd_flag": q["store_and_fwd_flag"], "ratecodeid": rate}
        got = predicted[q["query_id"]]
        if any(v is None for v in values.values()) or any(v is None for v in cats.values()):
            assert got["status"] == "missing_feature" and got["prediction"] is None
            continue
        if any((c, v) not in index for c, v in cats.items()):
            assert got["status"] == "unseen_category" and got["prediction"] is None
            continue
        expect = weights["(intercept)"] + sum(weights[k] * float(v) for k, v in values.items())
        expect += sum(weights.get(f"{c}={v}", 0.0) for c, v in cats.items())
        assert got["status"] == "ok" and abs(got["prediction"] - expect) < 1e-9


def test_reloaded_model_predicts_the_same(spark, sf001):
    rows = models.save_and_reload_fare_model(spark, sf001).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_split_units_are_disjoint_and_near_target(spark, sf001):
    rows = models.train_test_split(spark, sf001).collect()
    for name, target in (("taxi", 0.3), ("uber", 0.3), ("lyft", 0.1)):
        units = [r for r in rows if r["model"] == name]
        assert len({r["unit_id"] for r in units}) == len(units)
        share = sum(r["side"] == "test" for r in units) / len(units)
        assert abs(share - target) < 0.05


def test_per_product_counts_add_up(spark, sf001):
    out = {r["product"]: r for r in models.per_product_fare_models(spark, sf001).collect()}
    uber = models.uber_training_set(spark, sf001)
    lyft = models.lyft_training_set(spark, sf001)
    for product, source in (("uberX", uber), ("UberBLACK", uber), ("Lyft", lyft)):
        n = source.where(source.name == product).count()
        assert out[product]["train_rows"] + out[product]["test_rows"] == n


def test_smoke_questions_score_with_time_parts_by_name(spark, sf001):
    """The three sample questions of the original application's manual runs."""
    cases = {
        "taxi": [(1, 10.6, 600, "N", 1.0, 10, 2, 33)],
        "uber": [(2, 600, "uberX", 1.2, 10.6, 10, 2, 33)],
        "lyft": [(3, "Lyft", 600, 10.6, 120.0, 10, 2, 33)],
    }
    for service, rows in cases.items():
        paths = models.trained_paths(spark, sf001, service)
        model = models.load_model(spark, paths.model)
        frame = models.questions_frame(spark, rows, service)
        got = models.score_questions(spark, model, frame, service).first()
        assert got["status"] == "ok" and math.isfinite(got["prediction"]) and got["prediction"] > 0
        second = {"taxi": "start_second", "uber": "second"}.get(service)
        if second:
            assert frame.first()[second] == 33


FEATURES = {
    "uber": ["duration", "surge_multiplier", "distance", "hour", "minute", "second"],
    "lyft": ["duration", "distance", "primetime", "hour", "minute"],
}


def _by_weights(weights, values, name):
    total = weights["(intercept)"] + sum(weights[k] * float(v) for k, v in values.items())
    return total + weights.get(f"name={name}", 0.0)


def test_quote_predictions_and_residuals_by_brute_force(spark, sf001):
    report = models.fare_model_report(spark, sf001).collect()
    index = {(r["model"], r["value"]) for r in models.index_categories(spark, sf001).collect()}
    questions = spark.read.parquet(f"{sf001}/fare_queries.parquet").collect()
    for service, names in FEATURES.items():
        weights = {r["feature"]: r["weight"] for r in report if r["model"] == service}
        got = {r["query_id"]: r for r in getattr(models, f"predict_{service}_fare")(spark, sf001).collect()}
        for q in (q for q in questions if q["service"] == service):
            values = {k: q[k] for k in names}
            row = got[q["query_id"]]
            if q["name"] is None or any(v is None or v != v for v in values.values()):
                assert row["status"] == "missing_feature"
            elif (service, q["name"]) not in index:
                assert row["status"] == "unseen_category"
            else:
                assert row["status"] == "ok"
                assert abs(row["prediction"] - _by_weights(weights, values, q["name"])) < 1e-9

    residuals = {(r["provider"], r["product"]): r for r in models.quote_model_residuals(spark, sf001).collect()}
    for service, names in FEATURES.items():
        weights = {r["feature"]: r["weight"] for r in report if r["model"] == service}
        rows = getattr(models, f"{service}_training_set")(spark, sf001).collect()
        by_name = {}
        for r in rows:
            gap = r["cost"] - _by_weights(weights, {k: r[k] for k in names}, r["name"])
            by_name.setdefault(r["name"], []).append(gap)
        for name, gaps in by_name.items():
            got = residuals[(service, name)]
            assert got["n"] == len(gaps)
            assert abs(got["mean_residual"] - sum(gaps) / len(gaps)) < 1e-9
            assert abs(got["mean_abs_residual"] - sum(abs(g) for g in gaps) / len(gaps)) < 1e-9


def test_trip_fares_compared_by_brute_force(spark, sf001):
    report = models.fare_model_report(spark, sf001).collect()
    trips = {r["trip_id"]: r for r in models.valid_trips(spark, sf001).collect()}
    rows = models.compare_trip_fares(spark, sf001).collect()
    assert sorted(r["trip_id"] for r in rows) == sorted(trips)
    for service, product in (("uber", "uberX"), ("lyft", "Lyft")):
        weights = {r["feature"]: r["weight"] for r in report if r["model"] == service}
        for row in rows:
            trip = trips[row["trip_id"]]
            start = trip["journey_start_time"]
            values = {
                "duration": (trip["journey_end_time"] - start).total_seconds() // 1,
                "distance": trip["trip_distance"],
                "surge_multiplier": 1,
                "primetime": 0,
                "hour": start.hour,
                "minute": start.minute,
                "second": start.second,
            }
            expect = _by_weights(weights, {k: values[k] for k in FEATURES[service]}, product)
            assert abs(row[f"{service}_cost"] - expect) < 1e-8
    for row in rows:
        costs = {"taxi": row["taxi_fare"], "uber": row["uber_cost"], "lyft": row["lyft_cost"]}
        assert row["cheapest"] == min(costs, key=costs.get)
