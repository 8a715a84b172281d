"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import re

from farelab.plans import quotes, responses, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)


def test_trip_profile_reads_only_needed_columns(spark, sf001):
    plan = _plan(trips.hourly_fare_profile(spark, sf001))
    (columns,) = _scanned_columns(plan)
    assert len(columns.split(",")) == 6
    assert "tolls_amount" not in columns and "dropoff_longitude" not in columns
    assert "partial_" in plan


def test_sample_pushes_pickup_range_and_limits_before_each_shuffle(spark, sf001):
    plan = _plan(trips.hourly_sample(spark, sf001))
    assert re.search(r"PushedFilters: \[Or\(And\(GreaterThanOrEqual\(tpep_pickup_datetime", plan)
    assert plan.count("WindowGroupLimit") == 4
    assert plan.count(", Partial") >= 2


def test_distinct_estimates_use_sketches(spark, sf001):
    plan = _plan(quotes.distinct_requests_per_day_approx(spark, sf001))
    assert "hll_sketch_agg" in plan


def test_cheapest_quote_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(quotes.cheapest_quote_per_request(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning(request_id")
    assert "partial_min" in plan[exchange:]


def test_choosing_answers_shuffles_one_copy_of_their_text(spark, sf001):
    plan = _plan(responses.lookup_quotes(spark, sf001))
    (carried,) = re.findall(r"partial_max_by\(struct\(([^)]*)\)", plan)
    assert carried.count("body#") == 1 and "items" not in carried


def test_services_are_scored_in_one_scan(spark, sf001):
    from farelab.ml.scoring import score_services
    from farelab.ml.settings import MODELS
    from farelab.ml.training import load_model
    from farelab.plans import models

    trained = models.trained_all(spark, sf001)
    loaded = {name: load_model(spark, p.model) for name, p in trained.items()}
    questions = spark.read.parquet(f"{sf001}/fare_queries.parquet")
    scored = score_services(
        questions, loaded, {n: MODELS[n] for n in loaded}, {n: models.question_inputs(n) for n in loaded}
    )
    plan = _plan(scored)
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan
    assert scored.count() == questions.count()
