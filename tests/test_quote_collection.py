"""Collections of quotes from the services' replies to the table. All requests and replies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark import TaskContext

from farelab.operators.fetch import fetch_quotes
from farelab.plans.fetching import collect_quotes_to_table, fetch_upcoming_quotes
from farelab.plans.responses import valid_requests
from farelab.sources.catalog import table_name

NAMES = ["a, b", 'say "x"', "two\nlines", "cr\r\nlf", " outer ", "", None, "Ünï", "same", "same"]
REQUEST = "request_id long, journey_start_time string, start_latitude float, start_longitude float, end_latitude float, end_longitude float"


def answers(calls: dict):
    """Request 1 has all names, 2 none, 3 is never answered, 4 only after a broken reply."""

    def fetch(provider: str, params: dict):
        request = params["request_id"]
        calls[provider, request] = calls.get((provider, request), 0) + 1
        if request == 3:
            return 503, None
        if request == 4 and calls[provider, request] == 1:
            return 200, '{"prices": [{"disp'
        names = {1: NAMES, 2: [], 4: ["late"]}[request]
        if provider == "uber":
            return 200, json.dumps({"prices": [{"display_name": n, "low_estimate": 7.1, "duration": None} for n in names]})
        return 200, json.dumps({"cost_estimates": [{"display_name": n, "ride_type": "", "estimated_cost_cents_min": 905} for n in names]})

    return fetch


@pytest.mark.parametrize("lanes", [2, 3])
def test_all_tasks_share_one_call_budget(spark, lanes):
    routed = spark.range(12).selectExpr("id as request_id", "'uber' as provider", *[f"cast(0 as float) as {c}" for c in ("start_latitude", "start_longitude", "end_latitude", "end_longitude")])

    def fetch(provider: str, params: dict):
        return 200, f"{TaskContext.get().partitionId()} {time.time()}"

    rows = fetch_quotes(routed.repartition(12), fetch, min_interval=0.1, lanes=lanes).collect()
    calls = sorted((int(r.body.split()[0]), float(r.body.split()[1])) for r in rows)
    assert len({lane for lane, _ in calls}) == lanes
    gaps = [b - a for (lane, a), (other, b) in zip(calls, calls[1:]) if lane == other]
    assert min(gaps) >= 0.1 * lanes - 0.01
