"""The completed quote history. All requests, quotes and answers are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from farelab.plans.backfill import backfill_missing_quotes
from farelab.sources.catalog import table_name
from farelab.sources.workspace import dataset_tag


def write_table(spark, source: str, data: str, name: str, rows: list[dict]) -> None:
    schema = spark.read.parquet(f"{source}/{name}.parquet").schema
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{data}/{name}.parquet")


def prices(name: str) -> str:
    return json.dumps({"prices": [{"display_name": name, "low_estimate": 7, "high_estimate": 9, "duration": 60}] * 2})


def test_each_request_has_quotes_from_one_source_and_only_missing_ones_are_asked(spark, sf0001, tmp_path):
    data = str(tmp_path)
    place = dict.fromkeys(["start_latitude", "start_longitude", "end_latitude", "end_longitude"], 1.0)
    requests = [{"request_id": i, "journey_start_time": f"2015-01-03 0{i}:00:00", **place} for i in range(1, 6)]
    requests.append({"request_id": 6, "journey_start_time": "never", **place})
    write_table(spark, sf0001, data, "trip_requests", requests)
    quote = {"displayname": "landed", "productid": "p", "localizeddisplayname": "x", "duration": 1, "lowestimate": 3.0,
             "currentdate": "2016-04-18 10:00:00", "src_file": "f"}
    write_table(spark, sf0001, data, "uber_quotes", [{**quote, "request_id": 1}] * 2 + [quote])
    lyft = {"displayname": "Lyft", "ridetype": "lyft", "mincostcent": 905, "src_file": "f"}
    write_table(spark, sf0001, data, "lyft_quotes", [{**lyft, "request_id": i} for i in range(1, 6)])
    answer = {"provider": "uber", "attempt": 1, "requested_at": dt.datetime(2016, 4, 19, 12), "status": 200}
    recorded = [{**answer, "response_id": i, "request_id": i, "body": prices("recorded")} for i in (1, 2)]
    write_table(spark, sf0001, data, "quote_responses", recorded)

    def fetch(provider: str, params: dict):
        assert provider == "uber" and params["request_id"] in (3, 4, 5)
        return {3: (200, prices("asked")), 4: (503, None), 5: (200, '{"prices": []}')}[params["request_id"]]

    def got(rows):
        return sorted((r.source, r.request_id or 0, r.product, r.low_cost, r.currentdate) for r in rows if r.provider == "uber")

    history = backfill_missing_quotes(spark, data, fetch).collect()
    landed_at, day = dt.datetime(2016, 4, 18, 10), dt.datetime(2016, 5, 2, 3)
    expected = [("landed", 0, "landed", 3.0, landed_at), ("landed", 1, "landed", 3.0, landed_at)]
    expected += [("recorded", 2, "recorded", 7.0, dt.datetime(2016, 4, 19, 2))] * 2 + [("refetched", 3, "asked", 7.0, day)] * 2
    assert got(history) == expected
    assert [(r.source, r.low_cost) for r in history if r.provider == "lyft"] == [("landed", 9.05)] * 5
    name = table_name("quote_history", dataset_tag(data))
    assert spark.table(name).count() == len(history)
    assert [(r.request_id, r.attempts, r.last_status) for r in spark.table(f"{name}_unanswered").collect()] == [(4, 4, 503)]

    def only_the_silent_one(provider: str, params: dict):
        assert params["request_id"] == 4
        return 429, None

    assert got(backfill_missing_quotes(spark, data, only_the_silent_one, day="2016-05-03").collect()) == expected
    assert [r.last_status for r in spark.table(f"{name}_unanswered").collect()] == [429]
