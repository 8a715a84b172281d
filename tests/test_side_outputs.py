"""The files, tables and quarantines that jobs write beside their results."""

from __future__ import annotations

import csv
import glob
import os

from farelab.plans import models, responses, trips
from farelab.sources.catalog import table_name
from farelab.sources.workspace import dataset_tag, work_dir
from tests.compare import as_multiset


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _latest(spark, data_dir: str, kind: str) -> str:
    runs = sorted(glob.glob(_local(work_dir(spark, data_dir)) + f"/runs/{kind}/*"))
    return runs[-1]


def test_curated_sample_is_written_per_pickup_date_and_raw_is_registered(spark, sf001):
    result = trips.curate_hourly_trip_sample(spark, sf001)
    root = _latest(spark, sf001, "curated-sample")
    folders = sorted(os.path.basename(p) for p in glob.glob(root + "/pickup_date=*"))
    assert folders == ["pickup_date=2015-01-01", "pickup_date=2015-01-02"] or folders == ["pickup_date=2015-01-01"]
    assert spark.catalog.tableExists(table_name("taxi_trips", dataset_tag(sf001)))
    assert spark.read.parquet(root).count() == result.count()


def test_export_file_is_in_position_order_with_header(spark, sf001):
    positions = trips.export_trip_requests(spark, sf001)
    root = _latest(spark, sf001, "trip-requests-export")
    rows = []
    for path in sorted(glob.glob(root + "/part-*.csv")):
        with open(path, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            rows += list(reader)
    assert header[:4] == ["trip_id", "vendorid", "journey_start_time", "journey_end_time"]
    expected = [r["trip_id"] for r in positions.orderBy("position").collect()]
    assert [int(r[0]) for r in rows] == expected
    times = [r[2] for r in rows]
    assert times == sorted(times)


def test_collect_writes_csv_per_date_quarantine_and_unanswered(spark, sf001):
    quotes = responses.collect_lyft_quotes(spark, sf001)
    root = _latest(spark, sf001, "collected-lyft")
    dated = glob.glob(root + "/csv/quote_date=*/part-*.csv")
    assert dated
    back = spark.read.option("header", True).csv(root + "/csv")
    assert back.count() == quotes.count()
    reasons = {r[0] for r in spark.read.parquet(root + "/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"bad_time", "missing_coordinate", "null_body", "broken_json", "missing_list"}
    unanswered = {r[0] for r in spark.read.parquet(root + "/unanswered").select("request_id").collect()}
    looked = responses.lookup_quotes(spark, sf001).where("provider = 'lyft' and not answered")
    assert unanswered == {r[0] for r in looked.select("request_id").collect()}


def test_quarantines_hold_the_failing_rows(spark, sf001):
    report = {r["rule"]: r["rows"] for r in trips.trip_quality_report(spark, sf001).collect()}
    bad = spark.read.parquet(_latest(spark, sf001, "trip-quarantine"))
    total = spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()
    assert bad.count() == total - report["valid"]
    assert bad.where("size(failed_rules) = 0").count() == 0
    parsed = responses.parse_trip_requests(spark, sf001)
    held = spark.read.parquet(_latest(spark, sf001, "parsed-requests") + "/quarantine")
    assert held.count() == parsed.where("status <> 'ok'").count()
    scored = models.predict_uber_fare(spark, sf001)
    skipped = spark.read.parquet(_latest(spark, sf001, "predictions-uber") + "/quarantine")
    assert skipped.count() == scored.where("status <> 'ok'").count()


def test_table_stats_are_stored_in_the_catalog(spark, sf001):
    trips.trip_table_stats(spark, sf001)
    name = table_name("taxi_trips", dataset_tag(sf001))
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name} trip_id").collect()}
    assert info.get("distinct_count") not in (None, "NULL")
    table_info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    assert "rows" in (table_info.get("Statistics") or "")


def test_upsert_rerun_changes_nothing(spark, sf001):
    first = trips.upsert_curated_trips(spark, sf001).collect()
    second = trips.upsert_curated_trips(spark, sf001).collect()
    assert as_multiset(first) == as_multiset(second)
    assert len(first) == len({r[0] for r in first})
