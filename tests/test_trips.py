import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelab.operators import trips as ops
from farelab.operators.ordering import with_positions
from tests.rows import trips


def _ts(minute, second=0, hour=10):
    return f"2015-01-01 {hour:02d}:{minute:02d}:{second:02d}"


def test_preview_keeps_nine_per_hour_and_groups_bad_times(spark):
    rows = [dict(trip_id=i, tpep_pickup_datetime=_ts(i)) for i in range(10)]
    rows += [dict(trip_id=100 + i, tpep_pickup_datetime=t) for i, t in enumerate(["n/a", "", None])]
    out = ops.hourly_preview(trips(spark, *rows)).collect()
    by_hour = {}
    for r in out:
        by_hour.setdefault(r["pickup_hour"], []).append(r)
    assert len(by_hour[dt.datetime(2015, 1, 1, 10)]) == 9
    assert [r["trip_id"] for r in sorted(by_hour[dt.datetime(2015, 1, 1, 10)], key=lambda r: r["place"])] == list(range(9))
    assert len(by_hour[None]) == 3


def test_hourly_sample_caps_each_hour_and_keeps_range_end(spark):
    rows = [dict(trip_id=i, tpep_pickup_datetime=_ts(i % 60, i // 60)) for i in range(500)]
    rows.append(dict(trip_id=9999, tpep_pickup_datetime="2015-01-02 00:00:00",
                     tpep_dropoff_datetime="2015-01-02 00:10:00"))
    sample = ops.hourly_sample(ops.curate_trips(trips(spark, *rows)))
    counts = {r[0]: r[1] for r in sample.groupBy(F.hour("journey_start_time")).count().collect()}
    assert counts == {10: 499, 0: 1}
    kept = {r[0] for r in sample.select("trip_id").collect()}
    assert 9999 in kept
    # the last of the 500 by start time is the one left out
    assert max(range(500), key=lambda i: (i % 60, i // 60)) not in kept


def test_hourly_sample_is_planned_with_a_partial_top_k(spark):
    rows = [dict(trip_id=i, tpep_pickup_datetime=_ts(i % 60)) for i in range(20)]
    sample = ops.hourly_sample(ops.curate_trips(trips(spark, *rows)), cap=5)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_validity_rule_rejects_each_bad_value(spark):
    bad = [
        dict(trip_id=1, trip_distance=0.0),
        dict(trip_id=2, trip_distance=200.0),
        dict(trip_id=3, fare_amount=1.0),
        dict(trip_id=4, pickup_latitude=0.0),
        dict(trip_id=5, tpep_dropoff_datetime="2015-01-01 10:00:00"),
        dict(trip_id=6, trip_distance=float("nan")),
        dict(trip_id=7, fare_amount=None),
        dict(trip_id=8, tpep_pickup_datetime="n/a"),
    ]
    good = [dict(trip_id=10), dict(trip_id=10), dict(trip_id=11, dropoff_latitude=0.0)]
    kept = [r[0] for r in ops.valid_trips(ops.curate_trips(trips(spark, *(bad + good)))).select("trip_id").collect()]
    assert sorted(kept) == [10, 10, 11]


def test_training_set_drops_nan_and_keeps_nulls_elsewhere(spark):
    rows = [
        dict(trip_id=1, passenger_count=None),
        dict(trip_id=2, store_and_fwd_flag=None),
        dict(trip_id=3, tpep_pickup_datetime="2015-01-01 10:00:05", tpep_dropoff_datetime="2015-01-01 10:07:35"),
    ]
    out = ops.taxi_training_set(ops.curate_trips(trips(spark, *rows))).collect()
    assert sorted(r["trip_id"] for r in out) == [1, 3]
    three = [r for r in out if r["trip_id"] == 3][0]
    assert three["duration"] == 450.0 and three["start_second"] == 5 and three["ratecodeid"] == 1


def test_training_limit_takes_earliest_rows(spark):
    rows = [dict(trip_id=i, tpep_pickup_datetime=_ts(59 - i), tpep_dropoff_datetime=_ts(0, hour=11)) for i in range(30)]
    out = ops.taxi_training_set(ops.curate_trips(trips(spark, *rows)), limit=5)
    assert sorted(r[0] for r in out.select("trip_id").collect()) == [25, 26, 27, 28, 29]


def test_positions_follow_global_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(13)
    out = with_positions(df, ["k"]).collect()
    assert sorted((r["position"], r["k"]) for r in out) == [(i + 1, i) for i in range(1000)]


def test_quality_counts_cover_every_rule(spark):
    rows = [dict(trip_id=1), dict(trip_id=1), dict(trip_id=2, tpep_pickup_datetime="2014-12-31 23:00:00",
                                                  tpep_dropoff_datetime="2014-12-31 23:10:00"),
            dict(trip_id=3, tpep_dropoff_datetime=None, fare_amount=-2.0)]
    out = {r["rule"]: r["rows"] for r in ops.trip_quality_counts(ops.curate_trips(trips(spark, *rows))).collect()}
    assert out == {
        "pickup_unparsable": 0, "dropoff_unparsable": 1, "dropoff_not_after_pickup": 0,
        "distance_out_of_range": 0, "zero_start_latitude": 0, "fare_not_above_1": 1,
        "outside_month": 1, "repeated_copy": 1, "valid": 3,
    }


def test_pickup_text_window_keeps_every_row_that_can_qualify(spark):
    texts = ["2015-01-01 00:00:00", "  2015-01-01 05:00:00", "2015-01-02 00:00:00.000", "2015-01-02 00:00:00 ",
             "2015-01-02 00:00:01", "2014-12-31 23:59:59.999", "n/a", None, "2015-01-01 12:00:00.5"]
    raw = trips(spark, *[dict(trip_id=i, tpep_pickup_datetime=t) for i, t in enumerate(texts)])
    exact = {r[0] for r in ops.time_range(ops.curate_trips(raw)).select("trip_id").collect()}
    pre = ops.time_range(ops.curate_trips(ops.pickup_text_window(raw))).select("trip_id")
    assert {r[0] for r in pre.collect()} == exact == {0, 1, 2, 3, 8}
    plan = ops.pickup_text_window(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "tpep_pickup_datetime" in plan
