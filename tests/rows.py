"""Small hand-built rows for unit tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_SCHEMA = (
    "trip_id bigint, VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "passenger_count int, trip_distance double, pickup_longitude double, pickup_latitude double, "
    "RateCodeID int, store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double"
)

TRIP_DEFAULTS = dict(
    VendorID=1,
    tpep_pickup_datetime="2015-01-01 10:00:00",
    tpep_dropoff_datetime="2015-01-01 10:10:00",
    passenger_count=1,
    trip_distance=2.0,
    pickup_longitude=-73.98,
    pickup_latitude=40.75,
    RateCodeID=1,
    store_and_fwd_flag="N",
    dropoff_longitude=-73.97,
    dropoff_latitude=40.76,
    payment_type=1,
    fare_amount=10.0,
    extra=0.5,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=0.0,
    improvement_surcharge=0.3,
    total_amount=12.3,
)

TRIP_COLUMNS = [c.split()[0] for c in TRIP_SCHEMA.split(", ")]


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    """Raw trip rows; each dict overrides the defaults and must hold trip_id."""
    full = []
    for r in rows:
        d = dict(TRIP_DEFAULTS)
        d.update(r)
        full.append(tuple(d.get(c) for c in TRIP_COLUMNS))
    return spark.createDataFrame(full, TRIP_SCHEMA)


RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, provider string, attempt int, "
    "requested_at timestamp_ntz, status int, body string"
)
