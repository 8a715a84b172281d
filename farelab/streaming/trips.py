"""Running trip counts per pickup hour from a stream of delivered trip files.

Late rows must still count, so no watermark drops anything. The stream appends
each delivered row's pickup hour and trip_id, apart for each run and pickup
day. A run then counts anew only the hours that its rows fall into, from the
rows of these days, and leaves all other counts as they are. The appended rows
lie on shared storage rather than in operator state, so their size is no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.functions.times import hour_bucket, parse_wallclock
from farelab.operators.parts import read_parts, replace_parts
from farelab.sources.workspace import run_id
from farelab.streaming.runner import append_until_caught_up, last_published, mark_published, read_table

PICKUP_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("pickup_day", T.StringType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("trips", T.LongType()),
    ]
)


def _day(hour: str):
    return F.to_date(hour).cast("string").alias("pickup_day")


def pickup_rows(trips: DataFrame) -> DataFrame:
    """(pickup hour, trip_id) of every delivered row; unparsable pickups left out."""
    hour = hour_bucket(parse_wallclock("tpep_pickup_datetime"))
    return trips.select(hour.alias("pickup_hour"), "trip_id").where(
        F.col("pickup_hour").isNotNull()
    )


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows (copies included) and distinct trips per pickup hour."""
    per_trip = rows.groupBy("pickup_hour", "trip_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_trip.groupBy("pickup_hour").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("trips")
    )


def count_trips_per_hour(spark: SparkSession, trips_stream: DataFrame, root: str) -> DataFrame:
    """Take the available trip files and return the counts per pickup hour, both kept under `root`."""
    run = run_id()
    rows = pickup_rows(trips_stream).select("*", F.lit(run).alias("run"), _day("pickup_hour"))
    append_until_caught_up(rows, f"{root}/pickups", f"{root}/checkpoint", ["run", "pickup_day"])
    pickups = read_table(spark, f"{root}/pickups", PICKUP_SCHEMA)
    # An interrupted run's rows were taken but not counted, so all runs since the last count are new.
    hours = pickups.where(F.col("run") > last_published(spark, root)).select("pickup_day", "pickup_hour").distinct()
    hours = [tuple(r) for r in hours.collect()]  # one row per touched hour
    if hours:
        days = sorted({day for day, _ in hours})
        touched = F.broadcast(spark.createDataFrame([(hour,) for _, hour in hours], "pickup_hour timestamp_ntz"))
        again = hourly_counts(pickups.where(F.col("pickup_day").isin(days)).join(touched, "pickup_hour", "left_semi"))
        kept = read_parts(spark, f"{root}/counts", "pickup_day", COUNT_SCHEMA, days).join(touched, "pickup_hour", "left_anti")
        replace_parts(again.unionByName(kept).select("*", _day("pickup_hour")), f"{root}/counts", "pickup_day", days)
    mark_published(spark, root, run)
    return read_parts(spark, f"{root}/counts", "pickup_day", COUNT_SCHEMA)
