"""How far and how long a trip will be that is known only by its two ends and its start time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.operators.requests import COORDINATES

EARTH_RADIUS_MILES = 3958.8


def straight_line_miles() -> Column:
    """Great-circle distance between a trip's ends; null if a coordinate is null or not finite."""
    infinite = F.lit(float("inf"))
    finite = F.lit(True)
    for c in COORDINATES:
        finite = finite & (F.abs(F.col(c).cast("double")) < infinite)  # NaN sorts above infinity
    from_lat, from_lon, to_lat, to_lon = [F.radians(F.col(c).cast("double")) for c in COORDINATES]
    half_chord = (
        F.pow(F.sin((to_lat - from_lat) / 2), 2)
        + F.cos(from_lat) * F.cos(to_lat) * F.pow(F.sin((to_lon - from_lon) / 2), 2)
    )
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), half_chord))  # rounding may leave 0 to 1
    return F.when(finite, 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(bounded)))


def travel_rates(trips: DataFrame) -> DataFrame:
    """Line, driven distance and seconds of past trips in sum, per hour of day: at most 24 rows.

    Trips without a line, and those said to be shorter than it, are wrong
    records of one end or the distance, and don't count.
    """
    lines = trips.withColumn("line", straight_line_miles()).where("line > 0 and line <= trip_distance")
    return lines.groupBy(F.hour("journey_start_time").alias("hour")).agg(
        F.sum("line").alias("line"),
        F.sum("trip_distance").alias("miles"),
        F.sum(F.timestamp_diff("SECOND", "journey_start_time", "journey_end_time")).alias("seconds"),
    )


def expected_journeys(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """The expected miles and seconds of each request: request_id, miles, seconds, started.

    An hour without a past trip takes the pace of all hours. Without a line,
    or without any past trip, all but request_id are null.
    """
    hours = {r["hour"]: r for r in rates.collect()}  # at most 24 rows
    line, miles, seconds = (float(sum(r[c] for r in hours.values())) for c in ("line", "miles", "seconds"))
    detour = miles / line if line else None
    paces = [hours[h]["seconds"] / hours[h]["miles"] if h in hours else seconds / miles if miles else None for h in range(24)]
    pace = F.get(F.array(*[F.lit(p).cast("double") for p in paces]), F.hour("start_time"))
    driven = straight_line_miles() * F.lit(detour).cast("double")
    return requests.select("request_id", driven.alias("miles"), "start_time").select(
        "request_id",
        "miles",
        (F.col("miles") * pace).alias("seconds"),
        F.when(F.col("miles").isNotNull(), F.col("start_time")).alias("started"),
    )
