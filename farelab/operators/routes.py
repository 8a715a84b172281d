"""What the services cost on the same routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.operators.requests import COORDINATES
from farelab.operators.trips import one_row_per_trip

#: The product of each service that stands beside a taxi.
TAXI_LIKE = {"uber": "uberX", "lyft": "Lyft"}

ROUTE = ["start_lat", "start_lon", "end_lat", "end_lon"]


def with_route(rows: DataFrame) -> DataFrame:
    """Add a trip's route: its ends on a grid of a hundredth of a degree.

    Rows with a coordinate that is null, NaN or outside -180 to 180 are left out.
    """
    usable = F.lit(True)
    for c in COORDINATES:
        usable = usable & F.col(c).between(-180, 180)
    cells = {r: F.floor(F.col(c).cast("double") * 100).cast("int") for r, c in zip(ROUTE, COORDINATES)}
    return rows.where(usable).withColumns(cells)


def _of(provider: str) -> Column:
    return F.col("provider") == provider


def route_price_comparison(valid_trips: DataFrame, offers: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Mean taxi fare, uberX cost and Lyft cost of each route that has a taxi trip and a quote.

    A quote takes the route of its request. Quotes are summed up per request
    before they meet the requests, and both sides per route before they meet
    each other, so a much-quoted request or a busy route is never shuffled row by row.
    """
    taxi = with_route(one_row_per_trip(valid_trips.select("trip_id", *COORDINATES, "fare_amount")))
    taxi = taxi.groupBy(*ROUTE).agg(F.count("*").alias("taxi_trips"), F.avg("fare_amount").alias("taxi_fare"))

    listed = F.lit(False)
    for provider, product in TAXI_LIKE.items():
        listed = listed | (_of(provider) & (F.col("product") == product))
    per_request = (
        offers.where(listed & F.col("cost").isNotNull() & F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            *[F.count_if(_of(p)).alias(f"{p}_quotes") for p in TAXI_LIKE],
            *[F.sum(F.when(_of(p), F.col("cost"))).alias(f"{p}_total") for p in TAXI_LIKE],
        )
    )
    quoted = with_route(valid_requests.select("request_id", *COORDINATES)).join(per_request, "request_id")
    quoted = quoted.groupBy(*ROUTE).agg(
        *[F.sum(f"{p}_quotes").alias(f"{p}_quotes") for p in TAXI_LIKE],
        *[F.try_divide(F.sum(f"{p}_total"), F.sum(f"{p}_quotes")).alias(f"{p}_cost") for p in TAXI_LIKE],
    )
    return taxi.join(quoted, ROUTE).select(
        *ROUTE, "taxi_trips", "uber_quotes", "lyft_quotes", "taxi_fare", "uber_cost", "lyft_cost"
    )
