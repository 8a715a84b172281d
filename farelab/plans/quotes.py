"""Landed quote jobs: typed scans, de-duplication, training sets and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import quotes as ops
from farelab.operators import routes
from farelab.operators import trips as trip_ops
from farelab.operators.requests import parse_trip_requests, valid_requests
from farelab.operators.stats import describe_columns
from farelab.sources.tables import LYFT_QUOTES, TRIP_REQUESTS, UBER_QUOTES, read_table
from farelab.plans.trips import valid_trips


def uber_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UBER_QUOTES)


def lyft_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LYFT_QUOTES)


def scan_uber_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Uber quotes with typed collection time, its parts and the estimate midpoint."""
    return ops.scan_uber_quotes(uber_raw(spark, data_dir))


def scan_lyft_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Lyft quotes with typed collection time, primetime number and dollar cost."""
    return ops.scan_lyft_quotes(lyft_raw(spark, data_dir))


def dedup_uber_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber quotes without the repeats of files landed twice, with copy counts."""
    return ops.dedup_uber_quotes(uber_raw(spark, data_dir))


def dedup_lyft_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyft quotes without the repeats of files landed twice, with copy counts."""
    return ops.dedup_lyft_quotes(lyft_raw(spark, data_dir))


def uber_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber model rows: all UberBLACK, and uberX with positive estimates."""
    return ops.uber_training_set(scan_uber_quotes(spark, data_dir))


def uber_training_set_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber model rows with the positive-estimate check on both products."""
    return ops.uber_training_set(scan_uber_quotes(spark, data_dir), strict=True)


def lyft_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyft model rows; every ride type is kept."""
    return ops.lyft_training_set(scan_lyft_quotes(spark, data_dir))


def describe_quote_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of the numeric columns of both quote training sets."""
    u = describe_columns(
        uber_training_set(spark, data_dir),
        ["duration", "surge_multiplier", "distance", "hour", "minute", "second", "cost"],
    ).select(F.lit("uber").alias("model"), "*")
    ly = describe_columns(
        lyft_training_set(spark, data_dir),
        ["duration", "distance", "primetime", "hour", "minute", "cost"],
    ).select(F.lit("lyft").alias("model"), "*")
    return u.unionByName(ly)


def quote_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quote_offers(uber_raw(spark, data_dir), lyft_raw(spark, data_dir))


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.landed_rows(uber_raw(spark, data_dir), lyft_raw(spark, data_dir))


def cheapest_quote_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest product of every request across both services."""
    return ops.cheapest_quote_per_request(quote_offers(spark, data_dir))


def quote_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted cost statistics per service, product and collection day."""
    return ops.quote_price_summary(quote_offers(spark, data_dir))


def cost_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile quoted cost per service and product."""
    return ops.cost_quantiles_by_product(quote_offers(spark, data_dir))


def surge_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of quotes with surge or primetime pricing per service and hour."""
    return ops.surge_by_hour(quote_offers(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi fares beside Uber and Lyft quoted costs per whole-mile band."""
    trips = trip_ops.one_row_per_trip(valid_trips(spark, data_dir))
    return ops.fare_by_distance_band(trips, quote_offers(spark, data_dir))


def quote_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, requests and products per service and collection day."""
    return ops.quote_coverage_by_day(landed_rows(spark, data_dir))


def distinct_requests_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct requests per service and collection day."""
    return ops.distinct_requests_per_day(landed_rows(spark, data_dir))


def late_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows collected before the day of the file that brought them."""
    return ops.late_quote_rows(landed_rows(spark, data_dir))


def orphan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote rows that no known trip request explains."""
    ids = read_table(spark, data_dir, TRIP_REQUESTS).select("request_id").distinct()
    return ops.orphan_quotes(landed_rows(spark, data_dir), ids)


def uber_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Uber product id with its names, quote count and the time span seen."""
    return ops.uber_product_catalog(uber_raw(spark, data_dir))


def provider_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request quoted by both services: cheapest Uber cost, cheapest Lyft cost, gap."""
    return ops.provider_price_gap(quote_offers(spark, data_dir))


def route_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid taxi fares beside quoted uberX and Lyft costs on the same routes."""
    requests = valid_requests(parse_trip_requests(read_table(spark, data_dir, TRIP_REQUESTS)))
    return routes.route_price_comparison(valid_trips(spark, data_dir), quote_offers(spark, data_dir), requests)
