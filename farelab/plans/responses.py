"""Request and recorded-answer jobs: parsing, routing, lookups and quote collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import requests as req
from farelab.operators import responses as resp
from farelab.sources.catalog import materialize
from farelab.sources.files import write_csv
from farelab.sources.tables import (
    LYFT_QUOTES,
    QUOTE_RESPONSES,
    TRIP_REQUESTS,
    UBER_QUOTES,
    read_table,
)
from farelab.sources.workspace import fresh_dir

DEFAULT_AS_OF = "2016-04-18 12:00:00"


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.parse_trip_requests(read_table(spark, data_dir, TRIP_REQUESTS))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.valid_requests(parsed_requests(spark, data_dir))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_RESPONSES)


def parse_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests with a send status; requests that cannot be sent are quarantined."""
    run = fresh_dir(spark, data_dir, "parsed-requests")
    parsed = materialize(parsed_requests(spark, data_dir), f"{run}/parsed")
    parsed.where(F.col("status") != "ok").write.parquet(f"{run}/quarantine")
    return parsed


def upcoming_requests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests still ahead of the clock `as_of`, with the wait and the replay time."""
    return req.upcoming_requests(valid_requests(spark, data_dir), as_of)


def route_requests(spark: SparkSession, data_dir: str, providers=None) -> DataFrame:
    """Each valid request paired with the chosen services (both by default)."""
    return req.route_requests(valid_requests(spark, data_dir), providers)


def quote_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, final status and answer per request and service."""
    return resp.attempt_outcomes(responses(spark, data_dir))


def lookup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request with its chosen recorded answer per service."""
    routed = req.route_requests(valid_requests(spark, data_dir))
    return resp.lookup_quotes(routed, resp.chosen_responses(responses(spark, data_dir)))


def flatten_uber_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable recorded Uber answer, one row per product quote."""
    return resp.flatten_responses(responses(spark, data_dir), "uber")


def flatten_lyft_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable recorded Lyft answer, one row per ride type quote."""
    return resp.flatten_responses(responses(spark, data_dir), "lyft")


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls whose body is not a readable answer, with the reason."""
    return resp.rejected_responses(responses(spark, data_dir))


def _collect(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    """Collect one service's quotes and write the collector's outputs.

    Writes the quotes as files that the quote ingest reads (comma-separated
    text with a header and CRLF line ends), one folder per collection date; quarantines invalid requests and unreadable bodies with
    a reason; and lists the valid requests left without an answer.
    """
    root = fresh_dir(spark, data_dir, f"collected-{provider}")
    parsed = materialize(parsed_requests(spark, data_dir), f"{root}/requests")
    valid = req.valid_requests(parsed)
    raw = responses(spark, data_dir).where(F.col("provider") == provider)
    chosen = materialize(resp.chosen_responses(raw).drop("body"), f"{root}/chosen")
    quotes = materialize(resp.collect_quotes(valid, chosen, provider), f"{root}/quotes")
    write_csv(
        quotes.drop("item_index").withColumn("quote_date", F.to_date("currentdate")).hint("rebalance", "quote_date"),
        f"{root}/csv",
        ["quote_date"],
        line_sep="\r\n",
    )
    bad_requests = parsed.where(F.col("status") != "ok").select(
        "request_id", F.lit(None).cast("bigint").alias("response_id"), F.col("status").alias("reason")
    )
    bad_bodies = resp.rejected_responses(raw).select("request_id", "response_id", "reason")
    bad_requests.unionByName(bad_bodies).write.parquet(f"{root}/quarantine")
    routed = req.route_requests(valid, [provider])
    routed.join(
        chosen.select("request_id", "provider"), ["request_id", "provider"], "left_anti"
    ).write.parquet(f"{root}/unanswered")
    return quotes


def collect_uber_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber quotes of every valid request from its chosen recorded answer."""
    return _collect(spark, data_dir, "uber")


def collect_lyft_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyft quotes of every valid request from its chosen recorded answer."""
    return _collect(spark, data_dir, "lyft")


def landed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests and services that landed files have quotes for."""
    uber, lyft = (
        read_table(spark, data_dir, table).select("request_id", F.lit(provider).alias("provider"))
        for table, provider in ((UBER_QUOTES, "uber"), (LYFT_QUOTES, "lyft"))
    )
    return uber.unionByName(lyft).where(F.col("request_id").isNotNull()).distinct()


def requests_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests that no service answered, in landed files or recorded answers."""
    routed = req.route_requests(valid_requests(spark, data_dir))
    outcomes = resp.attempt_outcomes(responses(spark, data_dir))
    return resp.unanswered_requests(routed, outcomes, landed_keys(spark, data_dir))
