"""Completing the quote history: landed quotes, recorded answers, and new calls for what is still missing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import requests as req
from farelab.operators import responses as resp
from farelab.operators.fetch import RESULT_SCHEMA, fetch_quotes
from farelab.plans import quotes as quote_jobs
from farelab.plans import responses as response_jobs
from farelab.sources.catalog import materialize, register_external_table, table_name
from farelab.sources.workspace import dataset_tag, fresh_dir, glob_paths, run_id, work_dir
from farelab.streaming.quotes import normalized_quotes

HISTORY_COLUMNS = ["source", "provider", "request_id", "product", "low_cost", "high_cost", "duration", "distance", "currentdate"]
_KEY = ["request_id", "provider"]


def _earlier_answers(spark: SparkSession, root: str) -> DataFrame:
    """What earlier backfills were answered, with the day of each; runs cut short are not read."""
    schema = f"{RESULT_SCHEMA}, asked_on string"
    runs = [path.rsplit("/", 1)[0] for path in glob_paths(spark, f"{root}/*/_SUCCESS")]
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def backfill_missing_quotes(
    spark: SparkSession,
    data_dir: str,
    fetch: Callable[[str, dict], tuple[int, str | None]],
    day: str = "2016-05-02",
    attempts: int = 4,
    min_interval: float | None = None,
    refresh: Callable[[str], None] | None = None,
    context: DataFrame | None = None,
) -> DataFrame:
    """All quotes of the landed files, of recorded answers, and of calls for requests that have neither.

    A request has quotes of one service from one source only, taken in that
    order. Services are called only for valid requests that no file, recorded
    answer or earlier backfill has an answer for, whatever their time of day;
    their quotes are stamped with the `day` of the call. `fetch`, `attempts`,
    `min_interval`, `refresh` and `context` (per-call columns, keyed by
    request_id and provider) are as in `fetch_upcoming_quotes`.

    The history becomes the named table `quote_history`; requests that still
    got no answer stand in `quote_history_unanswered` with their last status.
    """
    answers_root = f"{work_dir(spark, data_dir)}/backfill-answers"
    run = fresh_dir(spark, data_dir, "quote-history")
    landed_keys = materialize(response_jobs.landed_keys(spark, data_dir), f"{run}/landed-keys")
    missing = materialize(response_jobs.requests_without_quotes(spark, data_dir).select(*_KEY), f"{run}/missing")
    valid = response_jobs.valid_requests(spark, data_dir)

    had = resp.with_items(_earlier_answers(spark, answers_root)).where("items is not null").select(*_KEY)
    asked = valid.select("request_id", *req.COORDINATES).join(missing.join(had, _KEY, "left_anti"), "request_id")
    extra: tuple[str, ...] = ()
    if context is not None:
        asked = asked.join(context, _KEY, "left")
        extra = tuple(c for c in context.columns if c not in _KEY)
    called = fetch_quotes(asked, fetch, attempts, min_interval, refresh, extra, resp.is_whole_answer)
    called = materialize(called.withColumn("asked_on", F.lit(day)), f"{answers_root}/{run_id()}")

    # Two backfills that ran side by side may both have an answer: the first day's stays.
    answered = resp.with_items(_earlier_answers(spark, answers_root)).where("items is not null")
    answered = answered.groupBy(*_KEY).agg(F.min(F.struct("asked_on", "status", "body")).alias("a"))
    answered = answered.select(*_KEY, "a.*").join(missing, _KEY, "left_semi")
    recorded = response_jobs.responses(spark, data_dir).join(landed_keys, _KEY, "left_anti")
    sources = [normalized_quotes(valid, recorded).withColumn("source", F.lit("recorded"))]
    scans = {"uber": quote_jobs.scan_uber_quotes, "lyft": quote_jobs.scan_lyft_quotes}
    for provider, scan in scans.items():
        landed = resp.in_one_shape(scan(spark, data_dir).dropDuplicates(), provider, "request_id")
        fetched = resp.quotes_from_answers(answered, valid, F.col("asked_on"), provider)
        fetched = resp.in_one_shape(fetched, provider, "request_id")
        sources += [landed.withColumn("source", F.lit("landed")), fetched.withColumn("source", F.lit("refetched"))]
    history = sources[0].select(*HISTORY_COLUMNS)
    for rows in sources[1:]:
        history = history.unionByName(rows.select(*HISTORY_COLUMNS))

    name = table_name("quote_history", dataset_tag(data_dir))
    history = materialize(history, f"{run}/history")
    register_external_table(spark, name, f"{run}/history", schema=history.schema)
    silent = resp.with_items(called).where("items is null")
    silent = silent.select(*_KEY, "attempts", F.col("status").alias("last_status"), "error")
    silent = materialize(silent, f"{run}/unanswered")
    register_external_table(spark, f"{name}_unanswered", f"{run}/unanswered", schema=silent.schema)
    return history
