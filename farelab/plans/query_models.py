"""Fare models trained on the rows of SQL queries over named tables."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelab.ml import settings as cfg
from farelab.ml.training import METRIC_COLUMNS, ModelPaths, ensure_trained
from farelab.plans import quotes, trips
from farelab.sources.catalog import query_rows
from farelab.sources.workspace import files_version, work_dir

#: Tables that a query may name, besides those of the session's catalog.
NAMED_TABLES = {
    "taxi_trips": trips.raw_trips,
    "curated_trips": trips.curated_trips,
    "valid_trips": trips.valid_trips,
    "uber_quotes": quotes.scan_uber_quotes,
    "lyft_quotes": quotes.scan_lyft_quotes,
}

# Every valid trip, with neither a cap per hour nor a limit on all rows.
ALL_VALID_TRIPS = """
SELECT trip_id, trip_distance,
       CAST(timestampdiff(SECOND, journey_start_time, journey_end_time) AS DOUBLE) AS duration,
       store_and_fwd_flag, CAST(ratecodeid AS INT) AS ratecodeid,
       hour(journey_start_time) AS start_hour, minute(journey_start_time) AS start_minute,
       second(journey_start_time) AS start_second, fare_amount
FROM valid_trips
"""
# The Lyft quotes with the second of the collection time as one more feature.
LYFT_QUOTES_TO_THE_SECOND = """
SELECT request_id, displayname AS name, journeyduration AS duration, distancemiles AS distance,
       primetime, hour, minute, second, cost
FROM lyft_quotes
"""


@dataclass(frozen=True)
class QueryModel:
    """A model, by its settings, and the SQL query that gives its training rows."""

    settings: cfg.ModelSettings
    sql: str


DEFAULT_MODELS = (
    QueryModel(cfg.TAXI.renamed("taxi_all"), ALL_VALID_TRIPS),
    QueryModel(cfg.LYFT_WITH_SECOND, LYFT_QUOTES_TO_THE_SECOND),
)


def training_rows(spark: SparkSession, data_dir: str, model: QueryModel) -> DataFrame:
    """The rows of a model's query that have its features and label.

    The query runs in a session of its own, so that its table names hide none
    of the caller's.
    """
    own = spark.newSession()
    for name, build in NAMED_TABLES.items():
        if name in model.sql:
            build(own, data_dir).createOrReplaceTempView(name)
    return query_rows(own, model.sql, [*model.settings.features, model.settings.label])


def trained_on_query(spark: SparkSession, data_dir: str, model: QueryModel) -> ModelPaths:
    """The saved model of a query, trained first unless the same query over the same files has one.

    A model belongs to its query, its settings, and the names, sizes and times
    of all files that the query reads; if any of them changes, it is trained anew.
    """
    rows = training_rows(spark, data_dir, model)
    source = "\n".join([model.sql, repr(model.settings), files_version(spark, rows.inputFiles())])
    key = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    root = f"{work_dir(spark, data_dir)}/models/query_{model.settings.name}/{key}"
    return ensure_trained(spark, lambda: rows, model.settings, root)


def train_from_sql_queries(spark: SparkSession, data_dir: str, models: tuple[QueryModel, ...] = DEFAULT_MODELS) -> DataFrame:
    """Train, tune, evaluate and save a model on the rows of each query; one row of metrics per model."""
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        paths = list(pool.map(lambda m: trained_on_query(spark, data_dir, m), models))
    return spark.read.parquet(*[p.metrics for p in paths]).select(*METRIC_COLUMNS)
