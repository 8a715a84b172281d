"""Taxi trip jobs: curation, the hourly sample, training rows and trip reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import trips as ops
from farelab.operators.merge import merge_by_key
from farelab.operators.ordering import with_positions
from farelab.operators.stats import describe_columns
from farelab.sources import catalog
from farelab.operators.requests import parse_trip_requests
from farelab.sources.column_stats import column_profile
from farelab.sources.derived import written_once
from farelab.sources.files import read_request_files, write_csv
from farelab.sources.tables import TAXI_TRIPS, read_table, table_path
from farelab.sources.workspace import dataset_tag, fresh_dir, work_dir

TRAINING_DESCRIBED = [
    "trip_distance",
    "duration",
    "ratecodeid",
    "start_hour",
    "start_minute",
    "start_second",
    "fare_amount",
]


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_TRIPS)


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip, typed and renamed; copies and bad times included."""
    return ops.curate_trips(raw_trips(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips that pass the validity rule."""
    return ops.valid_trips(curated_trips(spark, data_dir))


def trip_time_range(
    spark: SparkSession, data_dir: str, lo=ops.SAMPLE_START, hi=ops.SAMPLE_END
) -> DataFrame:
    """Curated trips starting in [lo, hi]."""
    raw = ops.pickup_text_window(raw_trips(spark, data_dir), lo, hi)
    return ops.time_range(ops.curate_trips(raw), lo, hi)


def hourly_trip_preview(spark: SparkSession, data_dir: str, n: int = ops.PREVIEW_CAP) -> DataFrame:
    """Up to nine trips per calendar pickup hour, for a quick look at a trip file."""
    return ops.hourly_preview(raw_trips(spark, data_dir), n)


def hourly_sample(
    spark: SparkSession, data_dir: str, lo=ops.SAMPLE_START, hi=ops.SAMPLE_END, cap=ops.SAMPLE_CAP
) -> DataFrame:
    """The capped one-day sample, computed from the raw trips (lazy)."""
    raw = ops.pickup_text_window(raw_trips(spark, data_dir), lo, hi)
    return ops.hourly_sample(ops.curate_trips(raw), lo, hi, cap)


def curate_hourly_trip_sample(
    spark: SparkSession, data_dir: str, lo=ops.SAMPLE_START, hi=ops.SAMPLE_END, cap=ops.SAMPLE_CAP
) -> DataFrame:
    """Build the curated sample table: at most `cap` trips per pickup hour in [lo, hi].

    The raw trips are first registered as a named external table; the
    sample is read from it and written as the curated trip table, one folder
    per pickup date.
    """
    tag = dataset_tag(data_dir)
    raw_name = catalog.register_external_table(
        spark, catalog.table_name(TAXI_TRIPS, tag), table_path(data_dir, TAXI_TRIPS)
    )
    raw = ops.pickup_text_window(spark.table(raw_name), lo, hi)
    sample = ops.hourly_sample(ops.curate_trips(raw), lo, hi, cap)
    out = fresh_dir(spark, data_dir, "curated-sample")
    dated = sample.withColumn("pickup_date", F.to_date("journey_start_time"))
    written = catalog.materialize(dated.repartition("pickup_date"), out, ["pickup_date"])
    if not written.isEmpty():  # a table without files has no schema to register
        catalog.register_external_table(spark, catalog.table_name("curated_sample", tag), out)
    return written.select(*ops.CURATED_COLUMNS)


def taxi_training_set(spark: SparkSession, data_dir: str, limit: int | None = ops.TRAINING_LIMIT) -> DataFrame:
    """Feature and label rows of the taxi model, from the curated one-day sample."""
    return ops.taxi_training_set(hourly_sample(spark, data_dir), limit)


def saved_taxi_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi training set, written on first use and reused until the raw trip files change."""
    return written_once(taxi_training_set(spark, data_dir), f"{work_dir(spark, data_dir)}/taxi-training-set")


def describe_taxi_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric column of the taxi training set."""
    return describe_columns(taxi_training_set(spark, data_dir), TRAINING_DESCRIBED)


def late_trip_rows(spark: SparkSession, data_dir: str, month_start=ops.SAMPLE_START) -> DataFrame:
    """Trips delivered with the month's file whose pickup falls before the month."""
    return ops.late_trips(curated_trips(spark, data_dir), month_start)


def trip_quality_report(
    spark: SparkSession,
    data_dir: str,
    month_start="2015-01-01 00:00:00",
    month_end="2015-02-01 00:00:00",
) -> DataFrame:
    """Rows flagged by each quality rule; failing rows are quarantined with their rules."""
    curated = curated_trips(spark, data_dir)
    out = fresh_dir(spark, data_dir, "trip-quarantine")
    ops.quarantined_trips(curated, month_start, month_end).write.parquet(out)
    return ops.trip_quality_counts(curated, month_start, month_end)


def hourly_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean distance and fare per mile by hour of day."""
    return ops.hourly_fare_profile(valid_trips(spark, data_dir))


def fare_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare by hour of day."""
    return ops.fare_quantiles_by_hour(valid_trips(spark, data_dir))


def rate_code_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean distance and card tip share per rate code."""
    return ops.rate_code_fare_summary(valid_trips(spark, data_dir))


def trip_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the raw trip table, also stored with its catalog entry.

    The profile merges the stored statistics of each file, so only new files
    are scanned for it. The catalog's own statistics are computed again when a
    file has changed since; both run side by side.
    """
    tag = dataset_tag(data_dir)
    name = catalog.register_external_table(
        spark, catalog.table_name(TAXI_TRIPS, tag), table_path(data_dir, TAXI_TRIPS)
    )
    with ThreadPoolExecutor(max_workers=2) as pool:
        analyzed = pool.submit(catalog.analyze_changed_table, spark, name)
        profile = column_profile(spark.table(name), f"{work_dir(spark, data_dir)}/column-stats/{TAXI_TRIPS}")
        profile = catalog.materialize(profile.coalesce(1), fresh_dir(spark, data_dir, "trip-table-stats"))
        analyzed.result()
    return profile


def upsert_curated_trips(spark: SparkSession, data_dir: str, batches: list[DataFrame] | None = None) -> DataFrame:
    """Merge trip batches into the persistent curated table keyed by trip_id.

    By default the whole raw trip table is one batch. Re-running adds
    nothing twice: every trip_id keeps exactly one row.
    """
    path = f"{work_dir(spark, data_dir)}/trips_by_key"
    if batches is None:
        batches = [raw_trips(spark, data_dir)]
    table = None
    for batch in batches:
        table = merge_by_key(spark, ops.curate_trips(batch), path, "trip_id")
    return table.select(*ops.CURATED_COLUMNS)


EXPORT_COLUMNS = [
    "position",
    "trip_id",
    "journey_start_time",
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
]


def export_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated sample in start-time order as the request file.

    The file holds every curated column with a header line; rows are in
    position order across the part files.
    """
    return _export(spark, data_dir)[0]


def read_exported_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the request file and read it back as the quote collector does.

    The file is bound by header name (the trip key becomes the request key),
    typed, and every request gets its send status, as in parsing a request
    file; this checks that the export is a valid collector input.
    """
    _, path = _export(spark, data_dir)
    return parse_trip_requests(read_request_files(spark, path, key="trip_id"))


def _export(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    sample = curate_hourly_trip_sample(spark, data_dir)
    rest = [c for c in ops.CURATED_COLUMNS if c not in ("journey_start_time", "trip_id")]
    order = [F.col("journey_start_time").asc_nulls_last(), "trip_id"] + rest
    positioned = with_positions(sample, order)
    text_time = F.substring(F.col("journey_start_time").cast("string"), 1, 19)
    out = fresh_dir(spark, data_dir, "trip-requests-export")
    write_csv(positioned.select(*ops.CURATED_COLUMNS).withColumn("journey_start_time", text_time), out)
    return positioned.withColumn("journey_start_time", text_time).select(*EXPORT_COLUMNS), out
