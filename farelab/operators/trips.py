"""Taxi trip operators: curation, validity, sampling, previews and reports.

All operators take and return DataFrames and never collect rows, so they
compose into one Catalyst plan. Per-hour caps are bounded window ranks,
which Spark plans as a partial per-task top-k before each shuffle
(WindowGroupLimit), taken in two rounds so that even a pickup hour holding
a large share of all trips never piles up in one task (see `topk`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.functions.times import days_between, hour_bucket, parse_wallclock, to_wallclock
from farelab.operators.topk import first_n_per_group

# Curated trip layout, in table order.
CURATED_COLUMNS = [
    "trip_id",
    "vendorid",
    "journey_start_time",
    "journey_end_time",
    "passenger_count",
    "trip_distance",
    "start_longitude",
    "start_latitude",
    "ratecodeid",
    "store_and_fwd_flag",
    "end_longitude",
    "end_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# The one-day window of the curated sample and the per-hour cap.
SAMPLE_START = "2015-01-01 00:00:00"
SAMPLE_END = "2015-01-02 00:00:00"
SAMPLE_CAP = 499
PREVIEW_CAP = 9
TRAINING_LIMIT = 12000


def curate_trips(raw: DataFrame) -> DataFrame:
    """Type and rename raw trip records into the curated layout.

    Times are parsed from text (bad text gives null); coordinates are renamed
    from pickup/dropoff to start/end; all other values are kept as they are.
    """
    return raw.select(
        F.col("trip_id"),
        F.col("VendorID").alias("vendorid"),
        parse_wallclock("tpep_pickup_datetime").alias("journey_start_time"),
        parse_wallclock("tpep_dropoff_datetime").alias("journey_end_time"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("pickup_longitude").alias("start_longitude"),
        F.col("pickup_latitude").alias("start_latitude"),
        F.col("RateCodeID").alias("ratecodeid"),
        F.col("store_and_fwd_flag"),
        F.col("dropoff_longitude").alias("end_longitude"),
        F.col("dropoff_latitude").alias("end_latitude"),
        F.col("payment_type"),
        F.col("fare_amount"),
        F.col("extra"),
        F.col("mta_tax"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        F.col("total_amount"),
    )


def valid_trip_rule(
    start_latitude="start_latitude",
    distance="trip_distance",
    start="journey_start_time",
    end="journey_end_time",
    fare="fare_amount",
) -> Column:
    """The validity rule of trips used for training and reports.

    Start latitude not 0, 0 < distance < 200, end after start and fare > 1.
    A null in any of them fails (null is not true), and so does a NaN
    distance, since NaN sorts above every number.
    """
    rule = (
        (F.col(start_latitude) != 0)
        & (F.col(distance) > 0)
        & (F.col(distance) < 200)
        & (F.col(end) > F.col(start))
        & (F.col(fare) > 1)
    )
    return F.coalesce(rule, F.lit(False))


def valid_trips(curated: DataFrame) -> DataFrame:
    """Keep curated trips that pass the validity rule; copies stay."""
    return curated.where(valid_trip_rule())


def time_range(curated: DataFrame, lo=SAMPLE_START, hi=SAMPLE_END) -> DataFrame:
    """Keep trips whose parsed start lies in [lo, hi], both ends included."""
    t = F.col("journey_start_time")
    return curated.where((t >= to_wallclock(lo)) & (t <= to_wallclock(hi)))


def pickup_text_window(raw: DataFrame, lo=SAMPLE_START, hi=SAMPLE_END) -> DataFrame:
    """Cheap pre-filter of raw trips on the pickup text, before any parsing.

    Keeps every row whose pickup can parse to an instant in [lo, hi]: a
    parsable text is, after trimming, `yyyy-MM-dd HH:mm:ss[.f]`, and such
    fixed-width texts sort like the instants they name, so it lies between
    lo's second and the second after hi; texts with leading spaces sort
    below '0' and are kept for the exact test. The comparisons are plain
    string ranges, which Parquet scans accept as pushed filters, and the
    expensive parse then runs only on rows that may qualify.
    """
    lo_ts, hi_ts = _as_datetime(lo), _as_datetime(hi)
    lo_text = lo_ts.strftime("%Y-%m-%d %H:%M:%S")
    hi_next = (hi_ts.replace(microsecond=0) + _dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    text = F.col("tpep_pickup_datetime")
    return raw.where(((text >= lo_text) & (text < hi_next)) | (text < "0"))


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def hourly_sample(
    curated: DataFrame, lo=SAMPLE_START, hi=SAMPLE_END, cap: int = SAMPLE_CAP
) -> DataFrame:
    """At most `cap` trips per calendar start hour within [lo, hi].

    The first trips of each hour are kept, ordered by start time and then
    trip_id, so the sample is reproducible. The range filter runs before the
    ranking, so it decides which trips compete for an hour's places.
    """
    in_range = time_range(curated, lo, hi)
    return first_n_per_group(
        in_range,
        hour_bucket("journey_start_time"),
        ["journey_start_time", "trip_id"],
        cap,
        place="_place",
    ).select(*CURATED_COLUMNS)


def hourly_preview(raw: DataFrame, n: int = PREVIEW_CAP) -> DataFrame:
    """Up to `n` trips (vendor and raw pickup text) per calendar pickup hour.

    Rows whose pickup text does not parse form one group with a null hour.
    """
    parsed = raw.select(
        "trip_id",
        F.col("VendorID").alias("vendorid"),
        "tpep_pickup_datetime",
        parse_wallclock("tpep_pickup_datetime").alias("_pickup"),
    ).withColumn("pickup_hour", hour_bucket("_pickup"))
    return first_n_per_group(
        parsed, F.col("pickup_hour"), ["_pickup", "trip_id", "tpep_pickup_datetime"], n
    ).select("pickup_hour", "place", "trip_id", "vendorid", "tpep_pickup_datetime")


TRAINING_COLUMNS = [
    "trip_id",
    "trip_distance",
    "duration",
    "store_and_fwd_flag",
    "ratecodeid",
    "start_hour",
    "start_minute",
    "start_second",
    "fare_amount",
]


def taxi_training_set(sample: DataFrame, limit: int | None = TRAINING_LIMIT) -> DataFrame:
    """Feature and label rows of the taxi fare model.

    Valid trips of the sample, with the duration in whole seconds and the
    start time split into hour, minute and second. The first `limit` rows in
    start-time order are kept (no limit when None); rows with a null or NaN
    feature or label are then dropped, so fewer may remain.
    """
    rows = valid_trips(sample).select(
        "trip_id",
        "journey_start_time",
        "trip_distance",
        F.timestamp_diff("SECOND", "journey_start_time", "journey_end_time")
        .cast("double")
        .alias("duration"),
        "store_and_fwd_flag",
        F.col("ratecodeid").cast("int").alias("ratecodeid"),
        F.hour("journey_start_time").alias("start_hour"),
        F.minute("journey_start_time").alias("start_minute"),
        F.second("journey_start_time").alias("start_second"),
        "fare_amount",
    )
    if limit is not None:
        rows = rows.orderBy("journey_start_time", "trip_id").limit(limit)
    return rows.select(*TRAINING_COLUMNS).na.drop(subset=TRAINING_COLUMNS[1:])


def late_trips(curated: DataFrame, month_start=SAMPLE_START) -> DataFrame:
    """Distinct trips whose parsed pickup falls before `month_start`."""
    start = to_wallclock(month_start)
    return (
        curated.where(F.col("journey_start_time") < start)
        .select("trip_id", "journey_start_time")
        .dropDuplicates(["trip_id"])
        .select(
            "trip_id",
            "journey_start_time",
            days_between(start, F.col("journey_start_time")).alias("days_early"),
        )
    )


# Names of the trip quality rules, in report order.
QUALITY_RULES = [
    "pickup_unparsable",
    "dropoff_unparsable",
    "dropoff_not_after_pickup",
    "distance_out_of_range",
    "zero_start_latitude",
    "fare_not_above_1",
    "outside_month",
    "repeated_copy",
    "valid",
]


def quality_flags(curated: DataFrame, month_start, month_end) -> dict[str, Column]:
    """Per-row boolean flags of the row-level quality rules."""
    start, end = F.col("journey_start_time"), F.col("journey_end_time")
    distance = F.col("trip_distance")
    return {
        "pickup_unparsable": start.isNull(),
        "dropoff_unparsable": end.isNull(),
        "dropoff_not_after_pickup": F.coalesce(end <= start, F.lit(False)),
        "distance_out_of_range": distance.isNull()
        | F.isnan(distance)
        | (distance <= 0)
        | (distance >= 200),
        "zero_start_latitude": F.coalesce(F.col("start_latitude") == 0, F.lit(True)),
        "fare_not_above_1": F.coalesce(F.col("fare_amount") <= 1, F.lit(True)),
        "outside_month": start.isNotNull()
        & ~((start >= to_wallclock(month_start)) & (start < to_wallclock(month_end))),
    }


def trip_quality_counts(
    curated: DataFrame, month_start="2015-01-01 00:00:00", month_end="2015-02-01 00:00:00"
) -> DataFrame:
    """Rows flagged by each quality rule, one pass over the trips."""
    flags = quality_flags(curated, month_start, month_end)
    aggs = [F.count_if(flag).alias(name) for name, flag in flags.items()]
    aggs += [
        (F.count(F.lit(1)) - F.count_distinct("trip_id")).alias("repeated_copy"),
        F.count_if(valid_trip_rule()).alias("valid"),
    ]
    totals = curated.agg(*aggs)
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("rows"))
                    for rule in QUALITY_RULES
                ]
            )
        )
    )


def quarantined_trips(
    curated: DataFrame, month_start="2015-01-01 00:00:00", month_end="2015-02-01 00:00:00"
) -> DataFrame:
    """Trips failing the validity rule, with the names of the rules they fail."""
    flags = quality_flags(curated, month_start, month_end)
    failed = F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]),
        lambda x: x.isNotNull(),
    )
    return curated.where(~valid_trip_rule()).withColumn("failed_rules", failed)


def one_row_per_trip(df: DataFrame) -> DataFrame:
    """Collapse delivered copies: copies of a trip are identical rows."""
    return df.dropDuplicates(["trip_id"])


def hourly_fare_profile(valid: DataFrame) -> DataFrame:
    """Trips, mean fare, mean distance and fare per mile by hour of day."""
    return (
        one_row_per_trip(valid)
        .groupBy(F.hour("journey_start_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("trip_distance").alias("mean_distance"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )


def fare_quantiles_by_hour(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fares by hour of day.

    `percentile_approx` keeps a bounded sketch per hour (rank error at most
    n / accuracy), so a crowded hour costs no more memory than a quiet one.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        one_row_per_trip(valid)
        .groupBy(F.hour("journey_start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "hour",
            "trips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def rate_code_fare_summary(valid: DataFrame) -> DataFrame:
    """Trips, mean fare, mean distance and the tip share of card payments per rate code."""
    card = F.col("payment_type") == 1
    return (
        one_row_per_trip(valid)
        .groupBy("ratecodeid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg("trip_distance").alias("mean_distance"),
            (
                F.sum(F.when(card, F.col("tip_amount")))
                / F.sum(F.when(card, F.col("fare_amount")))
            ).alias("card_tip_share"),
        )
    )
