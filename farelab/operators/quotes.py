"""Landed quote operators: typing, de-duplication, training sets and reports.

Uber quotes carry low and high estimates in dollars; Lyft quotes carry a
cost range in cents and the primetime surcharge as a percentage text. The
reports put both services on one footing: provider, product, cost in
dollars, distance in miles and the collection time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.functions.prices import cents_midpoint, estimate_midpoint, leading_int
from farelab.functions.times import parse_quote_time
from farelab.sources.tables import LYFT_COLUMNS, UBER_COLUMNS


def scan_uber_quotes(raw: DataFrame) -> DataFrame:
    """Typed Uber quotes: parsed collection time, its parts and the estimate midpoint."""
    t = parse_quote_time("currentdate")
    return raw.select(
        *[c for c in UBER_COLUMNS if c not in ("currentdate", "src_file")],
        t.alias("currentdate"),
        "src_file",
    ).select(
        "*",
        F.hour("currentdate").alias("hour"),
        F.minute("currentdate").alias("minute"),
        F.second("currentdate").alias("second"),
        estimate_midpoint("lowestimate", "highestimate").alias("cost"),
    )


def scan_lyft_quotes(raw: DataFrame) -> DataFrame:
    """Typed Lyft quotes: parsed collection time, primetime as a number, cost in dollars."""
    t = parse_quote_time("currentdate")
    return raw.select(
        *[c for c in LYFT_COLUMNS if c not in ("currentdate", "src_file")],
        t.alias("currentdate"),
        "src_file",
    ).select(
        "*",
        F.hour("currentdate").alias("hour"),
        F.minute("currentdate").alias("minute"),
        F.second("currentdate").alias("second"),
        leading_int("primetimepercentage").alias("primetime"),
        cents_midpoint("mincostcent", "maxcostcent").alias("cost"),
    )


def with_plain_times(raw: DataFrame) -> DataFrame:
    """Write every collection time in one notation, so that rows which differ only in it are repeats."""
    return raw.withColumn("currentdate", parse_quote_time("currentdate").cast("string"))


def distinct_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Drop exact repeats (files landed twice): equal in every landed column."""
    return raw.select(*columns).dropDuplicates()


def count_copies(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct combination of the landed columns with its copy count.

    Grouping treats nulls as equal. The partial aggregation collapses copies
    inside each map task, so a file landed many times costs one row per task
    in the shuffle.
    """
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedup_uber_quotes(raw: DataFrame) -> DataFrame:
    grouped = count_copies(with_plain_times(raw), UBER_COLUMNS)
    return grouped.select(
        "request_id",
        "displayname",
        "productid",
        "lowestimate",
        "highestimate",
        parse_quote_time("currentdate").alias("currentdate"),
        "src_file",
        "n_copies",
    )


def dedup_lyft_quotes(raw: DataFrame) -> DataFrame:
    grouped = count_copies(with_plain_times(raw), LYFT_COLUMNS)
    return grouped.select(
        "request_id",
        "ridetype",
        "mincostcent",
        "maxcostcent",
        "primetimepercentage",
        parse_quote_time("currentdate").alias("currentdate"),
        "src_file",
        "n_copies",
    )


UBER_TRAINING_COLUMNS = [
    "request_id",
    "duration",
    "name",
    "surge_multiplier",
    "distance",
    "hour",
    "minute",
    "second",
    "cost",
]

LYFT_TRAINING_COLUMNS = [
    "request_id",
    "name",
    "duration",
    "distance",
    "primetime",
    "hour",
    "minute",
    "cost",
]


def uber_training_set(scanned: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature and label rows of the Uber model.

    Keeps every UberBLACK quote and the uberX quotes with both estimates
    above zero; `strict=True` applies the positive-estimate check to both
    products. Names match exactly. Rows with a null or NaN feature or label
    are dropped; a null request key is allowed. `keep` names further columns
    of the quotes to carry along.
    """
    name = F.col("displayname")
    positive = (F.col("lowestimate") > 0) & (F.col("highestimate") > 0)
    if strict:
        usable = name.isin("UberBLACK", "uberX") & positive
    else:
        usable = (name == "UberBLACK") | ((name == "uberX") & positive)
    rows = scanned.where(usable).select(
        "request_id",
        "duration",
        name.alias("name"),
        "surge_multiplier",
        "distance",
        "hour",
        "minute",
        "second",
        "cost",
        *keep,
    )
    return rows.na.drop(subset=UBER_TRAINING_COLUMNS[1:])


def lyft_training_set(scanned: DataFrame, include_second: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature and label rows of the Lyft model; every ride type is kept.

    The second of the collection time is not a feature unless
    `include_second` is set (see `LYFT_WITH_SECOND` in the model settings).
    `keep` names further columns of the quotes to carry along.
    """
    extra = ["second"] if include_second else []
    rows = scanned.select(
        "request_id",
        F.col("displayname").alias("name"),
        F.col("journeyduration").alias("duration"),
        F.col("distancemiles").alias("distance"),
        "primetime",
        "hour",
        "minute",
        *extra,
        "cost",
        *keep,
    )
    return rows.na.drop(subset=[c for c in rows.columns if c != "request_id" and c not in keep])


def quote_offers(uber_raw: DataFrame, lyft_raw: DataFrame) -> DataFrame:
    """Both services' distinct landed quotes in one shape.

    Columns: provider, request_id, product, cost (dollars), distance (miles),
    currentdate, surged (null when the surge state is unknown).
    """
    uber = scan_uber_quotes(distinct_rows(with_plain_times(uber_raw), UBER_COLUMNS)).select(
        F.lit("uber").alias("provider"),
        "request_id",
        F.col("displayname").alias("product"),
        "cost",
        F.col("distance").cast("double").alias("distance"),
        "currentdate",
        (F.col("surge_multiplier") > 1).alias("surged"),
    )
    lyft = scan_lyft_quotes(distinct_rows(with_plain_times(lyft_raw), LYFT_COLUMNS)).select(
        F.lit("lyft").alias("provider"),
        "request_id",
        F.col("displayname").alias("product"),
        "cost",
        F.col("distancemiles").cast("double").alias("distance"),
        "currentdate",
        (F.col("primetime") > 0).alias("surged"),
    )
    return uber.unionByName(lyft)


def landed_rows(uber_raw: DataFrame, lyft_raw: DataFrame) -> DataFrame:
    """All landed quote rows of both services, repeats included, with parsed time."""
    cols = ["request_id", "displayname", "currentdate", "src_file"]
    uber = uber_raw.select(F.lit("uber").alias("provider"), *cols)
    lyft = lyft_raw.select(F.lit("lyft").alias("provider"), *cols)
    return uber.unionByName(lyft).withColumn("currentdate", parse_quote_time("currentdate"))


def cheapest_quote_per_request(offers: DataFrame) -> DataFrame:
    """The cheapest product of each request across both services.

    A grouped min over (cost, provider, product) picks the winner with the
    stated tie order; no window is needed, and partial aggregation keeps a
    request with very many quotes from landing whole on one task.
    """
    priced = offers.where(F.col("request_id").isNotNull() & F.col("cost").isNotNull())
    best = F.min(F.struct("cost", "provider", "product"))
    return (
        priced.groupBy("request_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("offers"))
        .select(
            "request_id",
            F.col("_best.provider").alias("provider"),
            F.col("_best.product").alias("product"),
            F.col("_best.cost").alias("cost"),
            "offers",
        )
    )


def quote_price_summary(offers: DataFrame) -> DataFrame:
    """Count, mean, min and max cost and cost per mile by service, product and day."""
    priced = offers.where(F.col("cost").isNotNull())
    has_miles = F.col("distance") > 0
    return priced.groupBy(
        "provider", "product", F.to_date("currentdate").alias("quote_date")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cost").alias("mean_cost"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        (
            F.sum(F.when(has_miles, F.col("cost"))) / F.sum(F.when(has_miles, F.col("distance")))
        ).alias("cost_per_mile"),
    )


def cost_quantiles_by_product(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per service and product."""
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (
        offers.where(F.col("cost").isNotNull())
        .groupBy("provider", "product")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("provider", "product", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def surge_by_hour(offers: DataFrame) -> DataFrame:
    """How often surge (Uber) or primetime (Lyft) pricing applies per hour of day.

    `quotes` counts those whose surge state is known; the share is null if there are none.
    """
    return (
        offers.where(F.col("currentdate").isNotNull())
        .groupBy("provider", F.hour("currentdate").alias("hour"))
        .agg(F.count("surged").alias("quotes"), F.count_if("surged").alias("surged"))
        .withColumn("surged_share", F.try_divide("surged", "quotes"))
    )


def fare_by_distance_band(trips: DataFrame, offers: DataFrame) -> DataFrame:
    """Mean cost by provider, product and whole-mile band, taxi fares beside quotes."""
    taxi = trips.select(
        F.lit("taxi").alias("provider"),
        F.lit(None).cast("string").alias("product"),
        F.col("fare_amount").alias("cost"),
        F.col("trip_distance").alias("distance"),
    )
    quoted = offers.select("provider", "product", "cost", "distance")
    rows = taxi.unionByName(quoted).where(
        F.col("cost").isNotNull() & F.col("distance").isNotNull()
    )
    return rows.groupBy(
        "provider", "product", F.floor("distance").cast("int").alias("band")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("cost").alias("mean_cost"))


def quote_coverage_by_day(landed: DataFrame) -> DataFrame:
    """Quotes, distinct requests and distinct products per service and collection day."""
    return landed.groupBy("provider", F.to_date("currentdate").alias("quote_date")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("displayname").alias("products"),
    )


def distinct_requests_per_day(landed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct requests per service and day.

    A DataSketches HLL sketch per group (relative standard error about 0.8%
    at lg_k = 14): each task ships one small sketch per group, so a day with
    very many requests costs no more shuffle than a quiet one.
    """
    sketch = F.hll_sketch_agg(F.col("request_id"), lg_k)
    return landed.groupBy("provider", F.to_date("currentdate").alias("quote_date")).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_requests")
    )


def late_quote_rows(landed: DataFrame) -> DataFrame:
    """Rows collected on a day before the day folder of the file that brought them."""
    folder = F.regexp_extract("src_file", r"^[^/]+/(\d{4}-\d{2}-\d{2})/", 1)
    file_date = F.when(folder != "", folder.try_cast("date"))
    rows = landed.withColumn("file_date", file_date)
    return rows.where(F.to_date("currentdate") < F.col("file_date")).select(
        "provider",
        "src_file",
        "request_id",
        "currentdate",
        "file_date",
        F.datediff("file_date", F.to_date("currentdate")).alias("days_late"),
    )


def orphan_quotes(landed: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Landed rows without a request key, or whose key names no known request.

    The unknown keys are found first among the distinct landed keys (copies
    and hot keys collapse map-side), and the landed rows are then matched to
    that usually small set, which adaptive execution can broadcast once it
    has measured it; the landed rows are never shuffled by a hot key.
    """
    keys = landed.where(F.col("request_id").isNotNull()).select("request_id").distinct()
    unknown_keys = keys.join(request_ids, "request_id", "left_anti")
    unknown = landed.join(unknown_keys, "request_id", "left_semi").withColumn(
        "reason", F.lit("unknown_request")
    )
    missing = landed.where(F.col("request_id").isNull()).withColumn(
        "reason", F.lit("no_request_id")
    )
    cols = ["provider", "src_file", "request_id", F.col("displayname").alias("product"), "reason"]
    return missing.select(*cols).unionByName(unknown.select(*cols))


def uber_product_catalog(uber_raw: DataFrame) -> DataFrame:
    """Every Uber product id with its display names, quote count and time span."""
    t = parse_quote_time("currentdate")
    return uber_raw.groupBy("productid").agg(
        F.sort_array(F.collect_set("displayname")).alias("names"),
        F.count(F.lit(1)).alias("quotes"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
    )


def provider_price_gap(offers: DataFrame) -> DataFrame:
    """Cheapest Uber and cheapest Lyft cost of every request quoted by both.

    One grouped pass with conditional minimums: no self-join, and partial
    aggregation collapses each request's quotes before the shuffle.
    """
    priced = offers.where(F.col("request_id").isNotNull() & F.col("cost").isNotNull())
    per_request = priced.groupBy("request_id").agg(
        F.min(F.when(F.col("provider") == "uber", F.col("cost"))).alias("uber_cost"),
        F.min(F.when(F.col("provider") == "lyft", F.col("cost"))).alias("lyft_cost"),
    )
    return per_request.where(
        F.col("uber_cost").isNotNull() & F.col("lyft_cost").isNotNull()
    ).withColumn("gap", F.col("uber_cost") - F.col("lyft_cost"))
