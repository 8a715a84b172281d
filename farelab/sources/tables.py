"""The six raw tables of the ride-fare application, read from a data folder.

Each table is one Parquet file or folder `<data_dir>/<name>.parquet`. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAXI_TRIPS = "taxi_trips"
TRIP_REQUESTS = "trip_requests"
QUOTE_RESPONSES = "quote_responses"
UBER_QUOTES = "uber_quotes"
LYFT_QUOTES = "lyft_quotes"
FARE_QUERIES = "fare_queries"

# Columns of the landed quote tables, in table order.
UBER_COLUMNS = [
    "request_id",
    "localizeddisplayname",
    "highestimate",
    "lowestimate",
    "minimumfare",
    "duration",
    "displayname",
    "productid",
    "surge_multiplier",
    "currencycode",
    "distance",
    "currentdate",
    "src_file",
]

LYFT_COLUMNS = [
    "request_id",
    "ridetype",
    "displayname",
    "currency",
    "mincostcent",
    "maxcostcent",
    "journeyduration",
    "distancemiles",
    "primetimeconfirmationtoken",
    "primetimepercentage",
    "currentdate",
    "src_file",
]

TABLES = (TAXI_TRIPS, TRIP_REQUESTS, QUOTE_RESPONSES, UBER_QUOTES, LYFT_QUOTES, FARE_QUERIES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream of its files.

    The path is given as a one-match glob, which the file source accepts both
    for a single Parquet file and for a folder of part files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
