import datetime as dt

from pyspark.sql import functions as F

T0 = dt.datetime(2016, 4, 20, 9, 0, 0)


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


# Made-up recorded answers for the tests.
EARLY = '{"prices":[{"display_name":"uberX","low_estimate":7.0,"high_estimate":9.0,"duration":600,"distance":2.0}]}'
LATER = '{"prices":[{"display_name":"uberX","low_estimate":8.0,"high_estimate":10.0,"duration":600,"distance":2.0}]}'
LYFT = '{"cost_estimates":[{"display_name":"Lyft","estimated_cost_cents_min":901,"estimated_cost_cents_max":1200,' \
       '"estimated_duration_seconds":700,"estimated_distance_miles":2.1}]}'


def test_tables_stream_from_a_file_or_a_folder(spark, tmp_path):
    from farelab.sources.tables import stream_table

    folder = tmp_path / "data"
    spark.range(5).selectExpr("id AS trip_id").write.parquet(str(folder / "taxi_trips.parquet"))
    spark.range(3).selectExpr("id AS query_id").coalesce(1).write.parquet(str(tmp_path / "tmp_single"))
    single = next((tmp_path / "tmp_single").glob("part-*.parquet"))
    single.rename(folder / "fare_queries.parquet")
    for name, expected in (("taxi_trips", 5), ("fare_queries", 3)):
        stream = stream_table(spark, str(folder), name, max_files=1)
        out, ck = str(tmp_path / f"out_{name}"), str(tmp_path / f"ck_{name}")
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start().awaitTermination()
        assert spark.read.parquet(out).count() == expected
