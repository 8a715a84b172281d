"""Approximate jobs against exact answers computed in DuckDB, within their stated tolerance."""

from __future__ import annotations

import math

import duckdb

from farelab.plans import trips
from farelab.plans.sql import expected_sql


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("taxi_trips", "uber_quotes", "lyft_quotes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(sorted_values, value, q) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_fare_quantiles_have_ranks_near_target(spark, sf001):
    sql = expected_sql()["hourly_fare_profile"].split("SELECT CAST(hour(journey_start_time)")[0]
    rows = _duck(sf001, sql + "SELECT CAST(hour(journey_start_time) AS INTEGER), fare_amount FROM valid_one")
    by_hour = {}
    for h, fare in rows:
        by_hour.setdefault(h, []).append(fare)
    got = {r["hour"]: r for r in trips.fare_quantiles_by_hour(spark, sf001).collect()}
    assert set(got) == set(by_hour)
    for h, fares in by_hour.items():
        fares.sort()
        assert got[h]["trips"] == len(fares)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(fares, got[h][col], q), (h, col)


def test_table_stats_exact_fields_and_close_distinct_counts(spark, sf001):
    got = {r["column_name"]: r for r in trips.trip_table_stats(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{sf001}/taxi_trips.parquet')")
    total = con.execute("SELECT count(*) FROM t").fetchall()[0][0]
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE t)").fetchall())
    for col, kind in types.items():
        r = got[col]
        nulls, distinct = con.execute(f'SELECT count(*) - count("{col}"), count(DISTINCT "{col}") FROM t').fetchall()[0]
        assert r["row_count"] == total and r["null_count"] == nulls
        assert abs(r["distinct_count"] - distinct) <= 0.05 * distinct
        if kind == "VARCHAR":
            assert r["data_type"] == "string"
            assert r["max_length"] == con.execute(f'SELECT max(length("{col}")) FROM t').fetchall()[0][0]
        else:
            lo, hi, nans = con.execute(
                f'SELECT min("{col}"), max("{col}"), count(*) FILTER (WHERE isnan(CAST("{col}" AS DOUBLE))) FROM t'
            ).fetchall()[0]
            assert r["min_value"] == lo
            if nans:  # NaN sorts above every number
                assert math.isnan(r["max_value"])
            else:
                assert r["max_value"] == hi
