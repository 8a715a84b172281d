"""Quote files of every layout, and the way from the collector's files to the quote table.

All quotes and answers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelab.ml.metrics import regression_metrics
from farelab.operators.quotes import dedup_lyft_quotes, surge_by_hour
from farelab.sources.catalog import analyze_table, register_external_table
from farelab.sources.column_stats import distinct_sketch
from farelab.sources.tables import LYFT_COLUMNS

TIME = "2016-04-19 00:23:21"
UBER = ["uberX, \"pool\"", 9.0, 7.0, 5.0, 283, "uberX", "id-1", 1.5, "USD", 2.5]


def _write(folder, name: str, *lines: str) -> str:
    target = folder / "uber" / "2016-04-19"
    target.mkdir(parents=True, exist_ok=True)
    (target / name).write_text("\r\n".join(lines) + "\r\n")
    return str(folder)


def test_one_instant_in_two_notations_is_one_quote(spark):
    times = [TIME, "Tue Apr 19 00:23:21 EDT 2016", "", None]
    rows = [(1, "lyft", "Lyft", "USD", 1, 2, 3, 4.0, None, None, t, "f") for t in times]
    kinds = "long string string string int int int float string string string string".split()
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(LYFT_COLUMNS, kinds)))
    assert sorted(r.n_copies for r in dedup_lyft_quotes(raw).collect()) == [2, 2]


def test_hours_without_a_known_surge_state_stay(spark):
    rows = [("uber", dt.datetime(2016, 4, 19, 3), None)]
    offers = spark.createDataFrame(rows, "provider string, currentdate timestamp_ntz, surged boolean")
    assert [tuple(r) for r in surge_by_hour(offers).collect()] == [("uber", 3, 0, 0, None)]


def test_statistics_stay_with_an_unchanged_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("",), ("N",), ("Y",)], "flag string").write.parquet(path)
    name = register_external_table(spark, "farelab_test_statistics", path)
    analyze_table(spark, name)
    register_external_table(spark, name, path)
    entry = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert "3 rows" in entry["Statistics"]
    table = spark.table(name)
    assert table.select(F.hll_sketch_estimate(distinct_sketch(table.flag, "string"))).first()[0] == 3
    spark.sql(f"DROP TABLE {name}")


def test_metrics_of_a_single_row(spark):
    frame = spark.createDataFrame([(1.0, 2.0)], "label double, prediction double")
    row = regression_metrics(frame).first()
    assert row.r2 is None and row.rmse == 1
