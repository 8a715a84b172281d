import datetime as dt

from pyspark.sql import functions as F

from farelab.functions import (
    at_time_of_day,
    cents_midpoint,
    estimate_midpoint,
    hour_bucket,
    leading_int,
    parse_quote_time,
    parse_wallclock,
    seconds_of_day,
)


def test_wallclock_parsing_is_strict_and_lenient_on_spaces(spark):
    texts = [
        "2015-01-01 10:02:33",
        " 2015-01-01 10:02:33.000 ",
        "2015-01-32 25:61:00",
        "n/a",
        "",
        None,
        "2015-1-1 1:2:3",
        "2015-01-01",
        "2015-01-01T10:02:33",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got[:2] == [dt.datetime(2015, 1, 1, 10, 2, 33)] * 2
    assert got[2:] == [None] * 7


def test_legacy_form_keeps_printed_wall_clock(spark):
    df = spark.createDataFrame(
        [("Wed Jul 10 08:05:09 EDT 2024",), ("Thu Jan 01 10:02:33 EST 2015",), ("Foo Jul 10 08:05:09 EDT 2024",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_quote_time("s")).collect()]
    assert got == [dt.datetime(2024, 7, 10, 8, 5, 9), dt.datetime(2015, 1, 1, 10, 2, 33), None]
    hours = [r[0] for r in df.select(F.hour(parse_quote_time("s"))).collect()]
    assert hours[:2] == [8, 10]


def test_percentages_take_leading_digits(spark):
    df = spark.createDataFrame([("25%",), ("12.5%",), ("+25%",), ("",), (None,), ("n/a",)], "p string")
    assert [r[0] for r in df.select(leading_int("p")).collect()] == [25, 12, None, None, None, None]


def test_midpoints_are_doubles(spark):
    df = spark.createDataFrame([(901, 1200, 9.0, 12.5)], "lo int, hi int, l float, h float")
    row = df.select(cents_midpoint("lo", "hi"), estimate_midpoint("l", "h")).first()
    assert row[0] == 10.505
    assert row[1] == 10.75


def test_time_of_day_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2015-03-08 02:30:15", "2016-04-18 00:00:00")], "a string, b string")
        row = df.select(
            hour_bucket(parse_wallclock("a")),
            seconds_of_day(parse_wallclock("a")),
            at_time_of_day(parse_wallclock("b"), parse_wallclock("a")),
        ).first()
        assert row[0] == dt.datetime(2015, 3, 8, 2, 0)
        assert row[1] == 2 * 3600 + 30 * 60 + 15
        assert row[2] == dt.datetime(2016, 4, 18, 2, 30, 15)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
