"""Property tests of the parsing functions against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelab.functions import leading_int, parse_quote_time, parse_wallclock

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2037, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(instants, min_size=1, max_size=40), st.sampled_from(["", " ", "  "]), st.sampled_from(["EST", "EDT", "UTC"]))
def test_both_time_forms_give_the_printed_wall_clock(spark, times, pad, zone):
    texts = []
    for t in times:
        texts.append(pad + t.strftime("%Y-%m-%d %H:%M:%S") + pad)
        texts.append(f"{DAYS[t.weekday()]} {MONTHS[t.month - 1]} {t.day:02d} {t:%H:%M:%S} {zone} {t.year}")
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_quote_time("s")).collect()]
    assert got == [t for t in times for _ in range(2)]
    strict = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert strict[0::2] == times and all(v is None for v in strict[1::2])


def _leading_int(text):
    if text is None:
        return None
    m = re.match(r"[0-9]+", text)
    if not m:
        return None
    value = int(m.group(0))
    return value if value < 2**31 else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.%+- na/", max_size=12)), min_size=1, max_size=50))
def test_leading_digits_rule(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(leading_int("s")).collect()]
    assert got == [_leading_int(s) for s in texts]
