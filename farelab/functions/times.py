"""Wall-clock time handling.

Trip and quote times are zone-less wall-clock texts. They are parsed to
TIMESTAMP_NTZ and only handled with functions that ignore the session time
zone (casts, field extraction, make_timestamp_ntz), so a job gives the same
answer whatever zone the session runs in, also across daylight-saving gaps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, optionally followed by a fraction of a second.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# English weekday and month abbreviations of the legacy form
# "EEE MMM dd HH:mm:ss zzz yyyy", e.g. "Thu Jan 01 10:02:33 EST 2015".
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LEGACY_PATTERN = (
    r"^(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") (\d{2}) "
    r"(\d{2}:\d{2}:\d{2}) \S+ (\d{4})$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.fraction]` (after trimming) to TIMESTAMP_NTZ.

    Anything else, including impossible calendar values such as
    `2015-01-32 25:61:00`, gives null instead of failing the job.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(WALLCLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def _parse_legacy(text) -> Column:
    """Parse the legacy `EEE MMM dd HH:mm:ss zzz yyyy` form, keeping the printed
    wall clock; the zone text is dropped, not applied."""
    t = F.trim(_col(text))
    month_number = F.create_map(
        *[item for i, name in enumerate(MONTHS) for item in (F.lit(name), F.lit(i + 1))]
    )
    iso = F.format_string(
        "%s-%02d-%s %s",
        F.regexp_extract(t, LEGACY_PATTERN, 5),
        F.element_at(month_number, F.regexp_extract(t, LEGACY_PATTERN, 2)),
        F.regexp_extract(t, LEGACY_PATTERN, 3),
        F.regexp_extract(t, LEGACY_PATTERN, 4),
    )
    return F.when(t.rlike(LEGACY_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_quote_time(text) -> Column:
    """Parse either the standard form or the legacy form with English names."""
    return F.coalesce(parse_wallclock(text), _parse_legacy(text))


def to_wallclock(value) -> Column:
    """A literal wall-clock instant (text or datetime) as TIMESTAMP_NTZ."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_bucket(t) -> Column:
    """Truncate a TIMESTAMP_NTZ to its calendar hour."""
    t = _col(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def seconds_of_day(t) -> Column:
    """Whole seconds since midnight: hour*3600 + minute*60 + second."""
    t = _col(t)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def at_time_of_day(day, time_of_day) -> Column:
    """The date of `day` at the time of day of `time_of_day`, whole seconds."""
    day, time_of_day = _col(day), _col(time_of_day)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.hour(time_of_day),
        F.minute(time_of_day),
        F.second(time_of_day),
    )


def days_between(later, earlier) -> Column:
    """Whole calendar days from the date of `earlier` to the date of `later`."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))
