"""Column functions shared by the batch and streaming jobs."""

from farelab.functions.prices import cents_midpoint, estimate_midpoint, leading_int
from farelab.functions.times import (
    at_time_of_day,
    days_between,
    hour_bucket,
    parse_quote_time,
    parse_wallclock,
    seconds_of_day,
    to_wallclock,
)

__all__ = [
    "at_time_of_day",
    "cents_midpoint",
    "days_between",
    "estimate_midpoint",
    "hour_bucket",
    "leading_int",
    "parse_quote_time",
    "parse_wallclock",
    "seconds_of_day",
    "to_wallclock",
]
