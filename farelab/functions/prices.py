"""Price and percentage columns of the quote data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_int(text) -> Column:
    """The run of ASCII digits at the very start of a text, as INT.

    `25%` gives 25 and `12.5%` gives 12; `+25%`, empty text and null give null.
    """
    digits = F.regexp_extract(_col(text), r"^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def estimate_midpoint(low, high) -> Column:
    """(low + high) / 2 as DOUBLE; null when either is null."""
    return (_col(low).cast("double") + _col(high).cast("double")) / 2


def cents_midpoint(low_cents, high_cents) -> Column:
    """Midpoint of two cent amounts in dollars: (low + high) / 200 as DOUBLE."""
    return (_col(low_cents).cast("double") + _col(high_cents).cast("double")) / 200
