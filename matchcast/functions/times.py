"""Time helpers for UTC wall-clock (timestamp without time zone) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, built from text so no session time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (both wall-clock timestamps), as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)
