"""Parsing of text feeds: match keys and numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions.labels import strip_ws

_INTEGRAL_KEY = r"^([+-]?[0-9]+)(\.0*)?$"


def coerce_key(col: Column | str) -> Column:
    """Parse a text key into a nullable BIGINT.

    Accepts an optionally signed run of digits, optionally followed by a point and zeros
    ('123', ' 123 ', '123.0').  Digits are read exactly (no trip through floating point);
    fractional keys, words, empty text and values outside the 64-bit range become null.
    """
    s = strip_ws(col)
    return F.when(s.rlike(_INTEGRAL_KEY), F.regexp_extract(s, _INTEGRAL_KEY, 1).try_cast("bigint"))


def coerce_number(col: Column | str) -> Column:
    """Parse text into a finite double; junk, 'NA', '--', empty text and non-finite values become null."""
    s = strip_ws(col)
    d = s.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    # only plain decimal or exponent forms count as numbers ('Infinity', 'NaN' and the like do not)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") & finite, d)
