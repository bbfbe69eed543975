"""Outcome label cleaning and class-index mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast import CLASSES

MISSING_LABEL_TOKENS = ("", "nan", "NaN", "None")
"""Exact tokens (after stripping) that the label cleaning turns into null; 'none' is not one of them."""

SELECTION_OF_CLASS = {"H": "1", "D": "X", "A": "2"}
"""1X2 selection for each outcome class: 1 home win, X draw, 2 away win."""


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def normalize_outcome(col: Column | str) -> Column:
    """Strip, null the missing-value tokens, then upper-case: ' h ' -> 'H', 'none' -> 'NONE'."""
    s = strip_ws(col)
    return F.when(s.isin(*MISSING_LABEL_TOKENS), F.lit(None).cast("string")).otherwise(F.upper(s))


def truth_label(col: Column | str) -> Column:
    """The label used for scoring: stripped and upper-cased, kept only when it is a known class."""
    s = F.upper(strip_ws(col))
    return F.when(s.isin(*CLASSES), s)


def class_index(label: Column, classes=CLASSES) -> Column:
    """Index of a label in the class list, null when it is not listed."""
    expr = F.lit(None).cast("int")
    for i, c in reversed(list(enumerate(classes))):
        expr = F.when(label == F.lit(c), F.lit(i)).otherwise(expr)
    return expr


def class_at(index: Column, classes=CLASSES) -> Column:
    """Class label at an index, null for a null or out-of-range index."""
    expr = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(classes))):
        expr = F.when(index == F.lit(i), F.lit(c)).otherwise(expr)
    return expr
