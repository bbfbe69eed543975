"""Row-wise probability transforms over the three outcome columns (order A, D, H)."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast import CLASSES

CLIP_EPS = 1e-6
"""Probabilities are clipped to [CLIP_EPS, 1 - CLIP_EPS] before renormalising."""

LOG_EPS = 2.220446049250313e-16
"""Machine epsilon of a double: the floor applied to a probability before taking its log."""

SOFTMAX_FLOOR = 1e-4
FAIR_ODDS_MARGIN = 1.06
ODDS_RANGE = (1.15, 15.0)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [_c(c).isNull() for c in cols])


def clip_renormalize(cols, eps: float = CLIP_EPS) -> list[Column]:
    """Clip each probability to [eps, 1 - eps] and divide by the row sum; any null nulls the row."""
    clipped = [F.least(F.greatest(_c(c), F.lit(eps)), F.lit(1.0 - eps)) for c in cols]
    total = reduce(add, clipped)
    guard = any_null(cols)
    return [F.when(~guard, c / total) for c in clipped]


def top_probability(cols) -> Column:
    """Largest of the probabilities (null if any is null)."""
    return F.when(~any_null(cols), F.greatest(*[_c(c) for c in cols]))


def second_probability(a: Column, b: Column, c: Column) -> Column:
    """Second largest of three values, computed exactly as the median of three."""
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def argmax_index(cols) -> Column:
    """Index of the first column holding the row maximum (ties go to the earlier class)."""
    top = top_probability(cols)
    expr = F.lit(len(cols) - 1)
    for i in reversed(range(len(cols) - 1)):
        expr = F.when(_c(cols[i]) == top, F.lit(i)).otherwise(expr)
    return F.when(top.isNotNull(), expr)


def argmax_label(cols, classes=CLASSES) -> Column:
    top = top_probability(cols)
    expr = F.lit(classes[-1])
    for i in reversed(range(len(cols) - 1)):
        expr = F.when(_c(cols[i]) == top, F.lit(classes[i])).otherwise(expr)
    return F.when(top.isNotNull(), expr)


def floored_softmax(cols, floor: float = SOFTMAX_FLOOR) -> list[Column]:
    """Max-shifted softmax of raw scores, floored at ``floor`` and renormalised."""
    m = F.greatest(*[_c(c) for c in cols])
    e = [F.exp(_c(c) - m) for c in cols]
    z = reduce(add, e)
    q = [F.greatest(x / z, F.lit(floor)) for x in e]
    s = reduce(add, q)
    return [x / s for x in q]


def fair_odds(prob: Column | str, margin: float = FAIR_ODDS_MARGIN, lo: float = ODDS_RANGE[0],
              hi: float = ODDS_RANGE[1]) -> Column:
    """Decimal odds ``margin / p`` clipped to [lo, hi]; a probability of 0 prices at ``hi``."""
    p = _c(prob)
    return F.when(p == 0.0, F.lit(hi)).otherwise(
        F.least(F.greatest(F.try_divide(F.lit(margin), p), F.lit(lo)), F.lit(hi)))


def inverse(col: Column | str) -> Column:
    """1 / x with pandas semantics: 0 gives +inf, negatives pass through, NaN stays NaN, null stays null."""
    x = _c(col)
    return F.when(x == 0.0, F.lit(float("inf"))).otherwise(F.try_divide(F.lit(1.0), x))


def positive_inverse(col: Column | str) -> Column:
    """1 / x where x > 0, else null (NaN counts as not positive)."""
    x = _c(col)
    return F.when((x > 0.0) & ~F.isnan(x), F.try_divide(F.lit(1.0), x))


def nan_to_null(col: Column | str) -> Column:
    x = _c(col)
    return F.when(~F.isnan(x), x)
