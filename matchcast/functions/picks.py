"""Decision rules that turn outcome probabilities into picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions.probability import second_probability

MIN_CONF = 0.54
DRAW_MARGIN = 0.10


def draw_rule_pick(p_a: Column, p_d: Column, p_h: Column, min_conf: float = MIN_CONF,
                   margin: float = DRAW_MARGIN) -> tuple[Column, Column]:
    """The draw rule: favour a draw when home and away are close, or when no class is confident.

    Picks D if ``|pH - pA| <= m`` and (``pD >= max(pA, pH) - m`` or ``pD >= 0.33 - m/2``), or if
    ``top < min_conf`` and ``top - second <= 0.75 m``; otherwise the first class with the largest
    probability.  Returns (pick_label, pick_conf).
    """
    m = F.lit(float(margin))
    top = F.greatest(p_a, p_d, p_h)
    second = second_probability(p_a, p_d, p_h)
    close = F.abs(p_h - p_a) <= m
    draw_strong = (p_d >= F.greatest(p_a, p_h) - m) | (p_d >= F.lit(0.33) - m / F.lit(2.0))
    unsure = (top < F.lit(float(min_conf))) & ((top - second) <= F.lit(0.75) * m)
    label = (F.when((close & draw_strong) | unsure, F.lit("D"))
             .when(p_a == top, F.lit("A")).when(p_d == top, F.lit("D")).otherwise(F.lit("H")))
    conf = F.when(label == "A", p_a).when(label == "D", p_d).otherwise(p_h)
    return label, conf


def threshold_pick(p_a: Column, p_d: Column, p_h: Column, min_conf: float = MIN_CONF,
                   margin: float = DRAW_MARGIN) -> Column:
    """Alternative rule: D unless the top class is confident and clear of the second.

    Exact ties for the top class (possible only at ``margin = 0``) go to the last class.
    """
    top = F.greatest(p_a, p_d, p_h)
    second = second_probability(p_a, p_d, p_h)
    return (F.when((top < F.lit(float(min_conf))) | ((top - second) < F.lit(float(margin))), F.lit("D"))
            .when(p_h == top, F.lit("H")).when(p_d == top, F.lit("D")).otherwise(F.lit("A")))
