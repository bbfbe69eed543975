"""Predictions tables: restoring label columns from class indexes, and turning them into picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.functions.labels import class_at
from matchcast.functions.picks import DRAW_MARGIN, MIN_CONF, draw_rule_pick
from matchcast.functions.probability import argmax_label


def classes_from_columns(df: DataFrame, prefix: str = "proba_") -> tuple[str, ...]:
    """Class list read from probability column names (``proba_<class>``), sorted; A, D, H if none."""
    found = sorted(c[len(prefix):] for c in df.columns if c.startswith(prefix))
    return tuple(found) or CLASSES


def ensure_labels(pred: DataFrame, classes: tuple[str, ...] | None = None) -> DataFrame:
    """Add missing ``y_true_label`` / ``y_pred_label`` columns from class indexes.

    The truth label needs ``y_true``; without it the table cannot be labelled and an error is
    raised.  The predicted label comes from ``y_pred`` or, when that is absent too, from the
    first class with the largest ``proba_<class>``.  Null or out-of-range indexes give null.
    """
    classes = tuple(classes or classes_from_columns(pred))
    out = pred
    if "y_true_label" not in out.columns:
        if "y_true" not in out.columns:
            raise ValueError("predictions have neither y_true_label nor y_true")
        out = out.withColumn("y_true_label", class_at(F.col("y_true"), classes))
    if "y_pred_label" not in out.columns:
        if "y_pred" in out.columns:
            out = out.withColumn("y_pred_label", class_at(F.col("y_pred"), classes))
        else:
            out = out.withColumn("y_pred_label", argmax_label([F.col(f"proba_{c}") for c in classes], classes))
    return out


def with_draw_rule(df: DataFrame, probs=("p_A", "p_D", "p_H"), min_conf: float = MIN_CONF,
                   margin: float = DRAW_MARGIN) -> DataFrame:
    """Add pick_label and pick_conf from the draw rule."""
    label, conf = draw_rule_pick(*[F.col(c) for c in probs], min_conf=min_conf, margin=margin)
    return df.withColumn("pick_label", label).withColumn("pick_conf", conf)
