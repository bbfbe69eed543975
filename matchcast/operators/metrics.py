"""Forecast evaluation: accuracy, log loss, Brier scores, calibration error, confusion and F1.

Every metric takes optional grouping columns, so one pass evaluates all models, leagues or
seasons.  Calibration error is computed in a single aggregation: per group, one conditional
sum of (correct - confidence) per confidence bin, so the whole evaluation is one shuffle of
fixed-width partial aggregates regardless of data size.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.functions.probability import LOG_EPS, argmax_label, top_probability

N_BINS = 15


def confidence_bin(conf: Column, n_bins: int = N_BINS) -> Column:
    """Bin of a confidence: the number of edges i/n_bins (i = 1..n_bins-1) that are <= conf.

    Counting edges (each computed as ``i * (1.0 / n_bins)``) keeps values that sit on an edge in
    the bin above it, and puts conf = 1 in the last bin.
    """
    step = 1.0 / n_bins
    return reduce(add, [F.when(conf >= F.lit(i * step), F.lit(1)).otherwise(F.lit(0)) for i in range(1, n_bins)])


def with_prediction(df: DataFrame, probs=("p_A", "p_D", "p_H"), truth: str = "truth", classes=CLASSES,
                    n_bins: int = N_BINS) -> DataFrame:
    """Add pred, conf, correct, p_true, log_loss_row, brier_row and bin to a scored table."""
    pc = [F.col(c) for c in probs]
    conf = top_probability(pc)
    pred = argmax_label(pc, classes)
    t = F.col(truth)
    p_true = reduce(lambda acc, ic: F.when(t == F.lit(ic[1]), pc[ic[0]]).otherwise(acc),
                    reversed(list(enumerate(classes))), F.lit(None).cast("double"))
    brier = reduce(add, [F.pow(pc[i] - F.when(t == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)), 2)
                         for i, c in enumerate(classes)])
    return df.select(
        "*",
        pred.alias("pred"),
        conf.alias("conf"),
        F.when(pred == t, F.lit(1)).otherwise(F.lit(0)).alias("correct"),
        p_true.alias("p_true"),
        (-F.log(F.greatest(p_true, F.lit(LOG_EPS)))).alias("log_loss_row"),
        brier.alias("brier_row"),
        confidence_bin(conf, n_bins).alias("bin"),
    )


def calibration_summary(pred: DataFrame, by: list[str], n_bins: int = N_BINS, n_classes: int = len(CLASSES),
                        with_open: bool = False) -> DataFrame:
    """Per group: n, n_correct, accuracy, log_loss, brier_sum, brier_mean, ece (and ece_open).

    ``pred`` comes from :func:`with_prediction`.  ece uses the closed last bin (conf = 1 falls in
    it); ece_open leaves rows with conf = 1 out of every bin but keeps them in n.
    """
    diff = F.col("correct") - F.col("conf")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("correct").alias("n_correct"),
            F.sum("log_loss_row").alias("_ll"), F.sum("brier_row").alias("_br")]
    aggs += [F.sum(F.when(F.col("bin") == b, diff)).alias(f"_d{b}") for b in range(n_bins)]
    if with_open:
        aggs += [F.sum(F.when((F.col("bin") == b) & (F.col("conf") < 1.0), diff)).alias(f"_o{b}")
                 for b in range(n_bins)]
    g = pred.groupBy(*by).agg(*aggs)
    n = F.col("n").cast("double")
    ece = reduce(add, [F.coalesce(F.abs(F.col(f"_d{b}")), F.lit(0.0)) for b in range(n_bins)]) / n
    out = [*by, "n", F.col("n_correct").cast("bigint").alias("n_correct"), (F.col("n_correct") / n).alias("accuracy"),
           (F.col("_ll") / n).alias("log_loss"), (F.col("_br") / n).alias("brier_sum"),
           (F.col("_br") / n / F.lit(float(n_classes))).alias("brier_mean"), ece.alias("ece")]
    if with_open:
        out.append((reduce(add, [F.coalesce(F.abs(F.col(f"_o{b}")), F.lit(0.0)) for b in range(n_bins)]) / n)
                   .alias("ece_open"))
    return g.select(*out)


def reliability(pred: DataFrame, by: list[str], n_bins: int = N_BINS) -> DataFrame:
    """Per group and non-empty bin: bin_index, range label 'lo-hi', count, mean confidence, accuracy."""
    g = pred.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"), F.avg("conf").alias("confidence"),
                                     F.avg("correct").alias("accuracy"))
    lo = F.format_number(F.col("bin") / F.lit(float(n_bins)), 2)
    hi = F.format_number((F.col("bin") + 1) / F.lit(float(n_bins)), 2)
    return g.select(*by, F.col("bin").cast("int").alias("bin_index"), F.concat(lo, F.lit("-"), hi).alias("bin"),
                    "count", "confidence", "accuracy")


def confusion_counts(pred: DataFrame, by: list[str], truth: str = "truth", predicted: str = "pred",
                     classes=CLASSES) -> DataFrame:
    """One row per group with a count column ``n_<true>_<pred>`` for every pair of classes."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for t in classes:
        for p in classes:
            aggs.append(F.count_if((F.col(truth) == t) & (F.col(predicted) == p)).alias(f"n_{t}_{p}"))
    return pred.groupBy(*by).agg(*aggs)


def confusion_long(counts: DataFrame, by: list[str], classes=CLASSES) -> DataFrame:
    """Unpivot :func:`confusion_counts` into one row per (true_label, pred_label), zeros included."""
    cells = [F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("pred_label"), F.col(f"n_{t}_{p}").alias("n"))
             for t in classes for p in classes]
    return counts.select(*by, F.inline(F.array(*cells)))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_report(counts: DataFrame, by: list[str], classes=CLASSES) -> DataFrame:
    """Per group: precision, recall, F1 and support per class plus 'macro avg' and 'weighted avg' rows.

    0/0 is 0.  Support of the averages is the group's row count.
    """
    rows, precs, recs, f1s, sups = [], [], [], [], []
    for c in classes:
        tp = F.col(f"n_{c}_{c}").cast("double")
        pred_c = reduce(add, [F.col(f"n_{t}_{c}") for t in classes]).cast("double")
        true_c = reduce(add, [F.col(f"n_{c}_{p}") for p in classes])
        prec = _safe_ratio(tp, pred_c)
        rec = _safe_ratio(tp, true_c.cast("double"))
        f1 = _safe_ratio(F.lit(2.0) * prec * rec, prec + rec)
        precs.append(prec), recs.append(rec), f1s.append(f1), sups.append(true_c)
        rows.append(F.struct(F.lit(c).alias("row_label"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), true_c.cast("bigint").alias("support")))
    k = float(len(classes))
    n = F.col("n").cast("double")
    rows.append(F.struct(F.lit("macro avg").alias("row_label"), (reduce(add, precs) / k).alias("precision"),
                         (reduce(add, recs) / k).alias("recall"), (reduce(add, f1s) / k).alias("f1"),
                         F.col("n").cast("bigint").alias("support")))

    def weighted(vals):
        return _safe_ratio(reduce(add, [v * s for v, s in zip(vals, sups)]), n)

    rows.append(F.struct(F.lit("weighted avg").alias("row_label"), weighted(precs).alias("precision"),
                         weighted(recs).alias("recall"), weighted(f1s).alias("f1"),
                         F.col("n").cast("bigint").alias("support")))
    return counts.select(*by, F.inline(F.array(*rows)))


def macro_f1(counts: DataFrame, by: list[str], classes=CLASSES) -> DataFrame:
    """Plain mean of per-class F1 over the listed classes (a class never present nor predicted adds 0)."""
    rep = class_report(counts, by, classes)
    return rep.where(F.col("row_label") == "macro avg").select(*by, F.col("f1").alias("macro_f1"))


def argmax_cols(cols) -> Column:
    """Index of the first of ``cols`` holding the row maximum."""
    from matchcast.functions.probability import argmax_index
    return argmax_index(list(cols)).cast("int")


def argmax_label_cols(cols, classes=CLASSES) -> Column:
    return argmax_label([F.col(c) for c in cols], classes)
