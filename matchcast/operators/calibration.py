"""Probability calibration: isotonic maps (pool adjacent violators) and Platt sigmoids, per group.

Isotonic fits run per (group, class) in ``applyInPandas`` on rows already aggregated by score in
Spark, so a task holds one row per distinct score rather than the raw rows; ``score_decimals``
rounds scores first to bound that further.  Maps are applied with ``mapInPandas`` (rows are
streamed; only the fitted knots travel with the task).  Platt sigmoids are two-parameter
logistic fits done by the grouped Newton solver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.operators.glm import fit_softmax

try:
    from pyspark import cloudpickle

    # the grouped fits below run in Python workers, which may not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def pool_adjacent_violators(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit of ``y`` (already ordered by score) with weights ``w``."""
    means, weights, sizes = [], [], []
    for yi, wi in zip(y, w):
        means.append(float(yi)), weights.append(float(wi)), sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, w2, s2 = means.pop(), weights.pop(), sizes.pop()
            m1, w1, s1 = means.pop(), weights.pop(), sizes.pop()
            wt = w1 + w2
            means.append((m1 * w1 + m2 * w2) / wt), weights.append(wt), sizes.append(s1 + s2)
    return np.repeat(means, sizes)


def _pav_blocks(x: np.ndarray, tw: np.ndarray, w: np.ndarray):
    """PAV over points ordered by x; returns blocks (x_lo, x_hi, sum of weighted targets, weight)."""
    lo, hi, sums, weights = [], [], [], []
    for xi, ti, wi in zip(x, tw, w):
        lo.append(xi), hi.append(xi), sums.append(ti), weights.append(wi)
        while len(sums) > 1 and sums[-2] / weights[-2] > sums[-1] / weights[-1]:
            s2, w2, h2 = sums.pop(), weights.pop(), hi.pop()
            lo.pop()
            sums[-1] += s2
            weights[-1] += w2
            hi[-1] = h2
    return lo, hi, sums, weights


def isotonic_maps(df: DataFrame, group_cols: list[str], score_col: str, target_col: str,
                  weight_col: str | None = None, score_decimals: int | None = None) -> dict:
    """Fit a monotone map score -> target per group; returns {group key: (knots x, fitted y)}.

    Equal scores share one fitted value (they are pooled first, by a Spark aggregation).  The fit has
    two phases: the pooled points are range-partitioned by (group, score) and pool-adjacent-violators
    runs inside each partition; then one merge per group runs the same algorithm over those blocks
    only, which gives the same solution as a single pass over all points.
    """
    s = F.col(score_col) if score_decimals is None else F.round(score_col, score_decimals)
    w = F.col(weight_col) if weight_col else F.lit(1.0)
    pooled = (df.select(*group_cols, s.alias("x"), F.col(target_col).cast("double").alias("t"), w.alias("w"))
              .groupBy(*group_cols, "x").agg(F.sum(F.col("t") * F.col("w")).alias("tw"), F.sum("w").alias("w")))
    gtypes = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_cols]
    block_schema = ", ".join(gtypes + ["x_lo double", "x_hi double", "tw double", "w double"])

    def local_blocks(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values([*group_cols, "x"])
        out = []
        for key, g in pdf.groupby(group_cols, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            lo, hi, sums, weights = _pav_blocks(g["x"].to_numpy(float), g["tw"].to_numpy(float), g["w"].to_numpy(float))
            out.append(pd.DataFrame({**{c: [v] * len(lo) for c, v in zip(group_cols, key)},
                                     "x_lo": lo, "x_hi": hi, "tw": sums, "w": weights}))
        if out:
            yield pd.concat(out)

    n_parts = max(1, pooled.sparkSession.sparkContext.defaultParallelism)
    blocks = (pooled.repartitionByRange(n_parts, *group_cols, "x").sortWithinPartitions(*group_cols, "x")
              .mapInPandas(local_blocks, block_schema))
    map_schema = ", ".join(gtypes + ["x array<double>", "y array<double>"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x_lo")
        lo, hi, sums, weights = _pav_blocks(pdf["x_lo"].to_numpy(float), pdf["tw"].to_numpy(float),
                                            pdf["w"].to_numpy(float))
        his = _pav_hi(pdf["x_lo"].to_numpy(float), pdf["x_hi"].to_numpy(float), lo, hi)
        xs, ys = [], []
        for a, b, t, wt in zip(lo, his, sums, weights):
            xs.append(a), ys.append(t / wt)
            if b > a:
                xs.append(b), ys.append(t / wt)
        row = {g: [pdf[g].iloc[0]] for g in group_cols}
        row["x"], row["y"] = [xs], [ys]
        return pd.DataFrame(row)

    maps = blocks.groupBy(*group_cols).applyInPandas(merge, map_schema).collect()
    return {tuple(r[g] for g in group_cols): (np.array(r["x"]), np.array(r["y"])) for r in maps}


def _pav_hi(block_lo: np.ndarray, block_hi: np.ndarray, merged_lo, merged_hi_lo) -> list:
    """Upper score of each merged block: the x_hi of the last input block it absorbed.

    ``merged_hi_lo`` holds the x_lo of each merged block's last input block (what the PAV pass over
    block starts reports); map it back to that input block's x_hi.
    """
    hi_of = dict(zip(block_lo.tolist(), block_hi.tolist()))
    return [hi_of[v] for v in merged_hi_lo]


def apply_maps(df: DataFrame, maps: dict, group_cols: list[str], class_scores: dict[str, str],
               out_prefix: str = "cal_", class_col_in_key: bool = True) -> DataFrame:
    """Map each class score through its group's isotonic map (linear between knots, constant beyond
    the ends), then divide the row by its sum; an all-zero row becomes uniform."""
    out_cols = [f"{out_prefix}{c}" for c in class_scores]
    schema = df.schema
    from pyspark.sql import types as T
    out_schema = T.StructType(schema.fields + [T.StructField(c, T.DoubleType(), True) for c in out_cols])
    classes = list(class_scores)

    def run(batches):
        for pdf in batches:
            vals = np.full((len(pdf), len(classes)), np.nan)
            if group_cols:
                key_frame = pdf[group_cols]
                groups = key_frame.groupby(group_cols, sort=False).indices
            else:
                groups = {(): np.arange(len(pdf))}
            for key, rows in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                for ci, c in enumerate(classes):
                    mk = tuple(key) + ((c,) if class_col_in_key else ())
                    if mk in maps:
                        xk, yk = maps[mk]
                        vals[rows, ci] = np.interp(pdf[class_scores[c]].to_numpy(dtype=float)[rows], xk, yk)
            tot = vals.sum(axis=1, keepdims=True)
            uniform = np.full_like(vals, 1.0 / len(classes))
            norm = np.where(tot > 0, vals / np.where(tot > 0, tot, 1.0), uniform)
            for ci, c in enumerate(out_cols):
                pdf[c] = norm[:, ci]
            yield pdf

    return df.mapInPandas(run, out_schema)


def platt_targets(df: DataFrame, group_cols: list[str], positive: F.Column) -> DataFrame:
    """Add Platt's smoothed targets: (N+ + 1)/(N+ + 2) for positives, 1/(N- + 2) for negatives."""
    counts = df.groupBy(*group_cols).agg(F.count_if(positive).alias("_np"), F.count_if(~positive).alias("_nn"))
    j = df.join(F.broadcast(counts), group_cols)
    t = F.when(positive, (F.col("_np") + 1.0) / (F.col("_np") + 2.0)).otherwise(1.0 / (F.col("_nn") + 2.0))
    return j.withColumn("_t1", t).withColumn("_t0", 1.0 - F.col("_t1")).drop("_np", "_nn")


def fit_platt(df: DataFrame, group_cols: list[str], score_col: str, positive: F.Column) -> dict:
    """Per group, (a, b) minimising the cross-entropy of 1 / (1 + exp(a * s + b)) against smoothed targets."""
    rows = platt_targets(df, group_cols, positive).select(*group_cols, score_col, "_t0", "_t1")
    coefs = fit_softmax(rows, group_cols, [score_col], ["_t0", "_t1"], l2=0.0)
    out = {}
    for key, b in coefs.items():
        out[key] = (-(b[1, 1] - b[0, 1]), -(b[1, 0] - b[0, 0]))
    return out


def platt_column(score: F.Column, a: F.Column, b: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(a * score + b))


def stack_by_class(df: DataFrame, keep: list[str], probs=("p_A", "p_D", "p_H"), truth: str = "truth",
                   classes=CLASSES) -> DataFrame:
    """One row per (row, class): the class's score and whether the class is the truth."""
    cells = [F.struct(F.lit(c).alias("cls"), F.col(p).alias("score"),
                      (F.col(truth) == F.lit(c)).cast("double").alias("y")) for c, p in zip(classes, probs)]
    return df.select(*keep, F.inline(F.array(*cells)))
