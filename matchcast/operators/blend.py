"""Weights that blend two forecasts, fitted for many periods in the same passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINTS = 40
PASSES = 7
"""Each pass narrows a weight's range twentyfold, so seven leave a range of about 1e-9."""


def blend_loss(weight) -> F.Column:
    """Negative log of the blended probability of the true outcome (``first`` and ``second`` are those of the two forecasts)."""
    return -F.log(weight * F.col("first") + (1 - weight) * F.col("second"))


def fit_weights(rows: DataFrame, starts: dict) -> dict[str, tuple[int, float]]:
    """For each period, the weight of the first forecast with the lowest mean loss over all rows before the period's start.

    ``rows`` has the columns at, first and second; ``starts`` maps periods to their start, so it has one entry per season.
    The loss is convex in the weight: each pass evaluates evenly spaced weights and goes on between the best one's neighbours.
    Returns the number of rows and the weight; periods without earlier rows are absent.
    """
    found, ranges = {}, {period: (0.0, 1.0) for period in starts}
    spark = rows.sparkSession
    for _ in range(PASSES):
        tried = {p: [low + (high - low) * i / POINTS for i in range(POINTS + 1)] for p, (low, high) in ranges.items()}
        if not tried:
            break
        asked = spark.createDataFrame([(p, starts[p], w) for p, w in tried.items()], "period string, start timestamp_ntz, w array<double>")
        losses = [F.sum(blend_loss(F.col("w")[i])).alias(f"loss_{i}") for i in range(POINTS + 1)]
        sums = (rows.join(F.broadcast(asked), F.col("at") < F.col("start")).groupBy("period")
                .agg(F.count(F.lit(1)).alias("n"), *losses).collect())
        ranges = {}
        for r in sums:
            loss, weights = [r[f"loss_{i}"] for i in range(POINTS + 1)], tried[r["period"]]
            best = min(range(POINTS + 1), key=loss.__getitem__)
            found[r["period"]] = (r["n"], weights[best])
            ranges[r["period"]] = (weights[max(best - 1, 0)], weights[min(best + 1, POINTS)])
    return found
