"""Drift of features between periods, measured on saved weekly summaries.

A summary is a mergeable quantile sketch of one column's values in one week.  Any two periods are compared by merging the
sketches of their weeks, so the feature rows are read once, when the week is summarised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.operators.gate import week_start

SKETCH_SIZE = 2000
"""Items a sketch keeps at its finest level: exact up to that many values, then ranks are off by about 0.2%."""

RESOLUTION = 400
"""Quantiles by which the share of values up to an edge is read from a sketch, so to within 1/800."""

CURRENT_WEEKS = 3
BASELINE_WEEKS = 52
MAX_PSI = 0.20
LEAST_SHARE = 0.01
DECILES = [i / 10 for i in range(1, 10)]


def weekly_summaries(rows: DataFrame, columns: list[str], time_col: str = "fixture_date_utc") -> DataFrame:
    """One row per week and column: week_start, column_name, n (values that are neither null nor NaN) and their sketch.

    A week's columns without values have n = 0 and no sketch.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = (rows.select(week_start(F.col(time_col)).alias("week_start"), F.inline(F.array(*cells)))
            .where("week_start is not null").withColumn("value", F.when(~F.isnan("value"), F.col("value"))))
    return (long.groupBy("week_start", "column_name")
            .agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
            .withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch"))))


def bin_shares(steps: Column, edges: Column) -> Column:
    """Shares of a side's values in the bins (-inf, e1], (e1, e2], ..., (e_last, inf), from its evenly spaced quantiles."""
    upto = F.transform(edges, lambda e: F.size(F.filter(steps, lambda x: x <= e)) / RESOLUTION)
    return F.zip_with(F.concat(upto, F.array(F.lit(1.0))), F.concat(F.array(F.lit(0.0)), upto), lambda high, low: high - low)


def compare(sides: DataFrame) -> DataFrame:
    """Add edges, both sides' bin shares, psi and status to rows that hold a ``baseline`` and a ``current`` sketch.

    Spark asks a sketch only for constant ranks or values, so a share up to an edge is that of evenly spaced quantiles up to it.
    """
    ranks = F.array(*[F.lit((i + 0.5) / RESOLUTION) for i in range(RESOLUTION)])
    floored = lambda share: F.greatest(share, F.lit(LEAST_SHARE))
    terms = F.zip_with("base_shares", "shares", lambda b, s: (floored(s) - floored(b)) * F.log(floored(s) / floored(b)))
    read = sides.select("*", F.kll_sketch_get_quantile_double("baseline", F.array(*map(F.lit, DECILES))).alias("edges"),
                        F.kll_sketch_get_quantile_double("baseline", ranks).alias("base_steps"),
                        F.kll_sketch_get_quantile_double("current", ranks).alias("steps"))
    return (read.withColumn("base_shares", bin_shares(F.col("base_steps"), F.col("edges")))
            .withColumn("shares", bin_shares(F.col("steps"), F.col("edges")))
            .withColumn("psi", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x))
            .withColumn("status", F.when(F.col("psi") <= MAX_PSI, "OK").otherwise("DRIFT"))
            .drop("baseline", "current", "base_steps", "steps"))


def drift_between(summaries: DataFrame, baseline: Column, current: Column) -> DataFrame:
    """Compare any two periods, given as conditions on ``week_start``: one row per column with values in both."""
    merged = lambda side: F.kll_merge_agg_double(F.when(side, F.col("sketch")))
    counted = lambda side: F.sum(F.when(side, F.col("n")).otherwise(0))
    sides = (summaries.where("n > 0").groupBy("column_name")
             .agg(counted(baseline).alias("n_base"), counted(current).alias("n_current"),
                  merged(baseline).alias("baseline"), merged(current).alias("current")))
    return compare(sides.where("n_base > 0 and n_current > 0"))


def weekly_drift(summaries: DataFrame) -> DataFrame:
    """Compare each week and the two before it with the 52 weeks before these: one row per week and column with values in both.

    A column's summaries, one for each week, pass through one task.
    """
    days = Window.partitionBy("column_name").orderBy(F.unix_date("week_start"))
    now = days.rangeBetween(-7 * (CURRENT_WEEKS - 1), 0)
    past = days.rangeBetween(-7 * (CURRENT_WEEKS + BASELINE_WEEKS - 1), -7 * CURRENT_WEEKS)
    sides = summaries.select(
        "week_start", "column_name", F.sum("n").over(past).alias("n_base"), F.sum("n").over(now).alias("n_current"),
        F.kll_merge_agg_double("sketch").over(past).alias("baseline"), F.kll_merge_agg_double("sketch").over(now).alias("current"))
    return compare(sides.where("n_base > 0 and n_current > 0"))
