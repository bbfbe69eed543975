"""Weekly calibration gate: OK, THROTTLE or HALT per league from calibration error and Brier score.

The state looks recursive but is not: a HALT mark is set on a breach that follows a breach, a
NORMAL mark on a good week that follows a good week, and the last mark is carried forward.
So the whole sequence is a few window functions over one small row per league and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.operators import metrics as M

MAX_ECE = 0.03
MAX_BRIER = 0.19
STAKE_FACTOR = {"OK": 1.0, "THROTTLE": 0.25}
CARDS_KEPT = {"OK": 3, "THROTTLE": 1, "HALT": 0}


def week_start(ts) -> F.Column:
    """Monday (ISO week start, UTC) of a timestamp, as a date."""
    return F.to_date(F.date_trunc("week", ts))


def weekly_calibration(pred: DataFrame, by: list[str], time_col: str = "kickoff_utc") -> DataFrame:
    """Per group and ISO week: n, accuracy, log loss, mean Brier and 15-bin ECE of scored forecasts."""
    p = pred.withColumn("week_start", week_start(F.col(time_col)))
    return M.calibration_summary(p, [*by, "week_start"])


def gate_states(weekly: DataFrame, by: list[str], max_ece: float = MAX_ECE, max_brier: float = MAX_BRIER,
                order: str = "week_start") -> DataFrame:
    """Add breach and state (OK / THROTTLE / HALT) per group over its periods in order."""
    w = Window.partitionBy(*by).orderBy(order)
    g = weekly.withColumn("breach", ~((F.col("ece") <= max_ece) & (F.col("brier_mean") <= max_brier)))
    g = g.withColumn("_prev", F.lag("breach").over(w))
    g = g.withColumn("_set", F.when(F.col("breach") & F.col("_prev"), F.lit("HALT"))
                     .when(~F.col("breach") & ~F.col("_prev"), F.lit("NORMAL")))
    g = g.withColumn("_mark", F.coalesce(
        F.last("_set", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit("NORMAL")))
    state = (F.when(F.col("_mark") == "HALT", F.lit("HALT"))
             .when(F.col("breach") | F.coalesce(F.col("_prev"), F.lit(False)), F.lit("THROTTLE"))
             .otherwise(F.lit("OK")))
    return g.withColumn("state", state).drop("_prev", "_set", "_mark")


def states_before(weeks: DataFrame, gate: DataFrame, by: list[str]) -> DataFrame:
    """The gate state that was known when each week began: that of the latest gate week before it, 'OK' if there is none.

    ``weeks`` has the columns ``by`` and ``week_start``, each pair once.
    """
    earlier = (Window.partitionBy(*by).orderBy(F.unix_date("week_start"))
               .rangeBetween(Window.unboundedPreceding, -1))
    both = (weeks.select(*by, "week_start", F.lit(True).alias("asked"))
            .unionByName(gate.select(*by, "week_start", "state"), allowMissingColumns=True))
    known = both.withColumn("gate_state", F.coalesce(F.last("state", ignorenulls=True).over(earlier), F.lit("OK")))
    return known.where("asked").select(*by, "week_start", "gate_state")
