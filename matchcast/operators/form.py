"""Form of both teams before each match: results, goals and expected goals over the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.probability import nan_to_null
from matchcast.operators.features import xg_side

FORM_DAYS = 21


def team_form(current: DataFrame, stats: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Two rows per match, one for each side: means over the team's played matches 1 to ``days`` days earlier.

    Each match is written once for either team, so one window per team sees its home and away matches together.  The frame is
    bounded by days and ends the day before, so neither the match itself nor another one on its day counts.
    """
    xg = xg_side(stats).select("match_id", *(nan_to_null(c).alias(c) for c in ("home_xg", "away_xg")))
    played = F.col("status").isin("FT", "AET") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()

    def side(us: str, them: str):
        ours, theirs = F.col(f"{us}_goals"), F.col(f"{them}_goals")
        seen = {"points": F.when(ours > theirs, 3).when(ours == theirs, 1).otherwise(0), "goals_for": ours, "goals_against": theirs,
                "xg_for": F.col(f"{us}_xg"), "xg_against": F.col(f"{them}_xg")}
        return F.struct(F.lit(us == "home").alias("is_home"), F.col(f"{us}_team_id").alias("team_id"), played.alias("played"),
                        *(F.when(played, x).cast("double").alias(name) for name, x in seen.items()))

    sides = current.join(xg, "match_id", "left").select(
        "match_id", F.unix_date(F.to_date("fixture_date_utc")).alias("day"), F.inline(F.array(side("home", "away"), side("away", "home"))))
    before = Window.partitionBy("team_id").orderBy("day").rangeBetween(-days, -1)
    return sides.select("match_id", "is_home", "team_id", F.count_if("played").over(before).alias("n_form"),
                        *(F.avg(c).over(before).alias(f"{c}_avg") for c in ("points", "goals_for", "goals_against", "xg_for", "xg_against")))
