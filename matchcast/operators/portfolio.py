"""The best set of cards that tell different stories, for each model and week."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_CARDS = 3
SELECTIONS = ("1", "X", "2")
COLUMNS = "model_id string, week_start date, rank int, match_id long, selection string, odds double, mp double, mip double, gap double, ev double"


def contenders(cards: DataFrame, most: int = MOST_CARDS) -> DataFrame:
    """The candidates that can be part of a best set: few for each model, league and day, however many matches there are.

    Cards of one match are rivals, so only its best selection counts.  All cards of a league and day are rivals too, so a set holds one of
    them: the best one whose teams aren't in the set's other cards.  Those have two teams each and can block one card for each team, if
    the cards share no team.  So whatever follows that many unrelated better cards is never chosen.
    """
    order = [F.round("ev", 9).desc(), "match_id"]
    within = lambda *by: Window.partitionBy("model_id", "week_start", *by)
    pick = within("match_id").orderBy(F.round("ev", 9).desc(), F.array_position(F.array(*map(F.lit, SELECTIONS)), F.col("selection")))
    best = cards.withColumn("place", F.row_number().over(pick)).where("place = 1")
    story = ["league_code", "day"]
    team = F.explode(F.array("home_team_id", "away_team_id")).alias("team")
    first = (best.select("*", team).withColumn("place", F.row_number().over(within(*story, "team").orderBy(*order)))
             .groupBy("model_id", "week_start", "match_id").agg((F.max("place") == 1).alias("unrelated")))
    before = within(*story).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (best.drop("place").join(first, ["model_id", "week_start", "match_id"])
            .withColumn("better", F.count_if("unrelated").over(before)).where(F.col("better") <= 2 * (most - 1)).drop("better", "unrelated"))


def best_set(cards: list[dict], most: int = MOST_CARDS) -> list[dict]:
    """The set of one to ``most`` cards without a shared story and with the largest sum of ev.

    Sums are compared at 9 decimals; ties go to the smallest sorted match_ids, then to the first selections.
    """
    cards = sorted(cards, key=lambda c: -c["ev"])
    best: tuple = ((0.0,), [])

    def rivals(a: dict, b: dict) -> bool:
        return (a["match_id"] == b["match_id"] or (a["league_code"], a["day"]) == (b["league_code"], b["day"])
                or not {a["home_team_id"], a["away_team_id"]}.isdisjoint((b["home_team_id"], b["away_team_id"])))

    def extend(chosen: list[dict], start: int, total: float) -> None:
        nonlocal best
        if chosen:
            ids = sorted((c["match_id"], SELECTIONS.index(c["selection"])) for c in chosen)
            key = (-round(total, 9), [i for i, _ in ids], [s for _, s in ids])
            if not best[1] or key < best[0]:
                best = key, list(chosen)
        room = most - len(chosen)
        for i in range(start, len(cards) if room else 0):
            if total + room * cards[i]["ev"] < -best[0][0] - 1e-8:
                break
            if not any(rivals(cards[i], c) for c in chosen):
                extend([*chosen, cards[i]], i + 1, total + cards[i]["ev"])

    extend([], 0, 0.0)
    return sorted(best[1], key=lambda c: (-c["ev"], c["match_id"]))


def portfolios(cards: DataFrame) -> DataFrame:
    """The chosen cards of each model and week, ranked by ev.

    ``cards`` are candidates with a positive ev, their match's league_code, team ids and kickoff ``day``.  A week's contenders are
    bounded by leagues and days, so each week is searched in one task.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def choose(week: pd.DataFrame) -> pd.DataFrame:
        chosen = best_set(week.to_dict("records"))
        return pd.DataFrame([c | {"rank": i} for i, c in enumerate(chosen, 1)], columns=names)

    return contenders(cards).groupBy("model_id", "week_start").applyInPandas(choose, COLUMNS)
