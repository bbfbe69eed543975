"""Intake of delivered rows: each row is accepted, or quarantined with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.labels import strip_ws
from matchcast.functions.parsing import coerce_key
from matchcast.operators.bets import SELECTIONS
from matchcast.operators.odds import valid_quote
from matchcast.operators.scoring import PROBA_IN

ACCEPTED = "accepted"


def _finite(c: str) -> Column:
    return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def usable_values(feed: str) -> Column:
    """True for rows whose prices, probabilities or stakes can be used; null counts as unusable."""
    if feed == "odds_quotes":
        return valid_quote()
    if feed == "forecasts":
        p, q, r = [_finite(c) & (F.col(c) >= 0) for c in PROBA_IN]
        return p & q & r
    if feed == "bets":
        return _finite("stake") & (F.col("stake") > 0) & F.upper(strip_ws("selection")).isin(*SELECTIONS)
    return F.lit(True)


def match_key(feed: str) -> Column:
    return coerce_key("match_id") if feed == "weather_obs" else F.col("match_id")


def numbered_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy``: 1, 2, ... among rows that are equal in every column, nulls and NaN being equal to themselves.

    Equal rows are counted before they are shuffled and written out again afterwards, so many copies of one row cost no more
    than one until then.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy"))


def with_verdict(rows: DataFrame, feed: str, known: DataFrame) -> DataFrame:
    """Add ``verdict``: no_key, repeat, unknown, bad_value or accepted.

    ``known`` holds each known id once, in one column: of teams for fixtures, of accepted matches for all other feeds.
    """
    rows_in = numbered_copies(rows).withColumn("key", match_key(feed))
    refers = ["home_team_id", "away_team_id"] if feed == "fixtures" else ["key"]
    found = F.lit(True)
    for i, c in enumerate(refers):
        ids = known.toDF(f"known_{i}")
        rows_in = rows_in.join(ids, F.col(c) == F.col(f"known_{i}"), "left")
        found = found & F.col(f"known_{i}").isNotNull()
    verdict = (F.when(F.col("key").isNull(), "no_key").when(F.col("copy") > 1, "repeat").when(~found, "unknown")
               .when(~F.coalesce(usable_values(feed), F.lit(False)), "bad_value").otherwise(ACCEPTED))
    return rows_in.select(*rows.columns, verdict.alias("verdict"))
