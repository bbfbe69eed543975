"""Fixture feed jobs: the current-fixtures table kept by upserts, and league windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.times import ntz
from matchcast.operators.fixtures import recent_window as _recent
from matchcast.plans.common import CURRENT_FIXTURES_SQL, current
from matchcast.session import new_output_path
from matchcast.sources.current_table import merge_batch
from matchcast.sources.feeds import read_feed

UPSERT_SPLIT = dt.datetime(2024, 1, 1)
"""Deliveries ingested before this time form the first batch of the upsert job, the rest the second."""


def fixtures_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fixture deliveries into a current-fixtures table in two batches (and the second again,
    which changes nothing); the table ends with one row per match, the latest delivery winning."""
    deliveries = read_feed(spark, data_dir, "fixtures")
    path = new_output_path(spark, "fixtures_current")
    split = ntz(UPSERT_SPLIT)
    merge_batch(spark, path, deliveries.where(F.col("ingested_at") < split))
    merge_batch(spark, path, deliveries.where(F.col("ingested_at") >= split))
    return merge_batch(spark, path, deliveries.where(F.col("ingested_at") >= split))


FIXTURES_UPSERT_SQL = "WITH " + CURRENT_FIXTURES_SQL + "\nSELECT * FROM cf"

RECENT_LEAGUE = "ENG1"
RECENT_AS_OF = dt.datetime(2026, 3, 1)
RECENT_WEEKS = 3


def recent_window(spark: SparkSession, data_dir: str, league: str = RECENT_LEAGUE, as_of: dt.datetime = RECENT_AS_OF,
                  weeks: int = RECENT_WEEKS) -> DataFrame:
    """One league's current matches with kickoff in the ``weeks`` weeks before ``as_of``."""
    cur = current(spark, data_dir, ["league_code", "fixture_date_utc", "home_team_id", "away_team_id", "status"])
    return _recent(cur, league, as_of, weeks).select("match_id", "fixture_date_utc", "home_team_id", "away_team_id",
                                                     "status")


RECENT_WINDOW_SQL = "WITH " + CURRENT_FIXTURES_SQL + """
SELECT match_id, fixture_date_utc, home_team_id, away_team_id, status FROM cf
WHERE league_code = 'ENG1' AND fixture_date_utc >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 21 DAY
  AND fixture_date_utc < TIMESTAMP '2026-03-01 00:00:00'"""
