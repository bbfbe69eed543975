"""Odds feed jobs: inverse prices, match snapshots, price movement, margins and implied probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import odds as O
from matchcast.plans.common import CURRENT_FIXTURES_SQL, LAB_SQL, current
from matchcast.sources.feeds import read_feed


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.odds_snapshot(read_feed(spark, data_dir, "odds_quotes"), current(spark, data_dir, ["fixture_date_utc"]))


def inverse_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal of each 1X2 price on every quote (0 gives +inf, NaN stays NaN, null stays null)."""
    q = O.with_inverse_odds(read_feed(spark, data_dir, "odds_quotes"))
    return q.select("quote_id", "odds_1_inv", "odds_x_inv", "odds_2_inv")


INVERSE_ODDS_SQL = """
SELECT quote_id,
       CASE WHEN odds_1 = 0 THEN 'inf'::DOUBLE ELSE 1.0::DOUBLE / odds_1 END AS odds_1_inv,
       CASE WHEN odds_x = 0 THEN 'inf'::DOUBLE ELSE 1.0::DOUBLE / odds_x END AS odds_x_inv,
       CASE WHEN odds_2 = 0 THEN 'inf'::DOUBLE ELSE 1.0::DOUBLE / odds_2 END AS odds_2_inv
FROM odds_quotes"""


def odds_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: opening and last pre-kickoff 1X2 odds from valid non-live quotes, with counts."""
    return _snapshot(spark, data_dir)


USABLE_CHAIN_SQL = """usable AS (
  SELECT DISTINCT q.quote_id, q.match_id, q.bookmaker_id, q.quoted_at, q.odds_1, q.odds_x, q.odds_2
  FROM odds_quotes q JOIN cf ON q.match_id = cf.match_id
  WHERE q.quote_kind <> 'live' AND q.quoted_at <= cf.fixture_date_utc
    AND q.odds_1 > 1 AND q.odds_x > 1 AND q.odds_2 > 1
    AND isfinite(q.odds_1) AND isfinite(q.odds_x) AND isfinite(q.odds_2))"""

SNAPSHOT_CHAIN_SQL = USABLE_CHAIN_SQL + """,
snap_open AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY quoted_at, quote_id) = 1),
snap_last AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY quoted_at DESC, quote_id DESC) = 1),
snap_counts AS (SELECT match_id, count(*) AS n_quotes, count(DISTINCT bookmaker_id) AS n_bookmakers FROM usable GROUP BY match_id),
snap AS (
  SELECT sc.match_id, so.odds_1 AS odds_1_open, so.odds_x AS odds_x_open, so.odds_2 AS odds_2_open,
         sl.odds_1 AS odds_1_last, sl.odds_x AS odds_x_last, sl.odds_2 AS odds_2_last, sl.quoted_at AS last_quoted_at,
         sc.n_quotes, sc.n_bookmakers
  FROM snap_counts sc JOIN snap_open so ON sc.match_id = so.match_id JOIN snap_last sl ON sc.match_id = sl.match_id)"""

USABLE_QUOTES_SQL = CURRENT_FIXTURES_SQL + ",\n" + USABLE_CHAIN_SQL
SNAPSHOT_SQL = CURRENT_FIXTURES_SQL + ",\n" + SNAPSHOT_CHAIN_SQL

ODDS_SNAPSHOT_SQL = "WITH " + SNAPSHOT_SQL + "\nSELECT * FROM snap"


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and bookmaker: opening and last pre-kickoff price and their relative move."""
    usable = O.usable_quotes(read_feed(spark, data_dir, "odds_quotes"), current(spark, data_dir, ["fixture_date_utc"]))
    return O.movement(O.per_bookmaker(usable))


ODDS_MOVEMENT_SQL = "WITH " + USABLE_QUOTES_SQL + """,
o AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker_id ORDER BY quoted_at, quote_id) = 1),
l AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker_id ORDER BY quoted_at DESC, quote_id DESC) = 1),
c AS (SELECT match_id, bookmaker_id, count(*) AS n_quotes FROM usable GROUP BY ALL)
SELECT c.match_id, c.bookmaker_id, c.n_quotes,
       o.odds_1 AS odds_1_open, l.odds_1 AS odds_1_last, l.odds_1 / o.odds_1 - 1 AS move_1,
       o.odds_x AS odds_x_open, l.odds_x AS odds_x_last, l.odds_x / o.odds_x - 1 AS move_x,
       o.odds_2 AS odds_2_open, l.odds_2 AS odds_2_last, l.odds_2 / o.odds_2 - 1 AS move_2
FROM c JOIN o ON c.match_id = o.match_id AND c.bookmaker_id = o.bookmaker_id
       JOIN l ON c.match_id = l.match_id AND c.bookmaker_id = l.bookmaker_id"""


def bookmaker_closing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each bookmaker's last pre-kickoff implied probabilities per league and season."""
    cur = current(spark, data_dir, ["fixture_date_utc", "league_code", "season", "match_outcome"])
    return O.closing_accuracy(O.per_bookmaker(O.usable_quotes(read_feed(spark, data_dir, "odds_quotes"), cur)), cur)


BOOKMAKER_CLOSING_ACCURACY_SQL = "WITH " + USABLE_QUOTES_SQL + ",\n" + LAB_SQL + """,
l AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker_id ORDER BY quoted_at DESC, quote_id DESC) = 1)
SELECT bookmaker_id, league_code, season, count(*) AS n,
       avg(-ln(1 / CASE truth WHEN 'H' THEN odds_1 WHEN 'D' THEN odds_x ELSE odds_2 END
               / (1 / odds_1 + 1 / odds_x + 1 / odds_2))) AS log_loss
FROM l JOIN lab ON l.match_id = lab.match_id WHERE truth IS NOT NULL
GROUP BY bookmaker_id, league_code, season"""


def bookmaker_margin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bookmaker and league: distinct quotes, invalid quotes and the overround of valid ones."""
    return O.margin_profile(read_feed(spark, data_dir, "odds_quotes"), current(spark, data_dir, ["league_code"]))


BOOKMAKER_MARGIN_PROFILE_SQL = "WITH " + CURRENT_FIXTURES_SQL + """,
q AS (
  SELECT DISTINCT q.quote_id, q.match_id, q.bookmaker_id, q.odds_1, q.odds_x, q.odds_2, cf.league_code
  FROM odds_quotes q JOIN cf ON q.match_id = cf.match_id),
v AS (
  SELECT *, coalesce(odds_1 > 1 AND odds_x > 1 AND odds_2 > 1 AND isfinite(odds_1) AND isfinite(odds_x)
                     AND isfinite(odds_2), false) AS ok
  FROM q)
SELECT bookmaker_id, league_code, count(*) AS n_quotes, count(*) FILTER (WHERE NOT ok) AS n_invalid,
       avg(1 / odds_1 + 1 / odds_x + 1 / odds_2) FILTER (WHERE ok) AS avg_overround,
       min(1 / odds_1 + 1 / odds_x + 1 / odds_2) FILTER (WHERE ok) AS min_overround,
       max(1 / odds_1 + 1 / odds_x + 1 / odds_2) FILTER (WHERE ok) AS max_overround
FROM v GROUP BY bookmaker_id, league_code"""


def market_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: overround of the last pre-kickoff odds and the margin-free implied probabilities."""
    return O.market_probabilities(_snapshot(spark, data_dir))


MARKET_CHAIN_SQL = """mkt AS (
  SELECT match_id, 1 / odds_1_last + 1 / odds_x_last + 1 / odds_2_last AS overround,
         (1 / odds_2_last) / (1 / odds_1_last + 1 / odds_x_last + 1 / odds_2_last) AS mip_A,
         (1 / odds_x_last) / (1 / odds_1_last + 1 / odds_x_last + 1 / odds_2_last) AS mip_D,
         (1 / odds_1_last) / (1 / odds_1_last + 1 / odds_x_last + 1 / odds_2_last) AS mip_H
  FROM snap)"""

MARKET_SQL = SNAPSHOT_SQL + ",\n" + MARKET_CHAIN_SQL

MARKET_PROBABILITIES_SQL = "WITH " + MARKET_SQL + "\nSELECT * FROM mkt"
