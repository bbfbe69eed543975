"""Betting position jobs: settlement, closing line value, risk limits and daily drawdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import bets as B
from matchcast.operators import odds as O
from matchcast.operators import risk_guard
from matchcast.plans.common import CURRENT_FIXTURES_SQL, STRIP_SQL, current
from matchcast.plans.market import SNAPSHOT_SQL
from matchcast.sources.feeds import read_feed

SETTLE_COLUMNS = ["bet_id", "account_id", "match_id", "selection", "result", "pnl"]


def _settled(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["status", "home_goals", "away_goals"])
    return B.settle(read_feed(spark, data_dir, "bets"), cur)


def bet_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet settled against its match: won, lost, void, open or invalid, with profit and loss."""
    return _settled(spark, data_dir).select(*SETTLE_COLUMNS)


SETTLED_BODY_SQL = f"""b AS (
  SELECT b.*, upper({STRIP_SQL.format(x="b.selection")}) AS sel, cf.status AS mstatus, cf.home_goals, cf.away_goals
  FROM bets b LEFT JOIN cf ON b.match_id = cf.match_id),
r AS (
  SELECT *,
    CASE WHEN sel IS NULL OR sel NOT IN ('1', 'X', '2') OR stake IS NULL OR stake <= 0 OR bet_status = 'cancelled'
           THEN 'invalid'
         WHEN bet_status = 'open' THEN 'open'
         WHEN bet_status = 'void' OR coalesce(mstatus IN ('PST', 'CANC'), false) THEN 'void'
         WHEN NOT (coalesce(mstatus IN ('FT', 'AET'), false) AND home_goals IS NOT NULL AND away_goals IS NOT NULL)
           THEN 'open'
         WHEN sel = CASE WHEN home_goals > away_goals THEN '1' WHEN home_goals = away_goals THEN 'X' ELSE '2' END
           THEN 'won'
         ELSE 'lost' END AS result
  FROM b),
settled AS (
  SELECT bet_id, account_id, match_id, sel AS selection, result,
         CASE result WHEN 'won' THEN stake * (odds_taken - 1) WHEN 'lost' THEN -stake WHEN 'void' THEN 0.0 END AS pnl,
         stake, odds_taken, placed_at, settled_at
  FROM r)"""

SETTLED_SQL = CURRENT_FIXTURES_SQL + ",\n" + SETTLED_BODY_SQL

BET_SETTLEMENT_SQL = "WITH " + SETTLED_SQL + """
SELECT bet_id, account_id, match_id, selection, result, pnl FROM settled"""


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: mean ratio of odds taken to the closing (last pre-kickoff) price, and its target."""
    cur = current(spark, data_dir, ["fixture_date_utc", "status", "home_goals", "away_goals"])
    settled = B.settle(read_feed(spark, data_dir, "bets"), cur)
    snap = O.odds_snapshot(read_feed(spark, data_dir, "odds_quotes"), cur)
    return B.closing_line_value(settled, snap, cur)


CLOSING_LINE_VALUE_SQL = "WITH " + SNAPSHOT_SQL + ",\n" + SETTLED_BODY_SQL + """,
x AS (
  SELECT s.account_id, s.odds_taken / CASE s.selection WHEN '1' THEN p.odds_1_last WHEN 'X' THEN p.odds_x_last
                                                      ELSE p.odds_2_last END AS clv
  FROM settled s JOIN cf ON s.match_id = cf.match_id JOIN snap p ON s.match_id = p.match_id
  WHERE s.result <> 'invalid' AND s.placed_at < cf.fixture_date_utc)
SELECT account_id, count(*) AS n_bets, avg(clv) AS avg_clv, avg(CASE WHEN clv > 1 THEN 1.0 ELSE 0.0 END) AS share_beating_close,
       avg(clv) >= 1.0 AS meets_target
FROM x GROUP BY account_id"""


def bet_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds of every valid bet against the market price when it was placed, flagged above 50 basis points."""
    return B.slippage(read_feed(spark, data_dir, "bets"), read_feed(spark, data_dir, "odds_quotes"))


BET_SLIPPAGE_SQL = f"""WITH b AS (
  SELECT row_number() OVER () AS row_id, *, upper({STRIP_SQL.format(x="selection")}) AS sel FROM bets),
q AS (
  SELECT * FROM odds_quotes
  WHERE odds_1 > 1 AND odds_x > 1 AND odds_2 > 1 AND isfinite(odds_1) AND isfinite(odds_x) AND isfinite(odds_2)),
m AS (
  SELECT b.*, q.quote_id, CASE sel WHEN '1' THEN odds_1 WHEN 'X' THEN odds_x ELSE odds_2 END AS market_odds
  FROM b LEFT JOIN q ON q.match_id = b.match_id AND q.quoted_at <= b.placed_at
  WHERE sel IN ('1', 'X', '2') AND stake > 0 AND bet_status IS DISTINCT FROM 'cancelled'
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY q.quoted_at DESC NULLS LAST, q.quote_id DESC) = 1),
s AS (
  SELECT *, CASE WHEN isfinite(odds_taken) THEN round(10000 * (market_odds - odds_taken) / market_odds, 6) END AS slippage_bps
  FROM m)
SELECT bet_id, account_id, match_id, sel AS selection, odds_taken, quote_id,
       CASE WHEN quote_id IS NOT NULL THEN market_odds END AS market_odds, slippage_bps, slippage_bps > 50 AS breach
FROM s"""


def risk_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per bet for the single-stake share, concurrent open positions and cluster share limits."""
    cur = current(spark, data_dir, ["fixture_date_utc", "league_code", "status", "home_goals", "away_goals"])
    return B.risk_breaches(B.settle(read_feed(spark, data_dir, "bets"), cur), cur)


RISK_LIMIT_BREACHES_SQL = "WITH " + SETTLED_SQL + """,
v AS (
  SELECT s.*, date_trunc('week', s.placed_at)::DATE AS week, cf.league_code, cf.fixture_date_utc::DATE AS kick_date
  FROM settled s LEFT JOIN cf ON s.match_id = cf.match_id WHERE s.result <> 'invalid'),
w AS (
  SELECT *, sum(stake) OVER (PARTITION BY account_id, week) AS week_stake,
         sum(stake) OVER (PARTITION BY account_id, week, league_code, kick_date) AS cluster_stake
  FROM v),
c AS (
  SELECT a.bet_id, count(*) AS concurrent
  FROM v a JOIN v b ON a.account_id = b.account_id AND b.placed_at <= a.placed_at
                    AND (b.settled_at IS NULL OR b.settled_at > a.placed_at)
  GROUP BY a.bet_id)
SELECT w.bet_id, w.account_id, stake / week_stake AS stake_share, stake / week_stake > 0.01 AS breach_single,
       coalesce(c.concurrent, 0) AS concurrent, coalesce(c.concurrent, 0) > 8 AS breach_concurrent,
       cluster_stake / week_stake AS cluster_share, cluster_stake / week_stake > 0.4 AS breach_cluster
FROM w LEFT JOIN c ON w.bet_id = c.bet_id"""


def daily_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: settled bets, day P&L, largest intraday drawdown and the 2% stop."""
    return B.daily_drawdown(_settled(spark, data_dir))


DAILY_DRAWDOWN_SQL = "WITH " + SETTLED_SQL + """,
s AS (
  SELECT account_id, settled_at::DATE AS day, pnl, settled_at, bet_id
  FROM settled WHERE result IN ('won', 'lost', 'void') AND settled_at IS NOT NULL),
runs AS (SELECT *, sum(pnl) OVER w AS run FROM s
      WINDOW w AS (PARTITION BY account_id, day ORDER BY settled_at, bet_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
peaks AS (SELECT *, greatest(0.0, max(run) OVER w) AS peak FROM runs
      WINDOW w AS (PARTITION BY account_id, day ORDER BY settled_at, bet_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT account_id, day, count(*) AS n_settled, sum(pnl) AS day_pnl, greatest(max(peak - run), 0.0) AS max_drawdown,
       greatest(max(peak - run), 0.0) > 200.0 AS stop
FROM peaks GROUP BY account_id, day"""


def risk_guard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet accepted or refused in time order, on the positions accepted before it."""
    cur = current(spark, data_dir, ["fixture_date_utc", "league_code", "status", "home_goals", "away_goals"])
    return risk_guard.replay(B.settle(read_feed(spark, data_dir, "bets"), cur), cur)
