"""Scorecard for the periodic reports: forecasts, bets and closing line value by day, week, season and in total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.operators import bets as B
from matchcast.operators.metrics import N_BINS
from matchcast.operators.odds import odds_snapshot
from matchcast.plans.common import PREDICTED_SQL, current, scored, with_ctes
from matchcast.plans.market import SNAPSHOT_CHAIN_SQL
from matchcast.plans.monitoring import GATE_MODEL
from matchcast.plans.positions import SETTLED_BODY_SQL
from matchcast.sources.feeds import read_feed

PERIOD = ["level", "period"]


def _levels(day: str = "day") -> Column:
    """The periods of each level that a day belongs to; 'total' has one period without a date."""
    summer = F.make_date(F.year(day) - F.when(F.month(day) < 7, 1).otherwise(0), F.lit(7), F.lit(1))
    starts = {"day": F.col(day), "week": F.to_date(F.date_trunc("week", day)), "season": summer, "total": F.lit(None).cast("date")}
    return F.array(*(F.struct(F.lit(level).alias("level"), start.alias("period")) for level, start in starts.items()))


def _summed(days: DataFrame, by: list[str], sums: list[str]) -> DataFrame:
    """Daily partial sums added up for every level; only these few rows are copied, never forecasts or bets."""
    return (days.select("*", F.inline(_levels())).groupBy(*PERIOD, *by)
            .agg(F.min("day").alias("first_day"), *(F.sum(c).alias(c) for c in sums)))


def scorecard(predictions: DataFrame, bets: DataFrame) -> DataFrame:
    """One row per level and period with a forecast or a bet.

    ``predictions`` carry ``day`` and the terms of each scored forecast; ``bets`` carry day, account_id, stake, pnl and clv (null if a bet
    has none).  Forecasts are summed by day and bets by day and account; the longer periods follow from those sums.  Calibration
    error is taken over all forecasts of a period, since each bin's differences add up before their size counts.
    """
    bins = [f"bin_{b}" for b in range(N_BINS)]
    gap = F.col("correct") - F.col("conf")
    by_day = predictions.groupBy("day").agg(
        F.count("*").alias("n_forecasts"), F.sum("log_loss_row").alias("log_losses"), F.sum("brier_row").alias("briers"),
        *(F.sum(F.when(F.col("bin") == b, gap).otherwise(0.0)).alias(name) for b, name in enumerate(bins)))
    forecasts = _summed(by_day, [], ["n_forecasts", "log_losses", "briers", *bins])

    by_account = bets.groupBy("day", "account_id").agg(
        F.count("*").alias("n_bets"), F.sum("stake").alias("staked"), F.sum("pnl").alias("pnl"),
        F.sum("clv").alias("clvs"), F.count("clv").alias("n_clv"))
    sums = ["n_bets", "staked", "pnl", "clvs", "n_clv"]
    money = (_summed(by_account, ["account_id"], sums).groupBy(*PERIOD)
             .agg(F.min("first_day").alias("first_bet"), F.count("*").alias("n_accounts"), *(F.sum(c).alias(c) for c in sums)))

    m = money.withColumnsRenamed({c: f"bet_{c}" for c in PERIOD})
    both = forecasts.join(m, F.col("level").eqNullSafe(F.col("bet_level")) & F.col("period").eqNullSafe(F.col("bet_period")), "full")
    n, none = F.col("n_forecasts"), F.lit(0)
    whole = lambda c: F.coalesce(c, none).cast("long").alias(c)
    return both.select(
        F.coalesce("level", "bet_level").alias("level"),
        F.coalesce("period", "bet_period", F.least("first_day", "first_bet")).alias("period_start"), whole("n_forecasts"),
        (F.col("log_losses") / n).alias("log_loss"), (F.col("briers") / n / len(CLASSES)).alias("brier_mean"),
        (sum((F.abs(b) for b in bins), F.lit(0.0)) / n).alias("ece"), whole("n_bets"), whole("n_accounts"),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("staked", "pnl")), F.try_divide("clvs", "n_clv").alias("avg_clv"))


def period_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble's forecasts and all decided bets, by the day, week and season of kickoff and in total."""
    cur = current(spark, data_dir, ["fixture_date_utc", "status", "home_goals", "away_goals"])
    snap = odds_snapshot(read_feed(spark, data_dir, "odds_quotes"), cur)
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    decided = B.settle(read_feed(spark, data_dir, "bets"), cur).where(F.col("result").isin("won", "lost") & finite("stake") & finite("odds_taken"))
    close = F.when(F.col("selection") == "1", F.col("odds_1_last")).when(F.col("selection") == "X", F.col("odds_x_last")).otherwise(F.col("odds_2_last"))
    bets = (decided.join(cur.select("match_id", "fixture_date_utc"), "match_id").join(snap, "match_id", "left")
            .select(F.to_date("fixture_date_utc").alias("day"), "account_id", "stake", "pnl",
                    F.when(F.col("placed_at") < F.col("fixture_date_utc"), F.col("odds_taken") / close).alias("clv")))
    return scorecard(scored(spark, data_dir, [GATE_MODEL]).withColumn("day", F.to_date("kickoff_utc")), bets)


PERIOD_SCORECARD_SQL = with_ctes(PREDICTED_SQL, SNAPSHOT_CHAIN_SQL, SETTLED_BODY_SQL) + """,
forecast AS (SELECT kickoff_utc::DATE AS day, * FROM pred WHERE model_id = 'ensemble_v1'),
decided AS (
  SELECT cf.fixture_date_utc::DATE AS day, s.account_id, s.stake, s.pnl,
         CASE WHEN s.placed_at < cf.fixture_date_utc THEN s.odds_taken / CASE s.selection WHEN '1' THEN p.odds_1_last
              WHEN 'X' THEN p.odds_x_last ELSE p.odds_2_last END END AS clv
  FROM settled s JOIN cf USING (match_id) LEFT JOIN snap p USING (match_id)
  WHERE s.result IN ('won', 'lost') AND isfinite(s.stake) AND isfinite(s.odds_taken)),
days AS (SELECT day FROM forecast UNION SELECT day FROM decided),
periods AS (
  SELECT day, l.level, CASE l.level WHEN 'day' THEN day WHEN 'week' THEN date_trunc('week', day)::DATE
         WHEN 'season' THEN (date_trunc('year', day - INTERVAL 6 MONTH) + INTERVAL 6 MONTH)::DATE ELSE (SELECT min(day) FROM days) END AS start
  FROM days, (VALUES ('day'), ('week'), ('season'), ('total')) l(level)),
fb AS (
  SELECT level, start, bin, count(*) AS n, sum(log_loss_row) AS ll, sum(brier_row) AS br, abs(sum(correct - conf)) AS gap
  FROM periods JOIN forecast USING (day) GROUP BY ALL),
fs AS (
  SELECT level, start, sum(n)::BIGINT AS n, sum(ll) / sum(n) AS log_loss, sum(br) / sum(n) / 3 AS brier_mean, sum(gap) / sum(n) AS ece
  FROM fb GROUP BY ALL),
bs AS (
  SELECT level, start, count(*) AS n_bets, count(DISTINCT account_id) AS n_accounts, sum(stake) AS staked, sum(pnl) AS pnl, avg(clv) AS avg_clv
  FROM periods JOIN decided USING (day) GROUP BY ALL)
SELECT level, start AS period_start, coalesce(n, 0) AS n_forecasts, log_loss, brier_mean, ece, coalesce(n_bets, 0) AS n_bets,
       coalesce(n_accounts, 0) AS n_accounts, coalesce(staked, 0.0) AS staked, coalesce(pnl, 0.0) AS pnl, avg_clv
FROM fs FULL JOIN bs USING (level, start)"""
