"""Streaming jobs run over the feeds under a data folder: catch up on what has arrived, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.plans.common import current
from matchcast.plans.monitoring import CALIBRATION_GATE_SQL, GATE_MODEL
from matchcast.session import new_output_path
from matchcast.sources.feeds import feed_path, read_feed
from matchcast.sources.tables import write_json_records
from matchcast.streaming import jobs as J
from matchcast.streaming.gate import run_calibration_gate
from matchcast.streaming.slippage import late_quotes, run_bet_slippage


def streaming_forecast_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw-rule picks appended exactly once for forecasts read as a stream."""
    base = new_output_path(spark, "stream_picks")
    return J.run_forecast_picks(spark, feed_path(data_dir, "forecasts"), f"{base}/picks", f"{base}/checkpoint")


def streaming_odds_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match odds snapshot maintained from the quote feed read as a stream (late quotes dropped)."""
    base = new_output_path(spark, "stream_odds")
    cur = current(spark, data_dir, ["fixture_date_utc"])
    return J.run_odds_snapshot(spark, feed_path(data_dir, "odds_quotes"), cur, f"{base}/table", f"{base}/checkpoint")


def streaming_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly calibration metrics per model maintained from forecasts read as a stream."""
    base = new_output_path(spark, "stream_drift")
    cur = current(spark, data_dir, ["fixture_date_utc", "match_outcome"])
    return J.run_calibration_drift(spark, feed_path(data_dir, "forecasts"), cur, f"{base}/table",
                                   f"{base}/checkpoint")


def streaming_bet_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slippage of every valid bet, kept up to date from bets and quotes read as two streams.

    The number of quotes that came too late to count is written as a JSON record under ``report``.
    """
    base = new_output_path(spark, "stream_slippage")
    table = run_bet_slippage(spark, feed_path(data_dir, "bets"), feed_path(data_dir, "odds_quotes"), f"{base}/table", f"{base}/checkpoint")
    late = spark.createDataFrame([(late_quotes(spark, f"{base}/table"),)], "late_quotes bigint")
    write_json_records(late, f"{base}/report")
    return table


def streaming_calibration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly gate of every league, kept up to date from fixture deliveries read as a stream."""
    base = new_output_path(spark, "stream_gate")
    return run_calibration_gate(spark, feed_path(data_dir, "fixtures"), read_feed(spark, data_dir, "forecasts"), f"{base}/table",
                                f"{base}/checkpoint", GATE_MODEL)


STREAMING_FORECAST_PICKS_SQL = f"""
WITH c AS (
  SELECT forecast_id, model_id, match_id,
         least(greatest(proba_a, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS ca, least(greatest(proba_d, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS cd,
         least(greatest(proba_h, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS ch
  FROM forecasts
  WHERE proba_a >= 0 AND proba_d >= 0 AND proba_h >= 0 AND NOT isnan(proba_a) AND NOT isnan(proba_d) AND NOT isnan(proba_h)),
s AS (SELECT forecast_id, model_id, match_id, ca / (ca + cd + ch) AS p_A, cd / (ca + cd + ch) AS p_D, ch / (ca + cd + ch) AS p_H FROM c),
r AS (SELECT *, greatest(p_A, p_D, p_H) AS top, greatest(least(p_A, p_D), least(greatest(p_A, p_D), p_H)) AS second FROM s),
k AS (
  SELECT *,
    CASE WHEN (abs(p_H - p_A) <= 0.1::DOUBLE
               AND (p_D >= greatest(p_A, p_H) - 0.1::DOUBLE OR p_D >= 0.33::DOUBLE - 0.1::DOUBLE / 2.0::DOUBLE))
              OR (top < 0.54::DOUBLE AND top - second <= 0.75::DOUBLE * 0.1::DOUBLE) THEN 'D'
         WHEN p_A = top THEN 'A' WHEN p_D = top THEN 'D' ELSE 'H' END AS pick_label
  FROM r)
SELECT forecast_id, model_id, match_id, pick_label,
       CASE pick_label WHEN 'A' THEN p_A WHEN 'D' THEN p_D ELSE p_H END AS pick_conf
FROM k"""


def _on_time_snapshot_sql() -> str:
    from matchcast.plans.market import ODDS_SNAPSHOT_SQL
    return ODDS_SNAPSHOT_SQL.replace("FROM odds_quotes q JOIN cf ON q.match_id = cf.match_id",
                                     "FROM (SELECT * FROM odds_quotes WHERE NOT (received_at > quoted_at + INTERVAL 2 HOUR)) q\n"
                                     "       JOIN cf ON q.match_id = cf.match_id", 1)


STREAMING_ODDS_SNAPSHOT_SQL = _on_time_snapshot_sql()


def _weekly_metrics_sql() -> str:
    from matchcast.plans.common import PREDICTED_SQL
    return "WITH " + PREDICTED_SQL + """,
wb AS (
  SELECT model_id, date_trunc('week', kickoff_utc)::DATE AS week_start, bin, count(*) AS nb, sum(correct) AS sc,
         sum(conf) AS sconf, sum(log_loss_row) AS sll, sum(brier_row) AS sbr
  FROM pred GROUP BY ALL)
SELECT model_id, week_start, sum(nb)::BIGINT AS n, sum(sc) / sum(nb) AS accuracy, sum(sll) / sum(nb) AS log_loss,
       sum(sbr) / sum(nb) / 3 AS brier_mean, sum(abs(sc - sconf)) / sum(nb) AS ece
FROM wb GROUP BY model_id, week_start"""


STREAMING_CALIBRATION_DRIFT_SQL = _weekly_metrics_sql()


def _on_time_slippage_sql() -> str:
    from matchcast.plans.positions import BET_SLIPPAGE_SQL
    return BET_SLIPPAGE_SQL.replace("WHERE odds_1 > 1", "WHERE NOT (received_at > quoted_at + INTERVAL 2 HOUR) AND odds_1 > 1", 1)


STREAMING_BET_SLIPPAGE_SQL = _on_time_slippage_sql()

STREAMING_CALIBRATION_GATE_SQL = CALIBRATION_GATE_SQL
