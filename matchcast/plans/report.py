"""Daily and weekly report: data, feature coverage, model quality, calibration gate, anomaly cards
and risk figures side by side per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.labels import truth_label
from matchcast.operators import bets as B
from matchcast.operators import metrics as M
from matchcast.operators import odds as O
from matchcast.plans.common import FIXTURE_CONTEXT, current, scored
from matchcast.plans.monitoring import GATE_MODEL, _gate, _top
from matchcast.sources.feeds import read_feed

PERIODS = ("day", "week")


def _period(ts, unit: str):
    return F.to_date(F.date_trunc(unit, ts))


def _per_period(df: DataFrame, ts: str, aggs: list, unit: str) -> DataFrame:
    return (df.groupBy(_period(F.col(ts), unit).alias("period_start"))
            .agg(*aggs).withColumn("period", F.lit(unit)))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period (UTC day and ISO week of kickoff, bet placement or card week).

    data: current matches, labelled matches; features: share of matches with last pre-kickoff odds;
    model: scored forecasts, accuracy, log loss, mean Brier and ECE of the gated model; calibration:
    the leagues in THROTTLE or HALT that week; anomalies: weekly cards of the gated model; risk:
    bets placed, stake, settled profit and loss and bets breaching a limit.
    """
    cur = current(spark, data_dir, FIXTURE_CONTEXT + ["status", "home_goals", "away_goals"])
    snap = O.odds_snapshot(read_feed(spark, data_dir, "odds_quotes"), cur).select("match_id", F.lit(1).alias("_has"))
    matches = cur.join(snap, "match_id", "left")
    pred = scored(spark, data_dir, [GATE_MODEL])
    settled = B.settle(read_feed(spark, data_dir, "bets"), cur)
    breaches = B.risk_breaches(settled, cur).select(
        "bet_id", (F.col("breach_single") | F.col("breach_concurrent") | F.coalesce(F.col("breach_cluster"), F.lit(False)))
        .alias("_breach"))
    bets = settled.join(breaches, "bet_id", "left")
    gate = _gate(spark, data_dir)
    cards = _top(spark, data_dir).where(F.col("model_id") == GATE_MODEL)
    parts = []
    for unit in PERIODS:
        data = _per_period(matches, "fixture_date_utc", [
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(truth_label("match_outcome").isNotNull()).alias("n_labelled"),
            F.avg(F.coalesce(F.col("_has"), F.lit(0)).cast("double")).alias("odds_coverage")], unit)
        p = pred.withColumn("period_start", _period(F.col("kickoff_utc"), unit))
        model = M.calibration_summary(p, ["period_start"]).select(
            "period_start", F.col("n").alias("n_scored"), "accuracy", "log_loss", "brier_mean", "ece")
        risk = _per_period(bets, "placed_at", [
            F.count(F.lit(1)).alias("n_bets"), F.sum(F.when(F.col("result") != "invalid", F.col("stake"))).alias("stake"),
            F.sum("pnl").alias("pnl"), F.count_if(F.coalesce(F.col("_breach"), F.lit(False))).alias("n_breaches")], unit)
        row = data.join(model, "period_start", "full").join(risk.drop("period"), "period_start", "full")
        if unit == "week":
            g = gate.groupBy(F.col("week_start").alias("period_start")).agg(
                F.array_sort(F.collect_set(F.when(F.col("state") != "OK",
                                                  F.concat_ws(":", "league_code", "state")))).alias("gated_leagues"))
            c = cards.groupBy(F.col("week_start").alias("period_start")).agg(F.count(F.lit(1)).alias("n_cards"))
            row = row.join(g, "period_start", "left").join(c, "period_start", "left")
        else:
            row = (row.withColumn("gated_leagues", F.lit(None).cast("array<string>"))
                   .withColumn("n_cards", F.lit(None).cast("bigint")))
        parts.append(row.withColumn("period", F.lit(unit)))
    out = parts[0].unionByName(parts[1])
    return out.select("period", "period_start", F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
                      F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"), "odds_coverage", "n_scored", "accuracy",
                      "log_loss", "brier_mean", "ece", "gated_leagues", "n_cards",
                      F.coalesce("n_bets", F.lit(0)).alias("n_bets"), "stake", "pnl", "n_breaches")
