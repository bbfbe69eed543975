"""Monitoring jobs: the weekly calibration gate and its audit trail, rolling calibration drift,
model-versus-market comparison, anomaly cards and their precision."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast import CLASSES
from matchcast.functions.labels import truth_label
from matchcast.operators import anomalies as A
from matchcast.operators import metrics as M
from matchcast.operators import odds as O
from matchcast.operators.gate import CARDS_KEPT, STAKE_FACTOR, gate_states, states_before, weekly_calibration
from matchcast.operators.portfolio import portfolios
from matchcast.operators.sampling import key_bucket, rank_within
from matchcast.plans.common import (CURRENT_FIXTURES_SQL, FIXTURE_CONTEXT, LAB_SQL, PRED_CHAIN_SQL, PREDICTED_SQL,
                                    STRIP_SQL, USED_FORECASTS_SQL, current, forecast_chain, scored, with_ctes)
from matchcast.plans.features import FEATURE_CHAIN_SQL, features
from matchcast.plans.market import MARKET_CHAIN_SQL, SNAPSHOT_CHAIN_SQL
from matchcast.session import checkpointed, new_output_path, output_root
from matchcast.sources import audit
from matchcast.sources.feeds import read_feed
from matchcast.sources.tables import write_parquet
from matchcast.operators.scoring import used_forecasts

GATE_MODEL = "ensemble_v1"
RUN_TS = dt.datetime(2026, 3, 1, 0, 0, 0)


def _gate(spark: SparkSession, data_dir: str, model: str = GATE_MODEL) -> DataFrame:
    weekly = weekly_calibration(scored(spark, data_dir, [model]), ["league_code"])
    g = gate_states(weekly, ["league_code"])
    return g.select("league_code", "week_start", "n", "ece", "brier_mean", "breach", "state")


def calibration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly gate per league for the ensemble model: OK, THROTTLE or HALT, recovering after two good weeks."""
    return _gate(spark, data_dir)


GATE_CHAIN_SQL = """gbins AS (
  SELECT league_code, date_trunc('week', kickoff_utc)::DATE AS week_start, bin, count(*) AS nb,
         sum(correct) AS sc, sum(conf) AS sconf, sum(brier_row) AS sbr
  FROM pred WHERE model_id = 'ensemble_v1' GROUP BY ALL),
gw AS (
  SELECT league_code, week_start, sum(nb)::BIGINT AS n, sum(abs(sc - sconf)) / sum(nb) AS ece,
         sum(sbr) / sum(nb) / 3 AS brier_mean
  FROM gbins GROUP BY league_code, week_start),
gb AS (SELECT *, NOT (ece <= 0.03 AND brier_mean <= 0.19) AS breach FROM gw),
gp AS (SELECT *, lag(breach) OVER (PARTITION BY league_code ORDER BY week_start) AS prev FROM gb),
gs AS (SELECT *, CASE WHEN breach AND prev THEN 'HALT' WHEN NOT breach AND NOT prev THEN 'NORMAL' END AS setm FROM gp),
gm AS (SELECT *, coalesce(last_value(setm IGNORE NULLS) OVER (PARTITION BY league_code ORDER BY week_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'NORMAL') AS mark FROM gs),
gate AS (
  SELECT league_code, week_start, n, ece, brier_mean, breach,
         CASE WHEN mark = 'HALT' THEN 'HALT' WHEN breach OR coalesce(prev, false) THEN 'THROTTLE' ELSE 'OK' END AS state
  FROM gm)"""

GATE_WEEKLY_SQL = PREDICTED_SQL + ",\n" + GATE_CHAIN_SQL

CALIBRATION_GATE_SQL = "WITH " + GATE_WEEKLY_SQL + "\nSELECT * FROM gate"


def audit_log_path(spark: SparkSession, data_dir: str) -> str:
    """The append-only audit log kept for the deployment that reads ``data_dir``."""
    return f"{output_root(spark)}/audit_log/{audit.data_key(data_dir)}"


def weekly_gate_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the logged gate decisions in order; ``rewritten`` marks those that a re-run logged differently later."""
    return audit.gate_history(read_feed(spark, data_dir, "run_audit"))


WEEKLY_GATE_AUDIT_HISTORY_SQL = f"""WITH e AS (
  SELECT event_id, run_id, ts, upper({STRIP_SQL.format(x="status")}) AS status, split_part(ref, '/', 1) AS league_code,
         try_cast(split_part(ref, '/', 2) AS DATE) AS week_start
  FROM run_audit WHERE what = 'gate_decision' AND regexp_full_match(ref, '[^/]+/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
f AS (
  SELECT *, first_value(status) OVER d AS status_1, first_value(ts) OVER d AS ts_1, first_value(event_id) OVER d AS id_1
  FROM e WHERE week_start IS NOT NULL WINDOW d AS (PARTITION BY league_code, week_start, run_id ORDER BY event_id)),
g AS (
  SELECT league_code, week_start, run_id, status_1, ts_1, id_1, count(*) AS n_events,
         bool_or(status IS DISTINCT FROM status_1 OR ts IS DISTINCT FROM ts_1) AS rewritten
  FROM f GROUP BY ALL)
SELECT league_code, week_start, run_id, status_1 AS status, ts_1 AS ts,
       row_number() OVER (PARTITION BY league_code ORDER BY ts_1 NULLS FIRST, id_1) AS seq, n_events, rewritten
FROM g"""


def gate_decision_events(gate: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    ref = F.concat(F.col("league_code"), F.lit("/"), F.date_format("week_start", "yyyy-MM-dd"))
    return audit.audit_events(gate, run_id, run_ts, "calibration_gate", "gate_decision", ref, F.col("state"),
                              ["league_code", "week_start"])


def calibration_gate_run(spark: SparkSession, data_dir: str, run_id: str = "run-0001",
                         run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Run the gate for all leagues and append each decision to the audit log once per run id."""
    events = gate_decision_events(_gate(spark, data_dir), run_id, run_ts)
    logged = audit.append_run(spark, audit_log_path(spark, data_dir), events, run_id)
    return logged.select("run_id", "who", "what", "ref", "status", "ts")


CALIBRATION_GATE_RUN_SQL = "WITH " + GATE_WEEKLY_SQL + """
SELECT 'run-0001' AS run_id, 'calibration_gate' AS who, 'gate_decision' AS what,
       league_code || '/' || strftime(week_start, '%Y-%m-%d') AS ref, state AS status,
       TIMESTAMP '2026-03-01 00:00:00' AS ts
FROM gate"""


def _market(spark: SparkSession, data_dir: str):
    cur = current(spark, data_dir, FIXTURE_CONTEXT)
    snap = O.odds_snapshot(read_feed(spark, data_dir, "odds_quotes"), cur)
    return cur, snap, O.market_probabilities(snap)


def _gap_ev(spark: SparkSession, data_dir: str, models: list[str] | None = None, market=None) -> DataFrame:
    cur, snap, mkt = market or _market(spark, data_dir)
    used = used_forecasts(read_feed(spark, data_dir, "forecasts"), cur, labelled=False, models=models)
    return A.gap_and_ev(used, mkt, snap)


def gap_and_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, match and 1X2 selection: model and market probability, their gap, and EV at the last odds."""
    return _gap_ev(spark, data_dir).select("model_id", "match_id", "selection", "odds", "mp", "mip", "gap", "ev")


GEV_CHAIN_SQL = """gev0 AS (
  SELECT s.model_id, s.match_id, s.kickoff_utc, s.league_code, v.selection,
         CASE v.selection WHEN '1' THEN p.odds_1_last WHEN 'X' THEN p.odds_x_last ELSE p.odds_2_last END AS odds,
         CASE v.selection WHEN '1' THEN s.p_H WHEN 'X' THEN s.p_D ELSE s.p_A END AS mp,
         CASE v.selection WHEN '1' THEN k.mip_H WHEN 'X' THEN k.mip_D ELSE k.mip_A END AS mip
  FROM uscored s JOIN snap p ON s.match_id = p.match_id JOIN mkt k ON s.match_id = k.match_id
       CROSS JOIN (VALUES ('1'), ('X'), ('2')) v(selection)),
gev AS (SELECT *, mp - mip AS gap, mp * odds - 1 AS ev FROM gev0)"""

GAP_EV_SQL = with_ctes(CURRENT_FIXTURES_SQL, LAB_SQL, forecast_chain("u", False), SNAPSHOT_CHAIN_SQL, MARKET_CHAIN_SQL,
                       GEV_CHAIN_SQL)

GAP_AND_EV_SQL = GAP_EV_SQL + "\nSELECT model_id, match_id, selection, odds, mp, mip, gap, ev FROM gev"

CONFIDENCE_COLUMNS = ["odds_1_last", "odds_x_last", "odds_2_last", "home_overall_rating", "away_overall_rating"]


def _missing_share(spark: SparkSession, data_dir: str, snap: DataFrame | None = None) -> float:
    from matchcast.operators.features import missing
    feat = features(spark, data_dir, snap)
    types = {f.name: f.dataType for f in feat.schema.fields}
    row = feat.agg(F.count(F.lit(1)).alias("n"),
                   reduce(add, [F.count_if(missing(c, types[c])) for c in CONFIDENCE_COLUMNS]).alias("m")).first()
    return row["m"] / (row["n"] * len(CONFIDENCE_COLUMNS)) if row["n"] else 1.0


def _confidence(spark: SparkSession, data_dir: str, snap: DataFrame | None = None) -> DataFrame:
    ece = M.calibration_summary(scored(spark, data_dir), ["model_id"]).select("model_id", "ece")
    return A.confidence(ece, _missing_share(spark, data_dir, snap))


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model health 0-100 per model: calibration error against the 0.03 target, weighted by data completeness."""
    return _confidence(spark, data_dir)


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    market = _market(spark, data_dir)
    conf = _confidence(spark, data_dir, market[1])
    surv = A.surviving_candidates(_gap_ev(spark, data_dir, market=market), conf)
    top = A.top_k(surv, ["model_id", "week_start"])
    return top.select("model_id", "week_start", "rank", "match_id", "kickoff_utc", "selection", "odds", "mp", "mip",
                      "gap", "ev", "confidence", A.card_notes().alias("notes"))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly top three model-versus-market anomalies per model: large gap, healthy model, positive value."""
    return _top(spark, data_dir)


def weekly_anomaly_cards(spark: SparkSession, data_dir: str, run_id: str = "cards-run",
                         run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Ensemble anomaly cards per league and week, cut back (THROTTLE: rank 1 at 0.25 stake) or stopped
    (HALT) by the calibration gate; each league-week decision is audited and the cards are written.

    A week's own results aren't known when its cards are issued, so the gate's latest earlier week decides."""
    market = _market(spark, data_dir)
    conf = _confidence(spark, data_dir, market[1]).where(F.col("model_id") == GATE_MODEL)
    surv = A.surviving_candidates(_gap_ev(spark, data_dir, [GATE_MODEL], market=market), conf)
    group = ["league_code", "week_start"]
    ranked = checkpointed(A.top_k(surv, group))
    gate = checkpointed(states_before(ranked.select(*group).distinct(), _gate(spark, data_dir), ["league_code"]))
    kept = F.lit(0)
    for state, k in CARDS_KEPT.items():
        kept = F.when(F.col("gate_state") == state, F.lit(k)).otherwise(kept)
    factor = F.lit(0.0)
    for state, f in STAKE_FACTOR.items():
        factor = F.when(F.col("gate_state") == state, F.lit(f)).otherwise(factor)
    cards = (ranked.join(gate, group)
             .where(F.col("rank") <= kept)
             .select("league_code", "week_start", "rank", "match_id", "selection", "odds", "mp", "mip", "gap", "ev",
                     "gate_state", factor.alias("stake_factor")))
    events = gate_decision_events(gate.withColumnRenamed("gate_state", "state"), run_id, run_ts)
    audit.append_run(spark, audit_log_path(spark, data_dir), events, run_id)
    return write_parquet(cards, new_output_path(spark, "anomaly_cards"))


def anomaly_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: share of top anomaly cards whose selection won, against the 0.6 target."""
    cur = current(spark, data_dir, ["match_outcome"]).select("match_id", truth_label("match_outcome").alias("truth"))
    won = (F.when(F.col("selection") == "1", F.col("truth") == "H").when(F.col("selection") == "X", F.col("truth") == "D")
           .otherwise(F.col("truth") == "A"))
    cards = _top(spark, data_dir).join(cur.where(F.col("truth").isNotNull()), "match_id")
    return (cards.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if(won).alias("n_won"))
            .withColumn("precision", F.col("n_won") / F.col("n_cards"))
            .withColumn("meets_target", F.col("precision") >= A.PRECISION_TARGET))


def model_vs_market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and mean Brier per league, season and source (each model, and the market's implied probabilities)."""
    cur, snap, mkt = _market(spark, data_dir)
    models = scored(spark, data_dir).select("league_code", "season", F.col("model_id").alias("source"), "match_id",
                                            "truth", "p_A", "p_D", "p_H")
    lab = cur.select("match_id", "league_code", "season", truth_label("match_outcome").alias("truth")).where(
        F.col("truth").isNotNull())
    market = mkt.join(lab, "match_id").select("league_code", "season", F.lit("market").alias("source"), "match_id",
                                              "truth", F.col("mip_A").alias("p_A"), F.col("mip_D").alias("p_D"),
                                              F.col("mip_H").alias("p_H"))
    rows = M.with_prediction(models.unionByName(market))
    return (rows.groupBy("league_code", "season", "source")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("log_loss_row").alias("log_loss"),
                 (F.avg("brier_row") / F.lit(float(len(CLASSES)))).alias("brier_mean")))


MODEL_VS_MARKET_SCORES_SQL = with_ctes(PREDICTED_SQL, SNAPSHOT_CHAIN_SQL, MARKET_CHAIN_SQL) + """,
mrows AS (
  SELECT l.league_code, l.season, 'market' AS source, l.truth,
         k.mip_A AS pa, k.mip_D AS pd, k.mip_H AS ph
  FROM mkt k JOIN lab l ON k.match_id = l.match_id WHERE l.truth IN ('A', 'D', 'H')),
allrows AS (
  SELECT league_code, season, model_id AS source, truth, p_A AS pa, p_D AS pd, p_H AS ph FROM pred
  UNION ALL SELECT * FROM mrows)
SELECT league_code, season, source, count(*) AS n,
       avg(-ln(greatest(CASE truth WHEN 'A' THEN pa WHEN 'D' THEN pd ELSE ph END, 2.220446049250313e-16))) AS log_loss,
       avg(pow(pa - CASE WHEN truth = 'A' THEN 1.0 ELSE 0.0 END, 2) + pow(pd - CASE WHEN truth = 'D' THEN 1.0 ELSE 0.0 END, 2)
           + pow(ph - CASE WHEN truth = 'H' THEN 1.0 ELSE 0.0 END, 2)) / 3 AS brier_mean
FROM allrows GROUP BY league_code, season, source"""

ENSEMBLE_WEIGHTS = {"poisson_v2": 0.4, "gbm_v5": 0.6}
"""Member models of the blended forecast and their fixed weights."""


def weighted_ensemble(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """One blended forecast per match that has a used forecast from every member model."""
    weights = weights or ENSEMBLE_WEIGHTS
    cur = current(spark, data_dir, FIXTURE_CONTEXT)
    used = used_forecasts(read_feed(spark, data_dir, "forecasts"), cur, labelled=False, models=list(weights))
    wcol = F.lit(0.0)
    for m, w in weights.items():
        wcol = F.when(F.col("model_id") == m, F.lit(w)).otherwise(wcol)
    return (used.withColumn("_w", wcol).groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("_k"),
                 *[F.sum(F.col("_w") * F.col(f"p_{c}")).alias(f"proba_{c}") for c in CLASSES])
            .where(F.col("_k") == len(weights)).drop("_k"))


WEIGHTED_ENSEMBLE_SQL = "WITH " + USED_FORECASTS_SQL + """
SELECT p.match_id, 0.4 * p.p_A + 0.6 * g.p_A AS proba_A, 0.4 * p.p_D + 0.6 * g.p_D AS proba_D,
       0.4 * p.p_H + 0.6 * g.p_H AS proba_H
FROM scored p JOIN scored g ON p.match_id = g.match_id
WHERE p.model_id = 'poisson_v2' AND g.model_id = 'gbm_v5'"""

DRIFT_WINDOW = 200
DRIFT_BLOCK = 20000


def rolling_drift(pred: DataFrame, window: int = DRIFT_WINDOW, block: int = DRIFT_BLOCK,
                  n_bins: int = M.N_BINS) -> DataFrame:
    """Trailing ``window``-forecast ECE and mean Brier per model, and whether each rose against the
    value ``window`` positions earlier.

    Positions come from a two-level rank; each model's sequence is cut into blocks of ``block``
    positions and the last ``window - 1`` rows of a block are copied into the next one, so the
    sliding windows run per (model, block) and no model's history sits in one task.
    """
    lo_hi = pred.agg(F.min(F.unix_micros(F.col("kickoff_utc").cast("timestamp"))).alias("lo"),
                     F.max(F.unix_micros(F.col("kickoff_utc").cast("timestamp"))).alias("hi")).first()
    if lo_hi["lo"] is None:
        return pred.sparkSession.createDataFrame(
            [], "model_id string, match_id bigint, position bigint, ece_200 double, brier_200 double, "
                "rising_ece boolean, rising_brier boolean")
    p = pred.withColumn("_t", F.unix_micros(F.col("kickoff_utc").cast("timestamp")))
    ranked = rank_within(p, ["model_id"], [F.col("kickoff_utc"), F.col("match_id")],
                         key_bucket("_t", lo_hi["lo"], lo_hi["hi"]))
    ranked = ranked.withColumn("position", F.col("rank") + 1).withColumn("_blk", F.floor(F.col("rank") / block))
    halo = (ranked.where(F.pmod(F.col("rank"), F.lit(block)) >= block - (window - 1))
            .withColumn("_blk", F.col("_blk") + 1).withColumn("_halo", F.lit(True)))
    rows = ranked.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy("model_id", "_blk").orderBy("position").rowsBetween(-(window - 1), 0)
    diff = F.col("correct") - F.col("conf")
    sums = [F.sum(F.when(F.col("bin") == b, diff).otherwise(F.lit(0.0))).over(w).alias(f"_d{b}") for b in range(n_bins)]
    rolled = rows.select("model_id", "match_id", "position", "_halo", *sums,
                         F.sum("brier_row").over(w).alias("_br"))
    ece = reduce(add, [F.abs(F.col(f"_d{b}")) for b in range(n_bins)]) / F.lit(float(window))
    cur = (rolled.where(~F.col("_halo") & (F.col("position") >= window))
           .select("model_id", "match_id", "position", ece.alias("ece_200"),
                   (F.col("_br") / F.lit(float(window * len(CLASSES)))).alias("brier_200")))
    prev = cur.select("model_id", (F.col("position") + window).alias("position"),
                      F.col("ece_200").alias("_pe"), F.col("brier_200").alias("_pb"))
    return (cur.join(prev, ["model_id", "position"], "left")
            .select("model_id", "match_id", "position", "ece_200", "brier_200",
                    (F.col("ece_200") > F.col("_pe")).alias("rising_ece"),
                    (F.col("brier_200") > F.col("_pb")).alias("rising_brier")))


def rolling_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 200-forecast calibration error and Brier score per model, flagging rises against the previous 200."""
    return rolling_drift(scored(spark, data_dir))


_ROLL_BINS = ",\n         ".join(
    f"sum(CASE WHEN bin = {b} THEN correct - conf ELSE 0 END) OVER w AS d{b}" for b in range(15))

ROLLING_CALIBRATION_DRIFT_SQL = "WITH " + PREDICTED_SQL + f""",
pos AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY kickoff_utc, match_id) AS position FROM pred),
roll AS (
  SELECT model_id, match_id, position,
         {_ROLL_BINS},
         sum(brier_row) OVER w AS br
  FROM pos WINDOW w AS (PARTITION BY model_id ORDER BY position ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
cur AS (
  SELECT model_id, match_id, position, ({" + ".join(f"abs(d{b})" for b in range(15))}) / 200.0 AS ece_200,
         br / 600.0 AS brier_200
  FROM roll WHERE position >= 200)
SELECT c.model_id, c.match_id, c.position, c.ece_200, c.brier_200, c.ece_200 > p.ece_200 AS rising_ece,
       c.brier_200 > p.brier_200 AS rising_brier
FROM cur c LEFT JOIN cur p ON c.model_id = p.model_id AND p.position = c.position - 200"""



CONFIDENCE_CHAIN_SQL = """ms AS (
  SELECT (count(*) FILTER (WHERE odds_1_last IS NULL OR isnan(odds_1_last))
          + count(*) FILTER (WHERE odds_x_last IS NULL OR isnan(odds_x_last))
          + count(*) FILTER (WHERE odds_2_last IS NULL OR isnan(odds_2_last))
          + count(*) FILTER (WHERE home_overall_rating IS NULL OR isnan(home_overall_rating))
          + count(*) FILTER (WHERE away_overall_rating IS NULL OR isnan(away_overall_rating))) / (5.0 * count(*)) AS missing_share
  FROM feat),
mbins AS (SELECT model_id, bin, count(*) AS nb, sum(correct) AS sc, sum(conf) AS sconf FROM pred GROUP BY ALL),
mece AS (SELECT model_id, sum(abs(sc - sconf)) / sum(nb) AS ece FROM mbins GROUP BY model_id),
conf AS (
  SELECT model_id, ece, missing_share,
         100.0 * CASE WHEN ece = 0 THEN 1.0 ELSE least(1.0, 0.03 / ece) END * (1 - missing_share) AS confidence
  FROM mece CROSS JOIN ms)"""

CONFIDENCE_SQL = with_ctes(CURRENT_FIXTURES_SQL, LAB_SQL, forecast_chain("", True), PRED_CHAIN_SQL, SNAPSHOT_CHAIN_SQL,
                           FEATURE_CHAIN_SQL, CONFIDENCE_CHAIN_SQL)

CONFIDENCE_SCORE_SQL = CONFIDENCE_SQL + "\nSELECT * FROM conf"

SURVIVORS_CHAIN_SQL = """cand AS (
  SELECT g.*, c.confidence, date_trunc('week', g.kickoff_utc)::DATE AS week_start
  FROM gev g JOIN conf c ON g.model_id = c.model_id
  WHERE g.gap >= 0.06 AND g.ev > 0 AND c.confidence >= 75),
surv AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY model_id, match_id
                             ORDER BY ev DESC, CASE selection WHEN '1' THEN 0 WHEN 'X' THEN 1 ELSE 2 END) = 1)"""

SURVIVORS_SQL = with_ctes(CURRENT_FIXTURES_SQL, LAB_SQL, forecast_chain("", True), PRED_CHAIN_SQL, SNAPSHOT_CHAIN_SQL,
                          FEATURE_CHAIN_SQL, CONFIDENCE_CHAIN_SQL, forecast_chain("u", False), MARKET_CHAIN_SQL,
                          GEV_CHAIN_SQL, SURVIVORS_CHAIN_SQL)

ANOMALY_PRECISION_SQL = SURVIVORS_SQL + """,
top AS (
  SELECT * FROM surv
  QUALIFY row_number() OVER (PARTITION BY model_id, week_start ORDER BY ev DESC, match_id) <= 3),
won AS (
  SELECT t.model_id, CASE t.selection WHEN '1' THEN l.truth = 'H' WHEN 'X' THEN l.truth = 'D' ELSE l.truth = 'A' END AS w
  FROM top t JOIN lab l ON t.match_id = l.match_id WHERE l.truth IN ('A', 'D', 'H'))
SELECT model_id, count(*) AS n_cards, count(*) FILTER (WHERE w) AS n_won,
       count(*) FILTER (WHERE w) / count(*) AS precision, count(*) FILTER (WHERE w) / count(*) >= 0.6 AS meets_target
FROM won GROUP BY model_id"""

WEEKLY_ANOMALY_CARDS_SQL = SURVIVORS_SQL + ",\n" + GATE_CHAIN_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_code, week_start ORDER BY ev DESC, match_id) AS rk
  FROM surv WHERE model_id = 'ensemble_v1'),
gated AS (
  SELECT r.*, coalesce(g.state, 'OK') AS gate_state
  FROM ranked r ASOF LEFT JOIN gate g ON r.league_code = g.league_code AND r.week_start > g.week_start)
SELECT league_code, week_start, rk::INTEGER AS rank, match_id, selection, odds, mp, mip, gap, ev, gate_state,
       CASE gate_state WHEN 'OK' THEN 1.0 WHEN 'THROTTLE' THEN 0.25 ELSE 0.0 END AS stake_factor
FROM gated WHERE rk <= CASE gate_state WHEN 'OK' THEN 3 WHEN 'THROTTLE' THEN 1 ELSE 0 END"""


def anomaly_card_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the weekly top three cards would have earned per model and season, at one unit a card."""
    cur = current(spark, data_dir, ["season", "match_outcome"]).select(
        "match_id", "season", truth_label("match_outcome").alias("truth"))
    return A.backtest(_top(spark, data_dir).join(cur, "match_id"))


ANOMALY_CARD_BACKTEST_SQL = SURVIVORS_SQL + """,
top AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, week_start ORDER BY ev DESC, match_id) AS rk FROM surv
  QUALIFY rk <= 3),
played AS (
  SELECT t.model_id, l.season, t.week_start, t.rk, t.odds,
         l.truth = CASE t.selection WHEN '1' THEN 'H' WHEN 'X' THEN 'D' ELSE 'A' END AS won
  FROM top t JOIN lab l ON t.match_id = l.match_id WHERE l.truth IS NOT NULL),
runs AS (
  SELECT *, CASE WHEN won THEN odds - 1 ELSE -1 END AS gain, sum(gain) OVER w AS run FROM played
  WINDOW w AS (PARTITION BY model_id, season ORDER BY week_start, rk)),
peaks AS (SELECT *, greatest(0, max(run) OVER (PARTITION BY model_id, season ORDER BY week_start, rk)) - run AS drop_ FROM runs)
SELECT model_id, season, count(*) AS n_cards, count(*) FILTER (WHERE won) AS n_won, round(sum(gain), 6) AS profit,
       round(sum(gain) / count(*), 6) AS roi, round(greatest(max(drop_), 0), 6) AS max_drawdown
FROM peaks GROUP BY model_id, season"""


def weekly_card_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's best set of up to three cards a week that share no match, team, or league and day; written as a table."""
    market = _market(spark, data_dir)
    cards = A.healthy_candidates(_gap_ev(spark, data_dir, market=market), _confidence(spark, data_dir, market[1]))
    teams = current(spark, data_dir, ["home_team_id", "away_team_id"])
    return write_parquet(portfolios(cards.withColumn("day", F.to_date("kickoff_utc")).join(teams, "match_id")),
                         new_output_path(spark, "card_portfolio"))
