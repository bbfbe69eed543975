"""Probability transforms and pick jobs over the forecast feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.picks import threshold_pick
from matchcast.functions.probability import any_null, argmax_index, argmax_label, fair_odds, floored_softmax
from matchcast.functions.probability import clip_renormalize as clip_probabilities
from matchcast.functions.probability import top_probability
from matchcast.operators import metrics as M
from matchcast.operators.predictions import with_draw_rule
from matchcast.plans.common import SCORED_FORECASTS_SQL, scored
from matchcast.session import new_output_path
from matchcast.sources.feeds import read_feed
from matchcast.sources.tables import write_json_records, write_parquet

RAW = ("proba_a", "proba_d", "proba_h")


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (first class wins ties) and its unscaled probability for each forecast."""
    f = read_feed(spark, data_dir, "forecasts").where(~any_null(RAW))
    return f.select("forecast_id", argmax_index(RAW).cast("int").alias("y_pred"),
                    argmax_label(RAW).alias("y_pred_label"), top_probability(RAW).alias("conf"))


ARGMAX_PREDICTIONS_SQL = """
SELECT forecast_id,
       (CASE WHEN proba_a = greatest(proba_a, proba_d, proba_h) THEN 0
             WHEN proba_d = greatest(proba_a, proba_d, proba_h) THEN 1 ELSE 2 END)::INTEGER AS y_pred,
       CASE WHEN proba_a = greatest(proba_a, proba_d, proba_h) THEN 'A'
            WHEN proba_d = greatest(proba_a, proba_d, proba_h) THEN 'D' ELSE 'H' END AS y_pred_label,
       greatest(proba_a, proba_d, proba_h) AS conf
FROM forecasts WHERE proba_a IS NOT NULL AND proba_d IS NOT NULL AND proba_h IS NOT NULL"""


def clip_renormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every forecast's probabilities to [1e-6, 1 - 1e-6] and rescale them to sum to one."""
    f = read_feed(spark, data_dir, "forecasts")
    return f.select("forecast_id", *[c.alias(n) for c, n in zip(clip_probabilities(RAW), ("p_A", "p_D", "p_H"))])


CLIP_RENORMALIZE_SQL = f"""
WITH c AS (
  SELECT forecast_id,
         least(greatest(proba_a, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS a,
         least(greatest(proba_d, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS d,
         least(greatest(proba_h, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS h,
         proba_a IS NULL OR proba_d IS NULL OR proba_h IS NULL AS has_null
  FROM forecasts)
SELECT forecast_id,
       CASE WHEN NOT has_null THEN a / (a + d + h) END AS p_A,
       CASE WHEN NOT has_null THEN d / (a + d + h) END AS p_D,
       CASE WHEN NOT has_null THEN h / (a + d + h) END AS p_H
FROM c"""


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three forecast columns as raw scores and turn them into floored softmax probabilities."""
    f = read_feed(spark, data_dir, "forecasts").where(~any_null(RAW))
    return f.select("forecast_id", *[c.alias(n) for c, n in zip(floored_softmax(RAW), ("p_A", "p_D", "p_H"))])


SOFTMAX_SCORES_SQL = """
WITH m AS (
  SELECT forecast_id, proba_a AS a, proba_d AS d, proba_h AS h, greatest(proba_a, proba_d, proba_h) AS mx
  FROM forecasts WHERE proba_a IS NOT NULL AND proba_d IS NOT NULL AND proba_h IS NOT NULL),
e AS (SELECT forecast_id, exp(a - mx) AS ea, exp(d - mx) AS ed, exp(h - mx) AS eh FROM m),
q AS (SELECT forecast_id, greatest(ea / (ea + ed + eh), 1e-4) AS qa, greatest(ed / (ea + ed + eh), 1e-4) AS qd,
             greatest(eh / (ea + ed + eh), 1e-4) AS qh FROM e)
SELECT forecast_id, qa / (qa + qd + qh) AS p_A, qd / (qa + qd + qh) AS p_D, qh / (qa + qd + qh) AS p_H FROM q"""


def price_fair_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote 1X2 decimal odds as 1.06 / p, clipped to [1.15, 15]; a zero probability prices at 15."""
    f = read_feed(spark, data_dir, "forecasts").where(~any_null(RAW))
    return f.select("forecast_id", fair_odds("proba_h").alias("odds_1"), fair_odds("proba_d").alias("odds_x"),
                    fair_odds("proba_a").alias("odds_2"))


PRICE_FAIR_ODDS_SQL = """
SELECT forecast_id,
       CASE WHEN proba_h = 0 THEN 15.0 ELSE least(greatest(1.06::DOUBLE / proba_h, 1.15::DOUBLE), 15.0::DOUBLE) END AS odds_1,
       CASE WHEN proba_d = 0 THEN 15.0 ELSE least(greatest(1.06::DOUBLE / proba_d, 1.15::DOUBLE), 15.0::DOUBLE) END AS odds_x,
       CASE WHEN proba_a = 0 THEN 15.0 ELSE least(greatest(1.06::DOUBLE / proba_a, 1.15::DOUBLE), 15.0::DOUBLE) END AS odds_2
FROM forecasts WHERE proba_a IS NOT NULL AND proba_d IS NOT NULL AND proba_h IS NOT NULL"""


def draw_rule_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks from the draw rule (m = 0.10, min_conf = 0.54) for every scored forecast."""
    return with_draw_rule(scored(spark, data_dir)).select("forecast_id", "pick_label", "pick_conf")


_DRAW_RULE_SQL = SCORED_FORECASTS_SQL + """,
r AS (
  SELECT *, greatest(p_A, p_D, p_H) AS top,
         greatest(least(p_A, p_D), least(greatest(p_A, p_D), p_H)) AS second
  FROM scored),
k AS (
  SELECT *,
    CASE WHEN (abs(p_H - p_A) <= 0.1::DOUBLE
               AND (p_D >= greatest(p_A, p_H) - 0.1::DOUBLE OR p_D >= 0.33::DOUBLE - 0.1::DOUBLE / 2.0::DOUBLE))
              OR (top < 0.54::DOUBLE AND top - second <= 0.75::DOUBLE * 0.1::DOUBLE) THEN 'D'
         WHEN p_A = top THEN 'A' WHEN p_D = top THEN 'D' ELSE 'H' END AS pick_label
  FROM r),
picks AS (
  SELECT *, CASE pick_label WHEN 'A' THEN p_A WHEN 'D' THEN p_D ELSE p_H END AS pick_conf FROM k)"""

DRAW_RULE_PICKS_SQL = "WITH " + _DRAW_RULE_SQL + """
SELECT forecast_id, pick_label, pick_conf FROM picks"""


def threshold_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative rule: a draw unless the top class reaches 0.54 and leads the second by 0.10."""
    s = scored(spark, data_dir)
    return s.select("forecast_id", threshold_pick(F.col("p_A"), F.col("p_D"), F.col("p_H")).alias("pick_label"))


THRESHOLD_PICKS_SQL = "WITH " + SCORED_FORECASTS_SQL + """,
r AS (
  SELECT *, greatest(p_A, p_D, p_H) AS top,
         greatest(least(p_A, p_D), least(greatest(p_A, p_D), p_H)) AS second
  FROM scored)
SELECT forecast_id,
       CASE WHEN top < 0.54::DOUBLE OR top - second < 0.1::DOUBLE THEN 'D'
            WHEN p_H = top THEN 'H' WHEN p_D = top THEN 'D' ELSE 'A' END AS pick_label
FROM r"""


def _written_confusion(picks: DataFrame) -> DataFrame:
    """Write each model's pick confusion matrix, all nine cells, and return it."""
    counts = M.confusion_counts(picks, ["model_id"], truth="truth", predicted="pick_label")
    return write_parquet(M.confusion_long(counts, ["model_id"]), new_output_path(picks.sparkSession, "picks_confusion"))


def _picks_report(picks: DataFrame) -> DataFrame:
    counts = M.confusion_counts(picks, ["model_id"], truth="truth", predicted="pick_label")
    f1 = M.macro_f1(counts, ["model_id"])
    summary = picks.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("pick_label") == F.col("truth"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.count_if(F.col("pick_label") == "D").alias("n_draw_picks"),
        F.count_if(F.col("truth") == "D").alias("n_true_draws"))
    return summary.join(f1, "model_id").select("model_id", "n", "accuracy", "macro_f1", "n_draw_picks",
                                               "n_true_draws")


def picks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy and macro F1 of the draw-rule picks against the truth, and draw counts.

    The confusion matrix behind them is written to the shared output folder.
    """
    picks = with_draw_rule(scored(spark, data_dir))
    _written_confusion(picks)
    return _picks_report(picks)


PICKS_REPORT_SQL = "WITH " + _DRAW_RULE_SQL + """,
cls AS (SELECT c FROM (VALUES ('A'), ('D'), ('H')) v(c)),
per AS (
  SELECT p.model_id, cls.c,
         sum(CASE WHEN p.truth = cls.c AND p.pick_label = cls.c THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN p.pick_label = cls.c THEN 1 ELSE 0 END)::DOUBLE AS npred,
         sum(CASE WHEN p.truth = cls.c THEN 1 ELSE 0 END)::DOUBLE AS ntrue
  FROM picks p CROSS JOIN cls GROUP BY p.model_id, cls.c),
f AS (
  SELECT model_id, c,
         CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS pr, CASE WHEN ntrue > 0 THEN tp / ntrue ELSE 0 END AS rc
  FROM per),
f1 AS (SELECT model_id, avg(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) AS macro_f1
       FROM f GROUP BY model_id)
SELECT p.model_id, count(*) AS n, avg(CASE WHEN pick_label = truth THEN 1.0 ELSE 0.0 END) AS accuracy,
       any_value(f1.macro_f1) AS macro_f1,
       count(*) FILTER (WHERE pick_label = 'D') AS n_draw_picks, count(*) FILTER (WHERE truth = 'D') AS n_true_draws
FROM picks p JOIN f1 ON p.model_id = f1.model_id GROUP BY p.model_id"""


def make_picks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole picks job: label the scored predictions, apply the draw rule, write picks and their report."""
    picks = with_draw_rule(scored(spark, data_dir)).select(
        "forecast_id", "model_id", "match_id", F.col("truth").alias("y_true_label"), F.col("pred").alias("y_pred_label"),
        F.col("p_A").alias("proba_A"), F.col("p_D").alias("proba_D"), F.col("p_H").alias("proba_H"),
        "pick_label", "pick_conf")
    written = write_parquet(picks, new_output_path(spark, "picks"))
    report_in = written.withColumnRenamed("y_true_label", "truth")
    _written_confusion(report_in)
    write_json_records(_picks_report(report_in), new_output_path(spark, "picks_report"))
    return written


MAKE_PICKS_RUN_SQL = "WITH " + _DRAW_RULE_SQL + """
SELECT forecast_id, model_id, match_id, truth AS y_true_label,
       CASE WHEN p_A = top THEN 'A' WHEN p_D = top THEN 'D' ELSE 'H' END AS y_pred_label,
       p_A AS proba_A, p_D AS proba_D, p_H AS proba_H, pick_label, pick_conf
FROM picks"""
