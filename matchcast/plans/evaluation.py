"""Evaluation jobs over scored forecasts: one pass per report, all models at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.operators import metrics as M
from matchcast.plans.common import PREDICTED_SQL, scored
from matchcast.session import new_output_path
from matchcast.sources.tables import write_json_records


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per model: sample count, classes, accuracy, log loss, summed Brier and 15-bin ECE.

    The records are written as JSON (one per model) and the written records are returned.
    """
    s = M.calibration_summary(scored(spark, data_dir), ["model_id"])
    out = s.select(
        "model_id", F.col("n").alias("n_samples"), F.array(*[F.lit(c) for c in CLASSES]).alias("classes"),
        F.struct("accuracy", "log_loss", F.col("brier_sum").alias("brier_multiclass"),
                 F.col("ece").alias("ece_15bins")).alias("metrics"))
    return write_json_records(out, new_output_path(spark, "evaluation_summary"))


EVALUATION_SUMMARY_SQL = "WITH " + PREDICTED_SQL + """,
bins AS (
  SELECT model_id, bin, count(*) AS nb, sum(correct) AS sc, sum(conf) AS sconf,
         sum(log_loss_row) AS sll, sum(brier_row) AS sbr
  FROM pred GROUP BY model_id, bin)
SELECT model_id, sum(nb)::BIGINT AS n_samples, ['A', 'D', 'H'] AS classes,
       {'accuracy': sum(sc) / sum(nb), 'log_loss': sum(sll) / sum(nb), 'brier_multiclass': sum(sbr) / sum(nb),
        'ece_15bins': sum(abs(sc - sconf)) / sum(nb)} AS metrics
FROM bins GROUP BY model_id"""


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of forecasts whose most probable class is the truth, per model and league."""
    return (scored(spark, data_dir).groupBy("model_id", "league_code")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("correct").cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


ACCURACY_BY_GROUP_SQL = "WITH " + PREDICTED_SQL + """
SELECT model_id, league_code, count(*) AS n, sum(correct)::BIGINT AS n_correct, sum(correct) / count(*) AS accuracy
FROM pred GROUP BY model_id, league_code"""


def log_loss_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the true outcome per model and season."""
    return (scored(spark, data_dir).groupBy("model_id", "season")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("log_loss_row").alias("log_loss")))


LOG_LOSS_BY_GROUP_SQL = "WITH " + PREDICTED_SQL + """
SELECT model_id, season, count(*) AS n, avg(log_loss_row) AS log_loss FROM pred GROUP BY model_id, season"""


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both multiclass Brier forms per model: summed over classes (0-2) and averaged over classes."""
    return (scored(spark, data_dir).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("brier_row").alias("brier_sum"))
            .withColumn("brier_mean", F.col("brier_sum") / F.lit(float(len(CLASSES)))))


BRIER_SCORES_SQL = "WITH " + PREDICTED_SQL + """
SELECT model_id, count(*) AS n, avg(brier_row) AS brier_sum, avg(brier_row) / 3 AS brier_mean
FROM pred GROUP BY model_id"""


def expected_calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-bin ECE of top-class confidence per model, closed and open last bin."""
    s = M.calibration_summary(scored(spark, data_dir), ["model_id"], with_open=True)
    return s.select("model_id", "n", F.lit(M.N_BINS).alias("n_bins"), "ece", "ece_open")


EXPECTED_CALIBRATION_ERROR_SQL = "WITH " + PREDICTED_SQL + """,
bins AS (
  SELECT model_id, bin, count(*) AS nb, sum(correct) AS sc, sum(conf) AS sconf,
         sum(CASE WHEN conf < 1 THEN correct ELSE 0 END) AS osc,
         sum(CASE WHEN conf < 1 THEN conf ELSE 0 END) AS osconf
  FROM pred GROUP BY model_id, bin)
SELECT model_id, sum(nb)::BIGINT AS n, 15 AS n_bins, sum(abs(sc - sconf)) / sum(nb) AS ece,
       sum(abs(osc - osconf)) / sum(nb) AS ece_open
FROM bins GROUP BY model_id"""


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and non-empty confidence bin: range, count, mean confidence and accuracy."""
    return M.reliability(scored(spark, data_dir), ["model_id"])


RELIABILITY_TABLE_SQL = "WITH " + PREDICTED_SQL + """
SELECT model_id, bin::INTEGER AS bin_index, printf('%.2f-%.2f', bin / 15.0, (bin + 1) / 15.0) AS bin,
       count(*) AS count, avg(conf) AS confidence, avg(correct) AS accuracy
FROM pred GROUP BY model_id, bin"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted outcome counts per model, all nine pairs, zeros included."""
    return M.confusion_long(M.confusion_counts(scored(spark, data_dir), ["model_id"]), ["model_id"])


CONFUSION_MATRIX_SQL = "WITH " + PREDICTED_SQL + """,
pairs AS (SELECT t.c AS true_label, p.c AS pred_label FROM (VALUES ('A'), ('D'), ('H')) t(c), (VALUES ('A'), ('D'), ('H')) p(c)),
models AS (SELECT DISTINCT model_id FROM pred),
counts AS (SELECT model_id, truth, pred, count(*) AS n FROM pred GROUP BY ALL)
SELECT m.model_id, pairs.true_label, pairs.pred_label, coalesce(c.n, 0)::BIGINT AS n
FROM models m CROSS JOIN pairs
LEFT JOIN counts c ON c.model_id = m.model_id AND c.truth = pairs.true_label AND c.pred = pairs.pred_label"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: precision, recall, F1 and support for A, D, H plus macro and weighted averages."""
    return M.class_report(M.confusion_counts(scored(spark, data_dir), ["model_id"]), ["model_id"])


_PER_CLASS_SQL = PREDICTED_SQL + """,
cls AS (SELECT c FROM (VALUES ('A'), ('D'), ('H')) v(c)),
per AS (
  SELECT p.model_id, cls.c,
         sum(CASE WHEN p.truth = cls.c AND p.pred = cls.c THEN 1 ELSE 0 END)::DOUBLE AS tp,
         sum(CASE WHEN p.pred = cls.c THEN 1 ELSE 0 END)::DOUBLE AS npred,
         sum(CASE WHEN p.truth = cls.c THEN 1 ELSE 0 END) AS ntrue,
         count(*) AS n
  FROM pred p CROSS JOIN cls GROUP BY p.model_id, cls.c),
prf AS (
  SELECT model_id, c, ntrue, n,
         CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS precision,
         CASE WHEN ntrue > 0 THEN tp / ntrue ELSE 0 END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM prf)"""

CLASSIFICATION_REPORT_SQL = "WITH " + _PER_CLASS_SQL + """
SELECT model_id, c AS row_label, precision, recall, f1, ntrue::BIGINT AS support FROM f
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), max(n)::BIGINT FROM f GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(precision * ntrue) / max(n), sum(recall * ntrue) / max(n),
       sum(f1 * ntrue) / max(n), max(n)::BIGINT FROM f GROUP BY model_id"""


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean F1 over A, D and H per model."""
    return M.macro_f1(M.confusion_counts(scored(spark, data_dir), ["model_id"]), ["model_id"])


MACRO_F1_SQL = "WITH " + _PER_CLASS_SQL + """
SELECT model_id, avg(f1) AS macro_f1 FROM f GROUP BY model_id"""


def league_calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, league and season: n, accuracy, log loss, summed Brier and 15-bin ECE."""
    s = M.calibration_summary(scored(spark, data_dir), ["model_id", "league_code", "season"])
    return s.select("model_id", "league_code", "season", "n", "accuracy", "log_loss", "brier_sum", "ece")


LEAGUE_CALIBRATION_SUMMARY_SQL = "WITH " + PREDICTED_SQL + """,
bins AS (
  SELECT model_id, league_code, season, bin, count(*) AS nb, sum(correct) AS sc, sum(conf) AS sconf,
         sum(log_loss_row) AS sll, sum(brier_row) AS sbr
  FROM pred GROUP BY ALL)
SELECT model_id, league_code, season, sum(nb)::BIGINT AS n, sum(sc) / sum(nb) AS accuracy,
       sum(sll) / sum(nb) AS log_loss, sum(sbr) / sum(nb) AS brier_sum, sum(abs(sc - sconf)) / sum(nb) AS ece
FROM bins GROUP BY model_id, league_code, season"""
