"""Shared inputs of the jobs: current fixtures and scored forecasts read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.fixtures import current_fixtures
from matchcast.operators.metrics import with_prediction
from matchcast.operators.scoring import scored_forecasts, used_forecasts
from matchcast.sources.feeds import read_feed

FIXTURE_CONTEXT = ["fixture_date_utc", "league_code", "season", "match_outcome"]


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_fixtures(read_feed(spark, data_dir, "fixtures"), columns)


def scored(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Scored forecasts of labelled matches, with pred, conf, correct, loss terms and bin."""
    cur = current(spark, data_dir, FIXTURE_CONTEXT)
    return with_prediction(scored_forecasts(read_feed(spark, data_dir, "forecasts"), cur, models))


def used(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Forecasts used per model and match, labelled or not (truth may be null)."""
    cur = current(spark, data_dir, FIXTURE_CONTEXT)
    return used_forecasts(read_feed(spark, data_dir, "forecasts"), cur, labelled=False, models=models)


# --- reference SQL fragments (DuckDB) -------------------------------------------------------

STRIP_SQL = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

CURRENT_FIXTURES_SQL = """cf AS (
  SELECT * FROM fixtures
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, feed_version DESC) = 1)"""


_STRIP_OUTCOME = STRIP_SQL.format(x="match_outcome")

LAB_SQL = f"""lab AS (
  SELECT match_id, fixture_date_utc AS kickoff_utc, league_code, season,
         CASE WHEN upper({_STRIP_OUTCOME}) IN ('A', 'D', 'H') THEN upper({_STRIP_OUTCOME}) END AS truth
  FROM cf)"""


def forecast_chain(prefix: str, labelled: bool) -> str:
    """CTEs {prefix}pick, {prefix}clipped, {prefix}scored: the forecast used per model and match,
    clipped and renormalised (restricted to labelled matches when ``labelled``).  Needs cf and lab."""
    where = "lab.truth IN ('A', 'D', 'H') AND " if labelled else ""
    p = prefix
    return f"""{p}pick AS (
  SELECT f.forecast_id, f.model_id, f.match_id, f.issued_at, f.proba_a, f.proba_d, f.proba_h,
         lab.kickoff_utc, lab.league_code, lab.season, lab.truth
  FROM forecasts f JOIN lab ON f.match_id = lab.match_id
  WHERE {where}f.issued_at < lab.kickoff_utc
  QUALIFY row_number() OVER (PARTITION BY f.model_id, f.match_id ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1),
{p}clipped AS (
  SELECT *, least(greatest(proba_a, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS ca,
            least(greatest(proba_d, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS cd,
            least(greatest(proba_h, 1e-6), {1.0 - 1e-6!r}::DOUBLE) AS ch
  FROM {p}pick
  WHERE proba_a >= 0 AND proba_d >= 0 AND proba_h >= 0
    AND NOT isnan(proba_a) AND NOT isnan(proba_d) AND NOT isnan(proba_h)),
{p}scored AS (
  SELECT model_id, match_id, forecast_id, issued_at, kickoff_utc, league_code, season, truth,
         ca / (ca + cd + ch) AS p_A, cd / (ca + cd + ch) AS p_D, ch / (ca + cd + ch) AS p_H
  FROM {p}clipped)"""


def with_ctes(*parts: str) -> str:
    """Join CTE definitions into one WITH clause prefix (without the trailing query)."""
    return "WITH " + ",\n".join(parts)


USED_FORECASTS_SQL = CURRENT_FIXTURES_SQL + ",\n" + LAB_SQL + ",\n" + forecast_chain("", False)
SCORED_FORECASTS_SQL = CURRENT_FIXTURES_SQL + ",\n" + LAB_SQL + ",\n" + forecast_chain("", True)

BIN_SQL = " + ".join(f"CASE WHEN conf >= {i * (1.0 / 15)!r}::DOUBLE THEN 1 ELSE 0 END" for i in range(1, 15))

PRED_CHAIN_SQL = f"""pred0 AS (
  SELECT *, greatest(p_A, p_D, p_H) AS conf,
         CASE WHEN p_A = greatest(p_A, p_D, p_H) THEN 'A' WHEN p_D = greatest(p_A, p_D, p_H) THEN 'D' ELSE 'H' END AS pred,
         CASE truth WHEN 'A' THEN p_A WHEN 'D' THEN p_D ELSE p_H END AS p_true,
         pow(p_A - CASE WHEN truth = 'A' THEN 1.0 ELSE 0.0 END, 2)
           + pow(p_D - CASE WHEN truth = 'D' THEN 1.0 ELSE 0.0 END, 2)
           + pow(p_H - CASE WHEN truth = 'H' THEN 1.0 ELSE 0.0 END, 2) AS brier_row
  FROM scored),
pred AS (
  SELECT *, CASE WHEN pred = truth THEN 1 ELSE 0 END AS correct,
         -ln(greatest(p_true, 2.220446049250313e-16)) AS log_loss_row,
         {BIN_SQL} AS bin
  FROM pred0)"""

PREDICTED_SQL = SCORED_FORECASTS_SQL + ",\n" + PRED_CHAIN_SQL
