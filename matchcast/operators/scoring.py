"""Forecast selection and scoring: which forecast of each model counts for each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.labels import truth_label
from matchcast.functions.probability import clip_renormalize

PROBA_IN = ("proba_a", "proba_d", "proba_h")
PROBA_OUT = ("p_A", "p_D", "p_H")


def used_forecasts(forecasts: DataFrame, current: DataFrame, labelled: bool = True,
                   models: list[str] | None = None) -> DataFrame:
    """Per model and match, the forecast used for evaluation, clipped and renormalised.

    The forecast used is the one with the latest ``issued_at`` strictly before the kickoff of
    the match's current fixture row (ties by larger ``forecast_id``).  It is kept only when no
    probability is null, NaN or negative; with ``labelled`` also only when the match has an
    A, D or H label.  Probabilities are clipped to [1e-6, 1 - 1e-6] and divided by their sum.

    Output: model_id, match_id, forecast_id, issued_at, kickoff_utc, league_code, season,
    truth, p_A, p_D, p_H.  The fixture side is filtered before the join, and the per-(match,
    model) choice groups by ``match_id`` first so it reuses the join's partitioning.
    """
    fx = current.select("match_id", F.col("fixture_date_utc").alias("kickoff_utc"), "league_code", "season",
                        truth_label("match_outcome").alias("truth"))
    if labelled:
        fx = fx.where(F.col("truth").isNotNull())
    fc = forecasts
    if models:
        fc = fc.where(F.col("model_id").isin(*models))
    fc = fc.select("forecast_id", "model_id", "match_id", "issued_at", *PROBA_IN)
    joined = fc.join(fx, "match_id").where(F.col("issued_at") < F.col("kickoff_utc"))
    chosen = (joined.groupBy("match_id", "model_id")
              .agg(F.max_by(F.struct("forecast_id", "issued_at", "kickoff_utc", "league_code", "season", "truth",
                                     *PROBA_IN),
                             F.struct("issued_at", "forecast_id")).alias("f"))
              .select("match_id", "model_id", "f.*"))
    valid = None
    for c in PROBA_IN:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0.0)
        valid = ok if valid is None else valid & ok
    probs = clip_renormalize(list(PROBA_IN))
    return chosen.where(valid).select(
        "model_id", "match_id", "forecast_id", "issued_at", "kickoff_utc", "league_code", "season", "truth",
        *[p.alias(n) for p, n in zip(probs, PROBA_OUT)])


def scored_forecasts(forecasts: DataFrame, current: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Forecasts used for evaluation, restricted to matches with an A, D or H label."""
    return used_forecasts(forecasts, current, labelled=True, models=models)
