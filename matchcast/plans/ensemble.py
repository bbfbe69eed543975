"""The forecasting job: Poisson and boosted models trained on past matches, blended and calibrated on later ones, tested on the latest.

The three periods follow each other, so no result shapes a forecast of its own time or before.  All that a forecast needs is saved as
one artefact, and matches are always scored from the saved artefact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.functions.labels import truth_label
from matchcast.functions.times import ntz
from matchcast.operators import boosting as B
from matchcast.operators import metrics as M
from matchcast.operators.blend import blend_loss, fit_weights
from matchcast.operators.calibration import fit_platt, platt_column
from matchcast.operators.features import POST_MATCH_COLUMNS, apply_fill, numeric_columns
from matchcast.operators.gate import MAX_BRIER, MAX_ECE
from matchcast.operators.quantiles import exact_quantiles, long_values
from matchcast.plans.common import current, scored
from matchcast.plans.features import features
from matchcast.plans.poisson import rated_probabilities, team_ratings
from matchcast.session import checkpointed, new_output_path
from matchcast.sources.tables import write_json_records, write_parquet

CALIBRATE_FROM, TEST_FROM = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)
POISSON_SHARE = 0.4
BLENDED = ("poisson_v2", "gbm_v5")
IDS = ("match_id", "home_team_id", "away_team_id", "referee_id")
BOOSTING = {"rounds": 100, "rate": 0.05, "depth": 2, "subsample": 0.9}
RATINGS = "team_id long, league_code string, attack double, defence double, mu double, home_adv double"
_EDGE = 1e-6


def _log_odds(p: str) -> Column:
    """The log odds of a probability, kept finite."""
    inside = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), F.col(p)))
    return F.log(inside / (1 - inside))


def _blended(matches: DataFrame, saved: tuple) -> DataFrame:
    """Adds the probabilities of the Poisson model (null where a team is unrated), the boosted model and their blend."""
    meta, boosted, *_ = saved
    fill = [{"column_name": c, "filled": True, "fill_value": v} for c, v in meta["fill"].items()]
    scored = B.class_margins(boosted, B.assemble(apply_fill(matches, fill), meta["features"]), prefix="_m")
    ratings = matches.sparkSession.createDataFrame([tuple(r) for r in meta["ratings"]], RATINGS)
    rated = rated_probabilities(matches.select("match_id", "league_code", "home_team_id", "away_team_id"), ratings)
    out = scored.join(rated.select("match_id", *(F.col(f"proba_{c}").alias(f"poisson_{c}") for c in CLASSES)), "match_id", "left")
    out = out.withColumns({f"boosted_{c}": F.col(f"_mp_{c}") for c in CLASSES})
    return out.withColumns({f"blend_{c}": F.coalesce(POISSON_SHARE * F.col(f"poisson_{c}") + (1 - POISSON_SHARE) * F.col(f"boosted_{c}"),
                                                     F.col(f"boosted_{c}")) for c in CLASSES})


def train_ensemble(matches: DataFrame, path: str) -> None:
    """Train on labelled matches before ``CALIBRATE_FROM``, calibrate on those before ``TEST_FROM``, and save all of it at ``path``.

    ``matches`` has one row each, with ``label`` and the feature table's columns.  Columns known only after a match, and ids, are
    never features; gaps take the training rows' medians.
    """
    labelled = matches.where("label is not null")
    train = checkpointed(labelled.where(F.col("fixture_date_utc") < ntz(CALIBRATE_FROM)))
    medians = exact_quantiles(long_values(train, numeric_columns(train, (*IDS, *POST_MATCH_COLUMNS))), [0.5])
    fill = {c: q[0.5] for c, q in sorted(medians.items())}
    if not fill:
        raise ValueError("no labelled match with features before the calibration period")
    rows = B.assemble(apply_fill(train, [{"column_name": c, "filled": True, "fill_value": v} for c, v in fill.items()]), list(fill))
    boosted = dict(zip(CLASSES, B.fit_many([(rows, c, None, BOOSTING, 42) for c in CLASSES])))
    ratings = [list(r) for r in team_ratings(train.where("home_goals is not null and away_goals is not null")).collect()]
    meta = {"features": list(fill), "fill": fill, "ratings": ratings}
    later = _blended(labelled.where((F.col("fixture_date_utc") >= ntz(CALIBRATE_FROM)) & (F.col("fixture_date_utc") < ntz(TEST_FROM))),
                     (meta, boosted))
    cells = [F.struct(F.lit(c).alias("cls"), _log_odds(f"blend_{c}").alias("score"), (F.col("label") == c).alias("is_class")) for c in CLASSES]
    sigmoids = fit_platt(later.select(F.inline(F.array(*cells))), ["cls"], "score", F.col("is_class"))
    B.save_models(path, list(fill), boosted, None, [{c: sigmoids.get((c,), (-1.0, 0.0)) for c in CLASSES}], meta)


def score_ensemble(matches: DataFrame, path: str) -> DataFrame:
    """Adds each model's probabilities and the calibrated blend, ``proba_A``, ``proba_D`` and ``proba_H``, from the artefact at ``path``."""
    saved = B.load_models(path)
    (sigmoid,) = saved[3]
    out = _blended(matches, saved).withColumns({f"_c{c}": platt_column(_log_odds(f"blend_{c}"), *map(F.lit, sigmoid[c])) for c in CLASSES})
    total = sum((F.col(f"_c{c}") for c in CLASSES), F.lit(0.0))
    return out.withColumns({f"proba_{c}": F.col(f"_c{c}") / total for c in CLASSES})


def model_record(scored: DataFrame) -> DataFrame:
    """Log loss, calibration error and mean Brier score of each model on labelled matches, and whether it is accepted."""
    models = {"poisson": "poisson", "boosted": "boosted", "calibrated_blend": "proba"}
    cells = [F.struct(F.lit(name).alias("model"), *(F.col(f"{p}_{c}").alias(f"p_{c}") for c in CLASSES)) for name, p in models.items()]
    rows = scored.where("label is not null").select(F.col("label").alias("truth"), F.inline(F.array(*cells))).where("p_A is not null")
    return M.calibration_summary(M.with_prediction(rows), ["model"]).select(
        "model", "n", "log_loss", "ece", "brier_mean", ((F.col("ece") <= MAX_ECE) & (F.col("brier_mean") <= MAX_BRIER)).alias("accepted"))


def ensemble_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibrate and save the ensemble, write how it did on the test matches, and forecast every match from ``TEST_FROM`` on."""
    table = features(spark, data_dir)
    # Two officials' rows make two rows of a match; they differ in the officials' columns alone.
    matches = table.drop("referee_id", "yellow_cards", "red_cards").dropDuplicates(["match_id"])
    matches = write_parquet(matches.withColumn("label", truth_label("match_outcome")), new_output_path(spark, "ensemble_matches"))
    path = new_output_path(spark, "ensemble")
    train_ensemble(matches, path)
    scored = checkpointed(score_ensemble(matches.where(F.col("fixture_date_utc") >= ntz(TEST_FROM)), path))
    write_json_records(model_record(scored), new_output_path(spark, "ensemble_record"))
    role = F.when(F.col("label").isNotNull(), "test").otherwise("forecast").alias("role")
    return write_parquet(scored.select("match_id", role, *(f"proba_{c}" for c in CLASSES)), new_output_path(spark, "ensemble_forecasts"))


def ensemble_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's best share of the Poisson forecast, learnt from earlier matches only, and its loss beside the fixed share's."""
    truth = lambda model: F.max(F.when(F.col("model_id") == model, F.col("p_true")))
    rows = checkpointed(scored(spark, data_dir, list(BLENDED)).groupBy("match_id")
                        .agg(F.first("season").alias("season"), F.first("kickoff_utc").alias("at"),
                             truth(BLENDED[0]).alias("first"), truth(BLENDED[1]).alias("second"))
                        .where("first is not null and second is not null"))
    starts = {r["season"]: r["start"] for r in current(spark, data_dir, ["season", "fixture_date_utc"])
              .groupBy("season").agg(F.min("fixture_date_utc").alias("start")).collect()}
    fitted = spark.createDataFrame([(s, n, w) for s, (n, w) in fit_weights(rows, starts).items()],
                                   "season string, n_fit bigint, weight_poisson double")
    return (rows.join(F.broadcast(fitted), "season").groupBy("season", "n_fit", "weight_poisson")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(blend_loss(F.col("weight_poisson"))).alias("loss_fitted"),
                 F.avg(blend_loss(F.lit(POISSON_SHARE))).alias("loss_fixed")))
