"""The forecasting job learns nothing from the period it forecasts, and beats the training shares."""

import math

import pytest
from pyspark.sql import functions as F

from matchcast import CLASSES
from matchcast.functions.labels import truth_label
from matchcast.functions.times import ntz
from matchcast.operators.features import POST_MATCH_COLUMNS
from matchcast.plans import ensemble
from matchcast.plans.features import features
from matchcast.session import new_output_path
from matchcast.sources.tables import write_parquet
from tests.conftest import data_root

PROBS = [f"proba_{c}" for c in CLASSES]


def _forecasts(spark, matches):
    path = new_output_path(spark, "test-ensemble")
    ensemble.train_ensemble(matches, path)
    return {r[0]: r[1:] for r in ensemble.score_ensemble(matches.where(F.col("fixture_date_utc") >= ntz(ensemble.TEST_FROM)), path)
            .select("match_id", *PROBS).collect()}


def test_later_results_change_no_forecast(spark, sf001):
    table = features(spark, sf001).drop("referee_id", "yellow_cards", "red_cards").dropDuplicates(["match_id"])
    matches = write_parquet(table.withColumn("label", truth_label("match_outcome")), new_output_path(spark, "test-matches"))
    later = F.col("fixture_date_utc") >= ntz(ensemble.TEST_FROM)
    known = [c for c in POST_MATCH_COLUMNS if c in matches.columns]
    changed = matches.withColumns({"label": F.when(later, "D").otherwise(F.col("label")),
                                   **{c: F.when(later, F.lit(7)).otherwise(F.col(c)) for c in known}})
    forecasts = _forecasts(spark, matches)
    again = _forecasts(spark, changed)
    assert len(forecasts) == len(again) > 30
    for match, p in forecasts.items():
        assert sum(p) == pytest.approx(1.0, abs=1e-9) and again[match] == pytest.approx(p, abs=1e-9)


def test_forecasts_beat_the_training_shares(spark):
    data = f"{data_root()}/sf0.1"
    table = features(spark, data).select("match_id", "fixture_date_utc", truth_label("match_outcome").alias("label")).distinct()
    labels = {r.match_id: r.label for r in table.where("label is not null").collect()}
    past = [r.label for r in table.where("label is not null").where(F.col("fixture_date_utc") < ntz(ensemble.CALIBRATE_FROM)).collect()]
    test = [r for r in ensemble.ensemble_forecast_run(spark, data).collect() if r.role == "test"]
    loss = -sum(math.log(r[f"proba_{labels[r.match_id]}"]) for r in test) / len(test)
    prior = -sum(math.log(past.count(labels[r.match_id]) / len(past)) for r in test) / len(test)
    assert len(test) >= 300 and loss < prior - 0.02
