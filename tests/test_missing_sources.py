"""Jobs over a folder where some feeds are missing: side feeds become nulls, fixtures are required."""

import shutil

import pytest
from pyspark.sql import functions as F

from matchcast.plans import features as FP
from matchcast.plans import quality as Q
from tests.conftest import data_root


@pytest.fixture
def partial_dir(tmp_path):
    src = f"{data_root()}/sf0.001"
    for name in ("fixtures", "odds_quotes", "forecasts", "bets", "teams"):
        shutil.copy(f"{src}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_missing_side_feeds_give_null_columns(spark, partial_dir):
    feat = FP.build_feature_table(spark, partial_dir)
    rows = feat.collect()
    assert rows and all(r["home_xg"] is None and r["referee_id"] is None and r["temperature_celsius"] is None
                        for r in rows)
    assert feat.where(F.col("odds_1_last").isNotNull()).count() > 0


def test_missing_fixtures_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        FP.build_feature_table(spark, str(tmp_path))


def test_unreadable_sources_are_reported(spark, partial_dir):
    rows = {r["source"]: r for r in Q.raw_source_quality(spark, partial_dir).collect()}
    assert rows["weather_obs"]["status"] == "ERROR" and rows["weather_obs"]["rows"] == 0
    assert rows["weather_obs"]["mean_missing_pct"] is None
    assert rows["fixtures"]["status"] in ("OK", "WARNING") and rows["fixtures"]["rows"] > 0
