"""The approximate jobs stay inside their stated error bounds against exact answers."""

import duckdb
import numpy as np

from matchcast.plans import features as FP
from matchcast.plans import quality as Q
from tests.conftest import data_root


def test_approx_distinct_within_bounds(spark):
    d = f"{data_root()}/sf0.01"
    for r in Q.approx_distinct_profile(spark, d).collect():
        exact = duckdb.sql(f'select count(distinct "{r["column_name"]}") from \'{d}/{r["table_name"]}.parquet\'').fetchall()[0][0]
        if exact < 100:
            assert r["approx_distinct"] == exact, r
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, r


def test_approx_deciles_bracket_their_rank(spark):
    d = f"{data_root()}/sf0.01"
    feat = FP.features(spark, d).toPandas()
    for r in FP.approx_feature_quantiles(spark, d).collect():
        vals = feat[r["column_name"]].astype(float).dropna().to_numpy()
        vals = vals[~np.isnan(vals)]
        if len(vals) == 0:
            assert r["value"] is None
            continue
        lt, le = np.mean(vals < r["value"]), np.mean(vals <= r["value"])
        assert lt <= r["q"] + 0.01 and le >= r["q"] - 0.01, r
