"""Weekly drift from saved summaries keeps within its error bounds of exact shares."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from matchcast.operators import drift
from matchcast.plans import features as FP


def _bins(values, edges):
    return np.bincount(np.searchsorted(edges, values, side="left"), minlength=10) / len(values)


def test_weekly_drift_is_close_to_exact_shares(spark, sf001):
    got = {(r["week_start"], r["column_name"]): r for r in FP.weekly_feature_drift(spark, sf001).collect()}
    feat = FP.features(spark, sf001).toPandas()
    days = feat["fixture_date_utc"].dt.normalize()
    feat["week"] = (days - days.dt.weekday.map(lambda d: dt.timedelta(days=d)))
    expected = set()
    for week in feat["week"].unique():
        back = (week - feat["week"]).dt.days // 7
        for c in {c for _, c in got}:
            values = feat[c].astype(float)
            now, past = values[back.between(0, 2)].dropna(), values[back.between(3, 54)].dropna()
            if not len(now) or not len(past):
                continue
            key = (week.date(), c)
            expected.add(key)
            r = got[key]
            assert (r["n_base"], r["n_current"]) == (len(past), len(now))
            assert r["edges"] == sorted(r["edges"])
            for i, e in enumerate(r["edges"], 1):
                assert np.mean(past < e) <= i / 10 + 0.01 and np.mean(past <= e) >= i / 10 - 0.01, (key, i)
            assert np.allclose(r["base_shares"], _bins(past, r["edges"]), atol=0.02)
            assert np.allclose(r["shares"], _bins(now, r["edges"]), atol=0.02)
            s, b = np.maximum(r["shares"], 0.01), np.maximum(r["base_shares"], 0.01)
            assert abs(r["psi"] - np.sum((s - b) * np.log(s / b))) < 1e-9
            assert r["status"] == ("OK" if r["psi"] <= 0.2 else "DRIFT")
    assert set(got) == expected


def test_large_weeks_and_gaps(spark):
    rows = (spark.range(60000).select(
        F.date_add(F.lit("2025-01-06").cast("date"), (F.col("id") % 5 * 7).cast("int")).cast("timestamp_ntz").alias("fixture_date_utc"),
        F.when(F.col("id") % 5 < 4, F.col("id") % 1000).alias("steady"),
        (F.col("id") % 1000 + F.when(F.col("id") % 5 == 4, 900).otherwise(0)).alias("moved"),
        F.lit(float("nan")).alias("never")))
    summaries = drift.weekly_summaries(rows, ["steady", "moved", "never"]).cache()
    got = {(str(r["week_start"]), r["column_name"]): r for r in drift.weekly_drift(summaries).collect()}
    assert set(got) == {(w, c) for w in ("2025-01-27", "2025-02-03") for c in ("steady", "moved")}
    last = got["2025-02-03", "steady"]             # no value in the week itself, but in the two before it
    assert last["n_current"] == 24000 and last["status"] == "OK" and np.allclose(last["shares"], 0.1, atol=0.02)
    assert got["2025-02-03", "moved"]["status"] == "DRIFT"
    first, final = F.col("week_start") == "2025-01-06", F.col("week_start") == "2025-02-03"
    two = {r["column_name"]: r["status"] for r in drift.drift_between(summaries, first, final).collect()}
    assert two == {"moved": "DRIFT"}
