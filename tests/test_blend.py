"""Blend weights have the lowest loss over earlier matches, and later outcomes never change them."""

import numpy as np
from pyspark.sql import functions as F

from matchcast.operators.blend import fit_weights
from matchcast.plans.common import scored
from matchcast.plans.ensemble import ensemble_weight_fit


def test_weights_reach_the_lowest_loss(spark, sf001):
    got = ensemble_weight_fit(spark, sf001).collect()
    p = scored(spark, sf001, ["poisson_v2", "gbm_v5"]).select("match_id", "model_id", "season", "kickoff_utc", "p_true").toPandas()
    wide = p.pivot(index="match_id", columns="model_id", values="p_true").dropna()
    rows = p.drop_duplicates("match_id").set_index("match_id").loc[wide.index]
    first = spark.read.parquet(f"{sf001}/fixtures.parquet").toPandas().sort_values(["ingested_at", "feed_version"]).drop_duplicates(
        "match_id", keep="last").groupby("season")["fixture_date_utc"].min()
    loss = lambda w, sel: -np.log(w * wide["poisson_v2"][sel] + (1 - w) * wide["gbm_v5"][sel]).mean()
    assert got
    for r in got:
        fit, test = rows["kickoff_utc"] < first[r["season"]], rows["season"] == r["season"]
        assert (r["n_fit"], r["n_test"]) == (fit.sum(), test.sum())
        lowest = min(loss(w, fit) for w in np.linspace(0, 1, 2001))
        assert 0 <= r["weight_poisson"] <= 1 and loss(r["weight_poisson"], fit) <= lowest + 1e-9
        assert np.isclose(r["loss_fitted"], loss(r["weight_poisson"], test)) and np.isclose(r["loss_fixed"], loss(0.4, test))


def test_ends_of_the_range_and_periods_without_rows(spark):
    day = lambda i: F.date_add(F.lit("2025-01-01").cast("date"), i).cast("timestamp_ntz")
    rows = spark.range(50).select(day(F.col("id").cast("int")).alias("at"), F.lit(0.7).alias("first"), F.lit(0.2).alias("second"))
    starts = {n: rows.select(day(F.lit(i)).alias("d")).first()["d"] for n, i in (("none", 0), ("some", 10), ("all", 99))}
    assert fit_weights(rows, starts) == {"some": (10, 1.0), "all": (50, 1.0)}
