"""Model laws on small made-up inputs: optimality of the fits, the cross-fitting law, calibration maps."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchcast.operators import calibration as C
from matchcast.operators import poisson as P


def test_isotonic_maps_are_monotone_least_squares(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.uniform(size=200), 2)
    y = (rng.uniform(size=200) < s).astype(float)
    df = spark.createDataFrame([(0, float(a), float(b)) for a, b in zip(s, y)], "g int, score double, y double")
    x, fit = C.isotonic_maps(df, ["g"], "score", "y")[(0,)]
    assert np.all(np.diff(fit) >= -1e-12) and np.all(np.diff(x) > 0)
    ux = np.unique(s)
    means = np.array([y[s == u].mean() for u in ux])
    weights = np.array([(s == u).sum() for u in ux], dtype=float)
    assert np.allclose(np.interp(ux, x, fit), C.pool_adjacent_violators(means, weights))


def test_platt_fit_is_optimal(spark):
    rng = np.random.default_rng(9)
    s = rng.uniform(size=300)
    pos = rng.uniform(size=300) < s
    df = spark.createDataFrame([(0, float(a), bool(b)) for a, b in zip(s, pos)], "g int, score double, pos boolean")
    a, b = C.fit_platt(df, ["g"], "score", F.col("pos"))[(0,)]
    npos, nneg = pos.sum(), (~pos).sum()
    t = np.where(pos, (npos + 1) / (npos + 2), 1 / (nneg + 2))
    p = 1 / (1 + np.exp(a * s + b))
    assert abs(np.sum((t - p) * s)) < 1e-6 and abs(np.sum(t - p)) < 1e-6


def test_poisson_ratings_are_optimal(spark):
    rng = np.random.default_rng(2)
    teams = list(range(6))  # a made-up league of six teams playing each other three times
    games = [(h, a) for h in teams for a in teams if h != a] * 3
    data = [("L", h, a, int(rng.poisson(1.5)), int(rng.poisson(1.1))) for h, a in games]
    played = spark.createDataFrame(data, "league_code string, home_team_id bigint, away_team_id bigint, "
                                         "home_goals int, away_goals int")
    idx = spark.createDataFrame([("L", t, t, 6) for t in teams], "league_code string, team_id bigint, t int, n_teams int")
    b = P.fit_ratings(P.goal_observations(played, idx), {"L": 14})["L"]
    grad = np.zeros(14)
    for _, h, a, gh, ga in data:
        for y, xs in ((gh, {0: 1, 1: 1, 2 + h: 1, 8 + a: -1}), (ga, {0: 1, 2 + a: 1, 8 + h: -1})):
            lam = np.exp(sum(b[i] * v for i, v in xs.items()))
            for i, v in xs.items():
                grad[i] += (lam - y) * v
    grad[2:] += b[2:]
    assert np.max(np.abs(grad)) < 1e-6
