"""Independent Poisson goal model: team attack and defence ratings per league, and outcome
probabilities from the two teams' goal rates.

The ratings are a penalised Poisson regression per league,
  home goals ~ Poisson(exp(mu + home + att_h - def_a)),  away goals ~ Poisson(exp(mu + att_a - def_h)),
maximising the likelihood minus 0.5 * sum(att^2 + def^2).  Each Newton step is one aggregation:
every observation contributes its few non-zero gradient and Hessian entries (a bounded explode),
summed per (league, i, j); the driver solves one small system per league.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import checkpointed

MAX_GOALS = 10
MAX_ITER = 50
TOL = 1e-10


def goal_observations(played: DataFrame, team_index: DataFrame) -> DataFrame:
    """Two observations per played match (home goals, away goals) with their sparse design rows.

    Parameter layout per league: 0 mu, 1 home advantage, 2 + t attack of team t, 2 + T + t defence.
    """
    ti = team_index.select("league_code", "team_id", "t", "n_teams")
    h = ti.select("league_code", F.col("team_id").alias("home_team_id"), F.col("t").alias("th"), "n_teams")
    a = ti.select("league_code", F.col("team_id").alias("away_team_id"), F.col("t").alias("ta"))
    m = played.join(F.broadcast(h), ["league_code", "home_team_id"]).join(F.broadcast(a), ["league_code", "away_team_id"])

    def feat(i, v):
        return F.struct(i.cast("int").alias("i"), F.lit(v).cast("double").alias("v"))

    home = m.select("league_code", F.col("home_goals").cast("double").alias("y"), F.array(
        feat(F.lit(0), 1.0), feat(F.lit(1), 1.0), feat(F.lit(2) + F.col("th"), 1.0),
        feat(F.lit(2) + F.col("n_teams") + F.col("ta"), -1.0)).alias("x"))
    away = m.select("league_code", F.col("away_goals").cast("double").alias("y"), F.array(
        feat(F.lit(0), 1.0), feat(F.lit(2) + F.col("ta"), 1.0),
        feat(F.lit(2) + F.col("n_teams") + F.col("th"), -1.0)).alias("x"))
    return home.unionByName(away)


def fit_ratings(obs: DataFrame, n_params: dict, l2: float = 1.0, max_iter: int = MAX_ITER, tol: float = TOL) -> dict:
    """Newton's method per league; returns {league: parameter vector}."""
    spark = obs.sparkSession
    data = checkpointed(obs)
    coefs = {lg: np.zeros(n) for lg, n in n_params.items()}
    pen = {lg: np.r_[0.0, 0.0, np.ones(n - 2)] for lg, n in n_params.items()}
    prev = {lg: np.inf for lg in n_params}
    step = {lg: np.zeros(n) for lg, n in n_params.items()}
    done = set()
    eta = F.aggregate("x", F.lit(0.0), lambda acc, f: acc + f["v"] * F.element_at("cmap", f["i"]))
    for _ in range(max_iter):
        active = [lg for lg in coefs if lg not in done]
        if not active:
            break
        cmaps = spark.createDataFrame([(lg, {i: float(v) for i, v in enumerate(coefs[lg])}) for lg in active],
                                      "league_code string, cmap map<int,double>")
        s = data.join(F.broadcast(cmaps), "league_code").withColumn("_eta", eta).withColumn("_lam", F.exp("_eta"))
        grad = F.transform("x", lambda f: F.struct(f["i"].alias("i"), F.lit(-1).alias("j"),
                                                   ((F.col("_lam") - F.col("y")) * f["v"]).alias("val")))
        hess = F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: F.struct(
            a["i"].alias("i"), b["i"].alias("j"), (F.col("_lam") * a["v"] * b["v"]).alias("val")))))
        objv = F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j"),
                                (F.col("_lam") - F.col("y") * F.col("_eta")).alias("val")))
        parts = (s.select("league_code", F.inline(F.concat(grad, hess, objv)))
                 .groupBy("league_code", "i", "j").agg(F.sum("val").alias("val")).collect())
        by = {}
        for r in parts:
            by.setdefault(r["league_code"], []).append((r["i"], r["j"], r["val"]))
        for lg, entries in by.items():
            n = n_params[lg]
            b = coefs[lg]
            g, h, obj = np.zeros(n), np.zeros((n, n)), 0.0
            for i, j, v in entries:
                if i == -1:
                    obj = v
                elif j == -1:
                    g[i] += v
                else:
                    h[i, j] += v
            obj += 0.5 * l2 * float(np.sum(pen[lg] * b * b))
            if obj > prev[lg] + 1e-12 * max(1.0, abs(prev[lg])) and np.any(step[lg]):
                step[lg] = step[lg] / 2.0
                coefs[lg] = b + step[lg]
                if np.max(np.abs(step[lg])) < tol:
                    done.add(lg)
                continue
            prev[lg] = obj
            g += l2 * pen[lg] * b
            h += l2 * np.diag(pen[lg])
            delta = np.linalg.solve(h, g)
            step[lg] = delta
            coefs[lg] = b - delta
            if np.max(np.abs(g)) < tol or np.max(np.abs(delta)) < tol:
                done.add(lg)
    return coefs


def poisson_pmf_columns(lam: F.Column, max_goals: int = MAX_GOALS) -> list[F.Column]:
    """P(k goals) for k = 0..max_goals as unrolled column expressions."""
    return [F.exp(-lam) * F.pow(lam, F.lit(float(k))) / F.lit(float(math.factorial(k))) for k in range(max_goals + 1)]


def outcome_probabilities(lam_home: F.Column, lam_away: F.Column, max_goals: int = MAX_GOALS) -> dict[str, F.Column]:
    """Away / draw / home probabilities of two independent truncated Poisson scores, renormalised."""
    ph = poisson_pmf_columns(lam_home, max_goals)
    pa = poisson_pmf_columns(lam_away, max_goals)
    home = sum((ph[i] * pa[j] for i in range(max_goals + 1) for j in range(i)), F.lit(0.0))
    draw = sum((ph[i] * pa[i] for i in range(max_goals + 1)), F.lit(0.0))
    away = sum((ph[i] * pa[j] for i in range(max_goals + 1) for j in range(i + 1, max_goals + 1)), F.lit(0.0))
    total = home + draw + away
    return {"A": away / total, "D": draw / total, "H": home / total}
