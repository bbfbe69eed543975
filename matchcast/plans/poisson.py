"""Poisson goal model jobs: team strength ratings per league and the outcome forecast they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.operators import poisson as P
from matchcast.plans.common import current


def _played(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["league_code", "home_team_id", "away_team_id", "status", "home_goals", "away_goals"])
    return cur.where(F.col("status").isin("FT", "AET") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def team_ratings(played: DataFrame) -> DataFrame:
    """Ratings of every team in ``played``, matches with league_code, both team ids and both goal counts."""
    spark = played.sparkSession
    teams = (played.select("league_code", F.col("home_team_id").alias("team_id"))
             .unionByName(played.select("league_code", F.col("away_team_id").alias("team_id"))).distinct())
    idx = (teams.withColumn("t", (F.row_number().over(Window.partitionBy("league_code").orderBy("team_id")) - 1).cast("int"))
           .withColumn("n_teams", F.count(F.lit(1)).over(Window.partitionBy("league_code")).cast("int")))
    rows = idx.collect()
    n_teams = {}
    for r in rows:
        n_teams[r["league_code"]] = r["n_teams"]
    index_df = spark.createDataFrame([(r["league_code"], r["team_id"], r["t"], r["n_teams"]) for r in rows],
                                     "league_code string, team_id bigint, t int, n_teams int")
    coefs = P.fit_ratings(P.goal_observations(played, index_df), {lg: 2 + 2 * n for lg, n in n_teams.items()})
    out = []
    for r in rows:
        b, n = coefs[r["league_code"]], r["n_teams"]
        out.append((r["team_id"], r["league_code"], float(b[2 + r["t"]]), float(b[2 + n + r["t"]]), float(b[0]),
                    float(b[1])))
    return spark.createDataFrame(out, "team_id bigint, league_code string, attack double, defence double, "
                                      "mu double, home_adv double")


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence rating of every team that played, with its league's base rate and home advantage."""
    return team_ratings(_played(spark, data_dir))


def poisson_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away probabilities of every current match whose two teams are rated."""
    return rated_probabilities(current(spark, data_dir, ["league_code", "home_team_id", "away_team_id"]), team_ratings(_played(spark, data_dir)))


def rated_probabilities(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Goal rates and outcome probabilities of the matches whose two teams are rated."""
    rt = ratings
    h = rt.select(F.col("team_id").alias("home_team_id"), F.col("attack").alias("att_h"),
                  F.col("defence").alias("def_h"), F.col("mu"), F.col("home_adv"), F.col("league_code").alias("_lh"))
    a = rt.select(F.col("team_id").alias("away_team_id"), F.col("attack").alias("att_a"),
                  F.col("defence").alias("def_a"))
    m = matches.join(F.broadcast(h), "home_team_id").join(F.broadcast(a), "away_team_id")
    lam_h = F.exp(F.col("mu") + F.col("home_adv") + F.col("att_h") - F.col("def_a"))
    lam_a = F.exp(F.col("mu") + F.col("att_a") - F.col("def_h"))
    m = m.withColumn("lambda_home", lam_h).withColumn("lambda_away", lam_a)
    p = P.outcome_probabilities(F.col("lambda_home"), F.col("lambda_away"))
    return m.select("match_id", "lambda_home", "lambda_away", p["A"].alias("proba_A"), p["D"].alias("proba_D"),
                    p["H"].alias("proba_H"))
