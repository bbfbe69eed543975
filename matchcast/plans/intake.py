"""Take in all match feeds: accepted rows become clean tables, all others go to a quarantine with the reason."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchcast.operators.intake import ACCEPTED, with_verdict
from matchcast.plans.common import STRIP_SQL
from matchcast.plans.features import _key
from matchcast.plans.monitoring import RUN_TS, audit_log_path
from matchcast.plans.quality import RAW_FEEDS
from matchcast.session import new_output_path
from matchcast.sources import audit
from matchcast.sources.feeds import FEED_SCHEMAS, read_feed


def take_in(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write every feed's rows under ``target``, divided by verdict, and return the number of rows by source and verdict."""
    known, counts = read_feed(spark, data_dir, "teams").select("team_id").distinct(), []
    for feed in RAW_FEEDS:                       # fixtures come first: the other feeds refer to the matches accepted there
        (with_verdict(read_feed(spark, data_dir, feed), feed, known)
         .write.mode("errorifexists").partitionBy("verdict").parquet(f"{target}/{feed}"))
        if feed == "fixtures":
            known = accepted_rows(spark, target, feed).select("match_id").distinct()
        counts.append(_delivered(spark, target, feed).groupBy("verdict").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(feed).alias("source"), "verdict", "n_rows"))
    return reduce(DataFrame.unionAll, counts)


def _delivered(spark: SparkSession, target: str, feed: str) -> DataFrame:
    schema = StructType([*FEED_SCHEMAS[feed].fields, StructField("verdict", StringType())])
    return spark.read.schema(schema).parquet(f"{target}/{feed}")


def accepted_rows(spark: SparkSession, target: str, feed: str) -> DataFrame:
    """A feed's clean table, with the feed's own columns; only its files are read."""
    return _delivered(spark, target, feed).where(F.col("verdict") == ACCEPTED).drop("verdict")


def quarantined_rows(spark: SparkSession, target: str, feed: str) -> DataFrame:
    """A feed's other rows, unchanged, with their verdict."""
    return _delivered(spark, target, feed).where(F.col("verdict") != ACCEPTED)


def raw_feed_intake(spark: SparkSession, data_dir: str, run_id: str = "intake-0001", run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Take in all match feeds, log one audit event per source, and return the number of rows by source and verdict."""
    counts = take_in(spark, data_dir, new_output_path(spark, "intake"))
    totals = counts.groupBy("source").agg(F.sum("n_rows").alias("n"),
                                          F.sum(F.when(F.col("verdict") == ACCEPTED, F.col("n_rows")).otherwise(0)).alias("kept"))
    status = F.concat_ws(" ", F.lit("accepted"), "kept", F.lit("of"), "n")
    events = audit.audit_events(totals, run_id, run_ts, "feed_intake", "intake", F.col("source"), status, ["source"])
    audit.append_run(spark, audit_log_path(spark, data_dir), events, run_id)
    return counts


def _verdicts_sql(feed: str) -> str:
    finite = lambda c: f"isfinite({c})"
    good = {"odds_quotes": " AND ".join(f"{finite(c)} AND {c} > 1" for c in ("odds_1", "odds_x", "odds_2")),
            "forecasts": " AND ".join(f"{finite(c)} AND {c} >= 0" for c in ("proba_a", "proba_d", "proba_h")),
            "bets": f"isfinite(stake) AND stake > 0 AND upper({STRIP_SQL.format(x='selection')}) IN ('1', 'X', '2')"}.get(feed, "true")
    key = _key("match_id") if feed == "weather_obs" else "match_id"
    known = ("home_team_id IN (SELECT team_id FROM teams) AND away_team_id IN (SELECT team_id FROM teams)" if feed == "fixtures"
             else "k IN (SELECT match_id FROM v_fixtures WHERE verdict = 'accepted')")
    columns = ", ".join(FEED_SCHEMAS[feed].names)
    return f"""v_{feed} AS (
  SELECT *, CASE WHEN k IS NULL THEN 'no_key' WHEN copy > 1 THEN 'repeat' WHEN NOT coalesce({known}, false) THEN 'unknown'
                 WHEN NOT coalesce({good}, false) THEN 'bad_value' ELSE 'accepted' END AS verdict
  FROM (SELECT *, {key} AS k, row_number() OVER (PARTITION BY {columns}) AS copy FROM {feed}))"""


RAW_FEED_INTAKE_SQL = "WITH " + ",\n".join(map(_verdicts_sql, RAW_FEEDS)) + "\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS source, verdict, count(*) AS n_rows FROM v_{f} GROUP BY verdict" for f in RAW_FEEDS)
