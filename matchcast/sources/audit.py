"""Append-only audit log of run events (who, what, reference, status, time), stored as Parquet
partitioned by run id.  A run's events are written once: appending a run id that is already in
the log adds nothing, so retries are safe and earlier events never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.labels import strip_ws
from matchcast.functions.times import ntz
from matchcast.sources.tables import table_exists

AUDIT_SCHEMA = "run_id string, seq bigint, who string, what string, ref string, status string, ts timestamp_ntz"


def audit_events(decisions: DataFrame, run_id: str, run_ts: dt.datetime, who: str, what: str,
                 ref: F.Column, status: F.Column, order: list[str]) -> DataFrame:
    """Shape decisions as audit events numbered 1, 2, ... in ``order`` (a small decisions table)."""
    from pyspark.sql.window import Window
    return decisions.select(
        F.lit(run_id).alias("run_id"), F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("seq"),
        F.lit(who).alias("who"), F.lit(what).alias("what"), ref.alias("ref"), status.alias("status"),
        ntz(run_ts).alias("ts"))


def gate_history(log: DataFrame) -> DataFrame:
    """Each league's gate decisions in order, as first logged, and whether a re-run logged them differently later.

    ``log`` holds numbered events (event_id, run_id, what, ref, status, ts); repeated event ids count once.  A decision is a run's
    events on one league and week.  Leagues are ordered in one task each, which sees one small row for every decision.
    """
    from pyspark.sql.window import Window
    form = r"^([^/]+)/(\d{4}-\d{2}-\d{2})$"
    events = (log.where("what = 'gate_decision'").dropDuplicates(["event_id"])
              .select("event_id", "run_id", "ts", F.upper(strip_ws("status")).alias("status"),
                      F.regexp_extract("ref", form, 1).alias("league_code"),
                      F.regexp_extract("ref", form, 2).try_cast("date").alias("week_start"))
              .where("league_code <> '' and week_start is not null"))
    said = F.struct("status", "ts")
    decisions = events.groupBy("league_code", "week_start", "run_id").agg(
        F.min(F.struct("event_id", "status", "ts")).alias("first"), F.count(F.lit(1)).alias("n_events"),
        (F.min(said) != F.max(said)).alias("rewritten"))
    place = F.row_number().over(Window.partitionBy("league_code").orderBy("first.ts", "first.event_id")).cast("bigint")
    return decisions.select("league_code", "week_start", "run_id", "first.status", "first.ts", place.alias("seq"), "n_events", "rewritten")


def append_run(spark: SparkSession, log_path: str, events: DataFrame, run_id: str) -> DataFrame:
    """Append one run's events unless the run is already logged; return the run's logged events."""
    part = f"{log_path}/run_id={run_id}"
    if not table_exists(spark, part):
        events.where(F.col("run_id") == run_id).write.mode("append").partitionBy("run_id").parquet(log_path)
    return read_log(spark, log_path).where(F.col("run_id") == run_id)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    df = spark.read.parquet(log_path)
    return df.select("run_id", "seq", "who", "what", "ref", "status", "ts")


def data_key(data_dir: str) -> str:
    """Short stable name of a data folder, so each deployment keeps its own audit log."""
    import hashlib
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
