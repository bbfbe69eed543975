"""The weekly calibration gate kept up to date while match results arrive, late and corrected ones included.

Four changelogs hold the state: scored matches, weekly figures, gate states and audit events.  A batch rewrites only the weeks
that its deliveries leave or enter, and derives the states of their leagues from one small row per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.times import ntz
from matchcast.operators.fixtures import current_fixtures
from matchcast.operators.gate import gate_states, week_start, weekly_calibration
from matchcast.operators.metrics import with_prediction
from matchcast.operators.scoring import PROBA_OUT, scored_forecasts
from matchcast.streaming import changelog
from matchcast.streaming.jobs import read_stream, run_available

WEEK = ["league_code", "week_start"]
MATCHES_SCHEMA = ("match_id bigint, league_code string, week_start date, ingested_at timestamp_ntz, feed_version int, "
                  "kickoff_utc timestamp_ntz, truth string, p_A double, p_D double, p_H double, left_week boolean")
WEEKS_SCHEMA = "league_code string, week_start date, n bigint, ece double, brier_mean double"
GATE_SCHEMA = f"{WEEKS_SCHEMA}, breach boolean, state string"
EVENTS_SCHEMA = "who string, what string, ref string, status string, ts timestamp_ntz"


def run_calibration_gate(spark: SparkSession, fixtures: str, forecasts: DataFrame, table: str, checkpoint: str, model: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Read fixture deliveries as a stream and return the gate: one row per league and week with scored forecasts of ``model``.

    A delivery replaces the stored one of its match if it is later, however late it arrives.  Each state that is set, changed or
    removed adds an audit event, timed by the latest delivery of its batch, so that a repeated batch writes the same events.
    """
    match_log, week_log, gate_log, event_log = (f"{table}/{name}" for name in ("matches", "weeks", "gate", "events"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = current_fixtures(batch, ["league_code", "season", "fixture_date_utc", "match_outcome", "ingested_at", "feed_version"])
        # a match's row stays under the week it was played in; left_week marks a week that it has moved away from
        stored = (changelog.latest(spark, match_log, ["match_id", *WEEK], MATCHES_SCHEMA, batch.select("match_id").distinct(), batch_id)
                  .where("not left_week"))
        order = F.struct("ingested_at", "feed_version")
        held = stored.select("match_id", order.alias("held"))
        winners = (newest.join(held, "match_id", "left").where(F.col("held").isNull() | (order > F.col("held"))).drop("held").persist())
        scored = scored_forecasts(forecasts, winners, [model]).select("match_id", "truth", *PROBA_OUT)
        entered = (winners.withColumnRenamed("fixture_date_utc", "kickoff_utc").withColumn("week_start", week_start(F.col("kickoff_utc")))
                   .join(scored, "match_id", "left").withColumn("left_week", F.lit(False)))
        moved = (stored.join(entered.select("match_id", F.struct(*WEEK).alias("to")), "match_id")
                 .where(F.struct(*WEEK) != F.col("to")).withColumn("left_week", F.lit(True)))
        columns = [f.split(" ")[0] for f in MATCHES_SCHEMA.split(", ")]
        changelog.write_batch(entered.select(columns).unionByName(moved.select(columns)), match_log, batch_id)
        winners.unpersist()

        written = spark.read.schema(f"{MATCHES_SCHEMA}, batch_id bigint").parquet(match_log).where(F.col("batch_id") == batch_id)
        touched = written.select(*WEEK).distinct()
        matches = changelog.latest(spark, match_log, ["match_id", *WEEK], MATCHES_SCHEMA, touched, batch_id + 1)
        counted = matches.where("not left_week and p_A is not null").drop("week_start")
        figures = weekly_calibration(with_prediction(counted), ["league_code"]).select(*WEEK, "n", "ece", "brier_mean")
        changelog.write_batch(touched.join(figures, WEEK, "left").fillna(0, ["n"]), week_log, batch_id)

        leagues = touched.select("league_code").distinct()
        weeks = changelog.latest(spark, week_log, WEEK, WEEKS_SCHEMA, leagues, batch_id + 1)
        # removed weeks stay as rows with n = 0 and no state
        new = gate_states(weeks.where("n > 0"), ["league_code"]).unionByName(weeks.where("n = 0"), allowMissingColumns=True)
        old = changelog.latest(spark, gate_log, WEEK, GATE_SCHEMA, leagues, batch_id)
        both = new.join(old.select(*WEEK, F.struct("n", "ece", "brier_mean", "state").alias("old")), WEEK, "left")
        changed = both.where(~F.struct("n", "ece", "brier_mean", "state").eqNullSafe(F.col("old")))
        changelog.write_batch(changed.select(*WEEK, "n", "ece", "brier_mean", "breach", "state", F.col("old.state").alias("was")),
                              gate_log, batch_id)

        decided = (spark.read.schema(f"{GATE_SCHEMA}, was string, batch_id bigint").parquet(gate_log)
                   .where((F.col("batch_id") == batch_id) & ~F.col("state").eqNullSafe(F.col("was"))))
        at = written.where("not left_week").agg(F.max("ingested_at").alias("ts")).first()["ts"]
        events = decided.select(
            F.lit("calibration_gate").alias("who"), F.lit("gate_decision").alias("what"),
            F.concat_ws("/", "league_code", F.date_format("week_start", "yyyy-MM-dd")).alias("ref"),
            F.coalesce("state", F.lit("REMOVED")).alias("status"),
            (F.lit(None).cast("timestamp_ntz") if at is None else ntz(at)).alias("ts"))
        changelog.write_batch(events, event_log, batch_id)

    run_available(read_stream(spark, fixtures, "fixtures", files_per_batch).writeStream.foreachBatch(upsert), checkpoint)
    return gate_table(spark, table)


def gate_table(spark: SparkSession, table: str) -> DataFrame:
    """The gate as of the last batch."""
    return changelog.latest(spark, f"{table}/gate", WEEK, GATE_SCHEMA).where("n > 0")


def gate_events(spark: SparkSession, table: str) -> DataFrame:
    """Every decision in the order of the batches that made it; a week's last event is its present state."""
    return spark.read.schema(f"{EVENTS_SCHEMA}, batch_id bigint").parquet(f"{table}/events")
