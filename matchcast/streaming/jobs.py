"""Streaming jobs over the forecast and quote feeds.

Each job reads its feed with ``readStream`` (files of the feed's folder or file, optionally a
bounded number per micro-batch), keeps its state in a checkpoint folder, and writes through a sink
that survives restarts: the file sink for appended picks (exactly once), and batch-id partitioned
changelogs for tables updated by key.  ``availableNow`` triggers process what has arrived and stop,
so the same call both catches up after a stop and runs on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.labels import truth_label
from matchcast.functions.probability import clip_renormalize
from matchcast.operators import metrics as M
from matchcast.operators import odds as O
from matchcast.operators.gate import week_start
from matchcast.operators.predictions import with_draw_rule
from matchcast.sources.feeds import FEED_SCHEMAS
from matchcast.streaming import changelog

LATE_AFTER_HOURS = 2
PROBS = ("proba_a", "proba_d", "proba_h")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a feed folder as it is, a single file as a one-name glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a feed as a stream of Parquet files with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def run_available(query_builder, checkpoint: str) -> None:
    """Process all that has arrived since the checkpoint, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def forecast_picks(forecasts: DataFrame) -> DataFrame:
    """Stateless: valid forecasts clipped, renormalised and picked with the draw rule."""
    valid = None
    for c in PROBS:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0.0)
        valid = ok if valid is None else valid & ok
    p = clip_renormalize(list(PROBS))
    rows = forecasts.where(valid).select("forecast_id", "model_id", "match_id",
                                         *[x.alias(n) for x, n in zip(p, ("p_A", "p_D", "p_H"))])
    return with_draw_rule(rows).select("forecast_id", "model_id", "match_id", "pick_label", "pick_conf")


def run_forecast_picks(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append picks for newly arrived forecasts to the ``sink`` table, exactly once across restarts."""
    stream = forecast_picks(read_stream(spark, source, "forecasts", files_per_batch))
    run_available(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


def run_odds_snapshot(spark: SparkSession, source: str, current: DataFrame, table: str, checkpoint: str,
                      files_per_batch: int | None = None, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Keep the per-match odds snapshot up to date from the quote stream.

    Quotes received more than ``late_after_hours`` after their price time are dropped; repeated
    quote ids are dropped within the event-time watermark (a repeat can only arrive inside the same
    window, or it would be late); usable quotes are joined to static kickoff times and reduced per
    (match, bookmaker) in checkpointed state.  Each micro-batch writes the changed pairs and the
    re-derived snapshot rows of their matches to batch-partitioned changelogs.
    """
    q = read_stream(spark, source, "odds_quotes", files_per_batch)
    late = F.col("received_at") > F.col("quoted_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    # watermarks need a zoned timestamp; only differences between arrival times matter here
    q = (q.where(~late).withColumn("_arrival", F.col("received_at").cast("timestamp"))
         .withWatermark("_arrival", f"{late_after_hours} hours")
         .dropDuplicatesWithinWatermark(["quote_id"]))
    usable = q.where((F.col("quote_kind") != "live") & O.valid_quote()).join(
        current.select("match_id", F.col("fixture_date_utc").alias("kickoff_utc")), "match_id").where(
        F.col("quoted_at") <= F.col("kickoff_utc"))
    order = F.struct("quoted_at", "quote_id")
    price = F.struct(*[F.col(c) for c in O.ODDS], F.col("quoted_at"), F.col("quote_id"))
    pairs = usable.groupBy("match_id", "bookmaker_id").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.min_by(price, order).alias("open"), F.max_by(price, order).alias("last"))
    pair_log, snap_log = f"{table}/pairs", f"{table}/snapshot"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, pair_log, batch_id)
        touched = batch.select("match_id").distinct()
        state = changelog.latest(spark, pair_log, ["match_id", "bookmaker_id"], only=touched)
        changelog.write_batch(O.snapshot(state), snap_log, batch_id)

    run_available(pairs.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return snapshot_table(spark, table)


SNAPSHOT_SCHEMA = ("match_id bigint, odds_1_open double, odds_x_open double, odds_2_open double, odds_1_last double, "
                   "odds_x_last double, odds_2_last double, last_quoted_at timestamp_ntz, n_quotes bigint, "
                   "n_bookmakers bigint")


def snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    return changelog.latest(spark, f"{table}/snapshot", ["match_id"], SNAPSHOT_SCHEMA)


METRICS_SCHEMA = ("model_id string, week_start date, n bigint, accuracy double, log_loss double, brier_mean double, "
                  "ece double")


def run_calibration_drift(spark: SparkSession, source: str, current: DataFrame, table: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep weekly calibration metrics per model up to date from the forecast stream.

    Forecasts are joined to static fixture outcomes; per (model, match) the state keeps the latest
    pre-kickoff forecast (a re-issue replaces the earlier one).  Each micro-batch writes the changed
    forecasts, then recomputes the metrics of the (model, week) groups they touch from the current
    forecasts of those groups only.
    """
    fx = current.select("match_id", F.col("fixture_date_utc").alias("kickoff_utc"),
                        truth_label("match_outcome").alias("truth")).where(F.col("truth").isNotNull())
    f = read_stream(spark, source, "forecasts", files_per_batch).join(fx, "match_id").where(
        F.col("issued_at") < F.col("kickoff_utc"))
    latest_fc = f.groupBy("model_id", "match_id").agg(
        F.max_by(F.struct("forecast_id", "issued_at", "kickoff_utc", "truth", *PROBS),
                 F.struct("issued_at", "forecast_id")).alias("f"))
    fc_log, metrics_log = f"{table}/forecasts", f"{table}/metrics"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("model_id", "match_id", "f.*").withColumn(
            "week_start", week_start(F.col("kickoff_utc"))).persist()
        changelog.write_batch(rows, fc_log, batch_id)
        touched = rows.select("model_id", "week_start").distinct()
        cur = changelog.latest(spark, fc_log, ["model_id", "match_id"], only=touched)
        changelog.write_batch(weekly_metrics(cur, touched), metrics_log, batch_id)
        rows.unpersist()

    run_available(latest_fc.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return metrics_table(spark, table)


def weekly_metrics(cur: DataFrame, touched: DataFrame) -> DataFrame:
    """Metrics per (model, week) over the current forecasts that are valid; a touched group whose
    forecasts are all invalid gets null metrics and n = 0 (it is then dropped when reading)."""
    valid = None
    for c in PROBS:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0.0)
        valid = ok if valid is None else valid & ok
    p = clip_renormalize(list(PROBS))
    good = cur.where(valid).select("model_id", "week_start", "truth",
                                   *[x.alias(n) for x, n in zip(p, ("p_A", "p_D", "p_H"))])
    s = M.calibration_summary(M.with_prediction(good), ["model_id", "week_start"])
    s = s.select("model_id", "week_start", "n", "accuracy", "log_loss", "brier_mean", "ece")
    return touched.join(s, ["model_id", "week_start"], "left").fillna(0, ["n"])


def metrics_table(spark: SparkSession, table: str) -> DataFrame:
    t = changelog.latest(spark, f"{table}/metrics", ["model_id", "week_start"], METRICS_SCHEMA)
    return t.where(F.col("n") > 0).select(*[c.split(" ")[0] for c in METRICS_SCHEMA.split(", ")])
