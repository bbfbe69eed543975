"""Fixture feed operators: the current row per match, merges, appends and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.times import ntz
from matchcast.session import output_root


def current_fixtures(fixtures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per match: the delivery with the latest ``ingested_at``, ties by greater ``feed_version``.

    ``columns`` limits the carried columns (``match_id`` is always kept), so the aggregation
    moves only what the caller needs.  The choice is a grouped ``max_by``, which Spark
    pre-aggregates on the map side before shuffling on ``match_id``.
    """
    cols = [c for c in (columns or fixtures.columns) if c != "match_id"]
    order = F.struct(F.col("ingested_at"), F.col("feed_version"))
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_cur")
    return fixtures.groupBy("match_id").agg(picked).select("match_id", *[F.col(f"_cur.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a current-fixtures table; the latest delivery per match wins.

    The merge is order-independent and idempotent: (current ∪ batch) reduced by the same
    latest-delivery rule, so merging A then B equals merging both, and re-merging changes nothing.
    """
    cols = current.columns
    return current_fixtures(current.unionByName(batch.select(*cols)), cols).select(*cols)


def recent_window(current: DataFrame, league: str, as_of: dt.datetime, weeks: int = 3) -> DataFrame:
    """Matches of one league whose kickoff lies in [as_of - weeks, as_of)."""
    start = as_of - dt.timedelta(weeks=weeks)
    return current.where((F.col("league_code") == F.lit(league))
                         & (F.col("fixture_date_utc") >= ntz(start))
                         & (F.col("fixture_date_utc") < ntz(as_of)))


def number_new_keys(target: DataFrame, batch: DataFrame, key: str = "match_id",
                    order_by: tuple[str, ...] = ("fixture_date_utc", "home_team_id", "away_team_id"),
                    n_partitions: int | None = None) -> DataFrame:
    """Give batch rows consecutive keys after the target's largest key (from 1 for an empty target).

    Ranks follow ``order_by``.  The rank is a distributed zip-with-index: the batch is range
    partitioned and sorted on the ordering columns, checkpointed so that partition contents are
    fixed, and each row gets its partition's offset (cumulative counts of the earlier partitions,
    one small row per partition) plus its position inside the partition.  No single task sees
    the whole batch.
    """
    output_root(batch.sparkSession)
    base = target.agg(F.max(key).alias("m")).first()["m"] or 0
    n = n_partitions or batch.sparkSession.sparkContext.defaultParallelism
    staged = (batch.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    counts = sorted((r["_pid"], r["n"]) for r in staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for pid, cnt in counts:
        offsets[pid] = running
        running += cnt
    offset_of = batch.sparkSession.createDataFrame(list(offsets.items()), "_pid int, _off bigint")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (staged.join(F.broadcast(offset_of), "_pid")
            .withColumn(key, F.lit(base).cast("bigint") + F.col("_off") + local + F.lit(1))
            .drop("_pid", "_pos", "_off"))
