"""Streaming jobs give the batch answer regardless of micro-batch boundaries and restarts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from matchcast.operators.odds import odds_snapshot
from matchcast.sources.feeds import FEED_SCHEMAS
from matchcast.streaming import jobs as J


def _quotes():
    # made-up quotes for two matches: a late one, a repeated one, a live one and a bad price
    t = dt.datetime(2025, 3, 1, 12, 0)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 10, 7, "open", t, t, 2.0, 3.2, 3.9), (2, 10, 8, "move", t + h, t + h, 2.1, 3.1, 3.7),
        (3, 10, 7, "move", t + 2 * h, t + 9 * h, 1.9, 3.3, 4.2),            # late: ignored
        (2, 10, 8, "move", t + h, t + h, 2.1, 3.1, 3.7),                    # repeated quote id
        (4, 10, 7, "last", t + 3 * h, t + 3 * h, 2.2, 3.0, 3.5),
        (5, 10, 7, "live", t + 5 * h, t + 5 * h, 1.5, 4.0, 6.0),            # in play
        (6, 20, 9, "open", t, t, 0.0, 3.0, 2.5),                            # bad price
        (7, 20, 9, "move", t + h, t + h + dt.timedelta(minutes=30), 1.8, 3.4, 4.4),
        (8, 20, 9, "close", t + 2 * h, t + 2 * h, 1.7, 3.5, 4.9),
    ]
    return rows


def test_odds_snapshot_stream_matches_batch_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, table, ck = f"{root}/src", f"{root}/table", f"{root}/ck"
    schema = FEED_SCHEMAS["odds_quotes"]
    rows = sorted(_quotes(), key=lambda r: (r[5], r[0]))  # the feed arrives in received_at order
    fixtures = spark.createDataFrame([(10, dt.datetime(2025, 3, 1, 16, 0)), (20, dt.datetime(2025, 3, 1, 15, 0))],
                                     "match_id bigint, fixture_date_utc timestamp_ntz")
    for i, chunk in enumerate([rows[:3], rows[3:6]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{src}/part{i}")
    J.run_odds_snapshot(spark, f"{src}/*", fixtures, table, ck, files_per_batch=1)
    spark.createDataFrame(rows[6:], schema).coalesce(1).write.parquet(f"{src}/part2")
    got = J.run_odds_snapshot(spark, f"{src}/*", fixtures, table, ck, files_per_batch=1)
    on_time = spark.createDataFrame(rows, schema).where(
        ~(F.col("received_at") > F.col("quoted_at") + F.expr("INTERVAL 2 HOURS")))
    want = odds_snapshot(on_time, fixtures)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_forecast_picks_stream_appends_each_pick_once(spark):
    root = tempfile.mkdtemp(prefix="stream-picks-")
    schema = FEED_SCHEMAS["forecasts"]
    t = dt.datetime(2025, 3, 1)
    rows = [(i, "m", 100 + i, t, 0.2 + 0.01 * i, 0.3, 0.5 - 0.01 * i) for i in range(6)] + [(6, "m", 106, t, None, 0.5, 0.5)]
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.parquet(f"{root}/src/a")
    J.run_forecast_picks(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck", files_per_batch=1)
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.parquet(f"{root}/src/b")
    J.run_forecast_picks(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck", files_per_batch=1)
    out = J.run_forecast_picks(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck", files_per_batch=1)
    ids = sorted(r["forecast_id"] for r in out.collect())
    assert ids == [0, 1, 2, 3, 4, 5]
