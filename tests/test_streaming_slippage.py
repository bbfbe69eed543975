"""Bets and quotes read as streams give the batch answer, however they are cut and whichever runs ahead."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from matchcast.operators.bets import slippage
from matchcast.sources.feeds import FEED_SCHEMAS
from matchcast.streaming import slippage as streaming
from matchcast.streaming.slippage import late_quotes, run_bet_slippage

START = dt.datetime(2025, 3, 1, 12, 0)


def _feeds():
    # made-up bets and quotes of three matches, with late, repeated and unusable quotes and ties in time
    rng = random.Random(5)
    minutes = lambda n: dt.timedelta(minutes=n)
    quotes = []
    for i in range(60):
        at = START + minutes(rng.randrange(0, 600, 5))
        delay = rng.choice([0, 10, 119, 120, 121, 300])
        quotes.append((i, i % 3, 7, "move", at, at + minutes(delay), rng.choice([0.5, 1.8, 2.0, 2.2]), 3.1, 4.0))
    quotes += quotes[:9]
    bets = [(i, i % 4, i % 4, rng.choice(["1", " x ", "2", "?"]), 5.0, 2.1, START + minutes(rng.randrange(0, 600, 5)), "open", None)
            for i in range(40)]
    return sorted(bets, key=lambda b: b[6]), sorted(quotes, key=lambda q: q[5])


@pytest.mark.parametrize("ahead", ["bets", "quotes", "neither"])
def test_any_order_of_arrival_gives_the_batch_answer(spark, ahead):
    bets, quotes = _feeds()
    root = tempfile.mkdtemp(prefix="slippage-test-")
    halves = lambda rows: (rows[:len(rows) // 2], rows[len(rows) // 2:])
    arrivals = {"bets": [(bets, quotes[:1]), ([], quotes[1:30]), ([], quotes[30:])],
                "quotes": [(bets[:1], quotes), (bets[1:], [])],
                "neither": list(zip(halves(bets), halves(quotes)))}[ahead]
    for i, (some_bets, some_quotes) in enumerate(arrivals):   # a stop and a restart after each arrival
        for feed, rows in (("bets", some_bets), ("odds_quotes", some_quotes)):
            if rows:
                spark.createDataFrame(rows, FEED_SCHEMAS[feed]).coalesce(1).write.parquet(f"{root}/{feed}/part{i}")
        got = run_bet_slippage(spark, f"{root}/bets/*", f"{root}/odds_quotes/*", f"{root}/table", f"{root}/ck", files_per_batch=1)
    all_quotes = spark.createDataFrame(quotes, FEED_SCHEMAS["odds_quotes"])
    late = F.col("received_at") > F.col("quoted_at") + F.expr("INTERVAL 2 HOURS")
    want = slippage(spark.createDataFrame(bets, FEED_SCHEMAS["bets"]), all_quotes.where(~late))
    rows = sorted(got.collect(), key=lambda r: r["bet_id"])
    assert rows == sorted(want.collect(), key=lambda r: r["bet_id"]) and len(rows) > 20
    assert late_quotes(spark, f"{root}/table") == all_quotes.where(late).select("quote_id").distinct().count() > 0


def test_a_batch_is_never_cached_whole(spark, tmp_path, monkeypatch):
    bets, quotes = _feeds()
    spark.createDataFrame(bets, FEED_SCHEMAS["bets"]).write.parquet(f"{tmp_path}/bets")
    spark.createDataFrame(quotes, FEED_SCHEMAS["odds_quotes"]).write.parquet(f"{tmp_path}/quotes")
    frame, cached = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    got = run_bet_slippage(spark, f"{tmp_path}/bets", f"{tmp_path}/quotes", f"{tmp_path}/table", f"{tmp_path}/ck")
    assert got.count() > 20 and cached == []


@pytest.mark.parametrize("most_sent", [100, 1])
def test_the_quotes_of_a_match_are_shared_among_tasks(spark, tmp_path, monkeypatch, most_sent):
    bets, quotes = _feeds()
    monkeypatch.setattr(streaming, "MAX_SENT_MATCHES", most_sent, raising=False)
    spark.createDataFrame(bets, FEED_SCHEMAS["bets"]).write.parquet(f"{tmp_path}/bets")
    spark.createDataFrame(quotes, FEED_SCHEMAS["odds_quotes"]).repartition(4).write.parquet(f"{tmp_path}/quotes")
    find, looked_up = streaming.B.standing_quotes, []

    def watched(placed, among):
        looked_up.append(among.select("match_id", F.spark_partition_id().alias("task")).distinct().collect())
        return find(placed, among)

    monkeypatch.setattr(streaming.B, "standing_quotes", watched)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = run_bet_slippage(spark, f"{tmp_path}/bets", f"{tmp_path}/quotes", f"{tmp_path}/table", f"{tmp_path}/ck")
        rows = sorted(got.collect(), key=lambda r: r["bet_id"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    tasks = {m: sum(r["match_id"] == m for r in looked_up[0]) for m in range(3)}
    assert min(tasks.values()) > 1
    all_quotes = spark.createDataFrame(quotes, FEED_SCHEMAS["odds_quotes"])
    on_time = all_quotes.where("not received_at > quoted_at + interval 2 hours")
    want = slippage(spark.createDataFrame(bets, FEED_SCHEMAS["bets"]), on_time)
    assert rows == sorted(want.collect(), key=lambda r: r["bet_id"]) and len(rows) > 20
