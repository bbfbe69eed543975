"""Feed readers and writers: CSV typing with missing tokens, appends aligned to a target, JSON records."""

import datetime as dt

from pyspark.sql import functions as F

from matchcast.sources.feeds import read_csv_feed
from matchcast.sources.tables import append_aligned, write_csv, write_json_records


def test_csv_feed_typed_with_missing_tokens(spark, tmp_path):
    # a made-up officials file: a byte-order mark, NA cells, a text token in a number column, no red_cards
    p = tmp_path / "officials.csv"
    p.write_text("﻿match_id,referee_id,yellow_cards,extra\n1,5001,3,x\n2,NA,abc,y\n,5003,,z\n", encoding="utf-8")
    rows = read_csv_feed(spark, str(p), "officials").collect()
    assert [tuple(r) for r in rows] == [(1, 5001, 3, None), (2, None, None, None), (None, 5003, None, None)]


def test_append_aligned_creates_then_appends_in_target_order(spark, tmp_path):
    path = str(tmp_path / "target")
    t0 = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([(3, "ENG1", t0)], "match_id bigint, league_code string, fixture_date_utc timestamp_ntz")
    append_aligned(spark, path, first)
    batch = spark.createDataFrame([("ESP1", t0 + dt.timedelta(days=2), "tag"), ("ITA1", t0 + dt.timedelta(days=1), "tag")],
                                  "league_code string, fixture_date_utc timestamp_ntz, source_tag string")
    out = append_aligned(spark, path, batch, key="match_id", order_by=("fixture_date_utc",))
    assert out.columns == ["match_id", "league_code", "fixture_date_utc"]
    assert sorted((r["match_id"], r["league_code"]) for r in out.collect()) == [(3, "ENG1"), (4, "ITA1"), (5, "ESP1")]


def test_csv_and_json_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "A", 0.25, dt.datetime(2025, 1, 1, 12, 0, 0, 123456))],
                               "id bigint, label string, p double, ts timestamp_ntz")
    assert write_csv(df, str(tmp_path / "c")).collect() == df.collect()
    nested = df.select("id", F.struct("label", "p").alias("m"), F.array(F.lit("A")).alias("classes"), "ts")
    assert write_json_records(nested, str(tmp_path / "j")).collect() == nested.collect()


def test_summary_classes_fall_back_when_missing(spark, tmp_path):
    from matchcast.sources.tables import read_summary_classes
    assert read_summary_classes(spark, str(tmp_path / "absent")) == ("A", "D", "H")
    summary = spark.createDataFrame([(["A", "D", "H", "X"],)], "classes array<string>")
    write_json_records(summary, str(tmp_path / "s"))
    assert read_summary_classes(spark, str(tmp_path / "s")) == ("A", "D", "H", "X")
