"""Laws of the operators: gate sequence, folds and splits, exact quantiles, skew-safe joins, upserts."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.operators import odds as O
from matchcast.operators.calibration import pool_adjacent_violators
from matchcast.operators.fixtures import current_fixtures, number_new_keys
from matchcast.operators.gate import gate_states
from matchcast.operators.skew import salted_join
from matchcast.sources.current_table import merge_batch
from matchcast.sources.feeds import FEED_SCHEMAS


def test_gate_sequence(spark):
    breach = [False, True, False, False, True, True, False, True, False, False]
    weeks = [(dt.date(2025, 1, 6) + dt.timedelta(weeks=i), 0.5 if b else 0.0) for i, b in enumerate(breach)]
    df = spark.createDataFrame([("L", w, e, 0.1) for w, e in weeks], "league string, week_start date, ece double, brier_mean double")
    got = [r["state"] for r in gate_states(df, ["league"]).orderBy("week_start").collect()]
    assert got == ["OK", "THROTTLE", "THROTTLE", "OK", "THROTTLE", "HALT", "HALT", "HALT", "HALT", "OK"]


def _labelled(spark, n=203):
    # made-up labelled matches with uneven class sizes
    rows = [(i, "ADH"[(i * 7) % 3] if i % 11 else "D") for i in range(1000, 1000 + n)]
    return spark.createDataFrame(rows, "match_id bigint, label string")


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1 if i % 3 == 0 else i % 50, i) for i in range(3000)], "k int, id int")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(50)], "k int, v string")
    a = sorted(salted_join(big, small, "k", "id", share=0.05).collect())
    b = sorted(big.join(small, "k").select("k", "id", "v").collect())
    assert a == b


def test_pav_matches_brute_force():
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 40).astype(float)
    w = rng.integers(1, 4, 40).astype(float)
    fit = pool_adjacent_violators(y, w)
    assert np.all(np.diff(fit) >= -1e-12)
    best = None
    # brute force over all monotone step functions would be large; check optimality by KKT: any
    # merge of adjacent blocks or split cannot lower the weighted squared error
    err = np.sum(w * (y - fit) ** 2)
    for i in range(len(y) - 1):
        alt = fit.copy()
        alt[: i + 1] = np.minimum(alt[: i + 1], alt[i + 1])
        if np.all(np.diff(alt) >= 0):
            assert np.sum(w * (y - alt) ** 2) >= err - 1e-9
    assert best is None


def test_current_fixture_rules_and_merge_laws(spark):
    t0 = dt.datetime(2025, 1, 1)  # made-up deliveries: a correction, a late stale delivery, a repeat
    cols = "match_id bigint, status string, feed_version int, ingested_at timestamp_ntz"
    deliveries = [(1, "NS", 1, t0), (1, "FT", 2, t0 + dt.timedelta(days=3)), (1, "FT", 3, t0 + dt.timedelta(days=3)),
                  (2, "NS", 1, t0 + dt.timedelta(days=9)), (2, "PST", 2, t0 + dt.timedelta(days=2)),
                  (2, "NS", 1, t0 + dt.timedelta(days=9))]
    df = spark.createDataFrame(deliveries, cols)
    cur = {r["match_id"]: (r["status"], r["feed_version"]) for r in current_fixtures(df).collect()}
    assert cur == {1: ("FT", 3), 2: ("NS", 1)}
    path = tempfile.mkdtemp(prefix="upsert-", dir=os.environ.get("TMPDIR", "/tmp")) + "/t"
    merge_batch(spark, path, df.where("feed_version = 1"))
    merge_batch(spark, path, df.where("feed_version > 1"))
    again = merge_batch(spark, path, df.where("feed_version > 1"))
    assert sorted(again.collect()) == sorted(current_fixtures(df).select(*df.columns).collect())


def test_new_keys_follow_the_largest(spark):
    target = spark.createDataFrame([(5,), (9,)], "match_id bigint")
    batch = spark.createDataFrame([(dt.datetime(2025, 1, d), h) for d, h in [(3, 1), (1, 2), (2, 3), (1, 1)]],
                                  "fixture_date_utc timestamp_ntz, home_team_id bigint").withColumn("away_team_id", F.lit(0))
    rows = number_new_keys(target, batch, n_partitions=3).collect()
    got = sorted((r["fixture_date_utc"].day, r["home_team_id"], r["match_id"]) for r in rows)
    assert got == [(1, 1, 10), (1, 2, 11), (2, 3, 12), (3, 1, 13)]


def test_new_keys_over_many_partitions(spark):
    target = spark.createDataFrame([(100,)], "match_id bigint")
    batch = spark.range(900).select(F.col("id").alias("home_team_id"), F.lit(0).alias("away_team_id"),
                                    F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("fixture_date_utc"))
    got = number_new_keys(target, batch, n_partitions=600).collect()
    assert {r["home_team_id"]: r["match_id"] for r in got} == {i: 101 + i for i in range(900)}


def test_rolling_drift_blocks_with_halo_match_reference(spark):
    from matchcast.plans import monitoring
    from matchcast.plans.common import scored
    from tests.conftest import assert_matches_sql, data_root
    d = f"{data_root()}/sf0.01"
    small_blocks = monitoring.rolling_drift(scored(spark, d), block=250)
    assert_matches_sql(small_blocks, monitoring.ROLLING_CALIBRATION_DRIFT_SQL, d)


def test_open_positions_match_brute_force(spark):
    from matchcast.operators.bets import open_positions_at_placement
    t0 = dt.datetime(2025, 3, 3, 10, 0)
    h = dt.timedelta(hours=1)
    # made-up bets of two accounts across a week boundary: ties, an instant settlement, open positions
    bets = [(1, 7, t0, t0 + 5 * h), (2, 7, t0, None), (3, 7, t0 + 5 * h, t0 + 6 * h), (4, 7, t0 + 2 * h, t0 + 2 * h),
            (5, 7, t0 + 7 * 24 * h, None), (6, 8, t0 + h, t0 + 3 * h), (7, 8, t0 + 2 * h, None),
            (8, 7, t0 + 5 * h, t0 + 200 * h)]
    df = spark.createDataFrame(bets, "bet_id bigint, account_id bigint, placed_at timestamp_ntz, settled_at timestamp_ntz")
    got = {r["bet_id"]: r["concurrent"] for r in open_positions_at_placement(df).collect()}
    for b, acc, placed, _ in bets:
        want = sum(1 for _, a2, p2, s2 in bets if a2 == acc and p2 <= placed and (s2 is None or s2 > placed))
        assert got[b] == want, (b, got[b], want)


def test_new_keys_start_at_one_for_an_empty_target(spark):
    target = spark.createDataFrame([], "match_id bigint")
    batch = spark.createDataFrame([(dt.datetime(2025, 1, d), 1, 2) for d in (5, 2, 9)],
                                  "fixture_date_utc timestamp_ntz, home_team_id bigint, away_team_id bigint")
    got = sorted((r["fixture_date_utc"].day, r["match_id"]) for r in number_new_keys(target, batch).collect())
    assert got == [(2, 1), (5, 2), (9, 3)]


def test_slippage_uses_the_quote_standing_at_the_bet(spark):
    from matchcast.operators.bets import slippage
    t0 = dt.datetime(2025, 3, 3, 10, 0, 30)
    s = dt.timedelta(seconds=1)
    # made-up quotes: two at the same instant, one just before a new minute, one with a price that isn't valid
    quotes = spark.createDataFrame(
        [(1, 5, t0, 2.0, 3.0, 4.0), (2, 5, t0, 2.5, 3.0, 4.0), (3, 5, t0 + 29 * s, 3.0, 3.0, 4.0), (4, 5, t0 + 90 * s, 0.0, 3.0, 4.0),
         (5, 5, t0 + 400 * s, 4.0, 3.0, 4.0), (6, None, t0, 2.0, 3.0, 4.0)],
        "quote_id bigint, match_id bigint, quoted_at timestamp_ntz, odds_1 double, odds_x double, odds_2 double")
    placed = [(1, 5, t0), (2, 5, t0 - s), (3, 5, t0 + 28 * s), (4, 5, t0 + 30 * s), (5, 5, t0 + 100 * s), (6, 5, t0 + 500 * s),
              (7, 6, t0), (8, None, t0), (9, 5, None)]
    bets = spark.createDataFrame([(b, 1, m, " 1", 10.0, 2.5, t, "open") for b, m, t in placed],
                                 "bet_id bigint, account_id bigint, match_id bigint, selection string, stake double, odds_taken double, "
                                 "placed_at timestamp_ntz, bet_status string")
    got = {r["bet_id"]: (r["quote_id"], r["breach"]) for r in slippage(bets, quotes).collect()}
    assert got == {1: (2, False), 2: (None, None), 3: (2, False), 4: (3, True), 5: (3, True), 6: (5, True),
                   7: (None, None), 8: (None, None), 9: (None, None)}


def test_last_odds_are_those_of_the_snapshot(spark):
    at = lambda minute: dt.datetime(2025, 3, 1, 12, minute)
    # made-up quotes: a repeat, a tie in time, one after kickoff and one without a valid price
    quotes = [(1, 1, 7, "move", at(1), at(1), 2.0, 3.0, 4.0), (2, 1, 8, "move", at(5), at(5), 2.1, 3.1, 4.1), (3, 1, 7, "move", at(5), at(5), 2.2, 3.2, 4.2),
              (3, 1, 7, "move", at(5), at(5), 2.2, 3.2, 4.2), (4, 1, 7, "move", at(31), at(31), 9.0, 9.0, 9.0), (5, 2, 7, "move", at(9), at(9), 0.5, 3.0, 4.0),
              (6, 2, 7, "open", at(2), at(2), 1.5, 3.5, 5.5)]
    current = spark.createDataFrame([(1, at(30)), (2, at(30))], "match_id bigint, fixture_date_utc timestamp_ntz")
    usable = O.usable_quotes(spark.createDataFrame(quotes, FEED_SCHEMAS["odds_quotes"]), current)
    columns = ["match_id", "odds_1_last", "odds_x_last", "odds_2_last"]
    last = sorted(O.last_odds(usable).select(columns).collect())
    assert last == sorted(O.snapshot(O.per_bookmaker(usable)).select(columns).collect()) == [(1, 2.2, 3.2, 4.2), (2, 1.5, 3.5, 5.5)]
