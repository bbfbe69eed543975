"""The gate kept from a stream of deliveries equals the gate of the whole table, after every stop and restart."""

import datetime as dt
import random
import tempfile

from matchcast.operators.fixtures import current_fixtures
from matchcast.operators.gate import gate_states, weekly_calibration
from matchcast.operators.metrics import with_prediction
from matchcast.operators.scoring import scored_forecasts
from matchcast.sources.feeds import FEED_SCHEMAS
from matchcast.streaming.gate import gate_events, run_calibration_gate

START = dt.datetime(2025, 3, 3, 15, 0)
COLUMNS = ["league_code", "week_start", "n", "ece", "brier_mean", "breach", "state"]


def _delivery(match, league, week, outcome, version):
    row = dict.fromkeys(FEED_SCHEMAS["fixtures"].names)
    row.update(match_id=match, league_code=league, season="2024/25", fixture_date_utc=START + dt.timedelta(weeks=week),
               match_outcome=outcome, feed_version=version, ingested_at=START + dt.timedelta(days=version))
    return tuple(row.values())


def test_late_and_corrected_results(spark):
    # made-up deliveries: results, then corrections, a match moved to another week and back, and a week losing its only match
    rng = random.Random(3)
    first = [_delivery(m, "EN"[m % 2], m // 2 % 6, rng.choice(["H", "H", "D", None]), 1) for m in range(40)]
    first.append(_delivery(90, "E", 9, "A", 1))
    arrivals = [first,
                [_delivery(0, "E", 4, "H", 3), _delivery(90, "E", 2, "A", 3), _delivery(3, "N", 1, "A", 2), first[5]],
                [_delivery(2, "E", 1, "D", 4), _delivery(0, "E", 4, "A", 2)],       # the second is older than the stored one
                [_delivery(0, "E", 0, "H", 5), _delivery(50, "N", -1, "H", 5)]]
    forecasts = spark.createDataFrame(
        [(m, "m", m, START - dt.timedelta(weeks=9), p, 1 - p - q, q) for m in range(91)
         for p, q in [(rng.uniform(0.01, 0.1), rng.uniform(0.6, 0.89))]], FEED_SCHEMAS["forecasts"])
    root = tempfile.mkdtemp(prefix="gate-test-")
    schema, seen, last = FEED_SCHEMAS["fixtures"], [], {}
    for i, rows in enumerate(arrivals):
        seen += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/src/part{i}")
        got = run_calibration_gate(spark, f"{root}/src/*", forecasts, f"{root}/table", f"{root}/ck", "m", files_per_batch=1)
        current = current_fixtures(spark.createDataFrame(seen, schema))
        weekly = weekly_calibration(with_prediction(scored_forecasts(forecasts, current, ["m"])), ["league_code"])
        want = gate_states(weekly, ["league_code"])
        rounded = lambda df: sorted((r[0], r[1], r[2], round(r[3], 9), round(r[4], 9), r[5], r[6]) for r in df.select(COLUMNS).collect())
        assert rounded(got) == rounded(want), i
    for e in gate_events(spark, f"{root}/table").orderBy("batch_id").collect():
        assert last.get(e["ref"]) != e["status"]                                   # an event means a change
        last[e["ref"]] = e["status"]
    states = {f"{r['league_code']}/{r['week_start']}": r["state"] for r in got.collect()}
    assert {ref: s for ref, s in last.items() if s != "REMOVED"} == states
    assert last["E/2025-05-05"] == "REMOVED"
