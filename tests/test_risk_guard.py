"""The risk guard equals a plain loop over all accepted bets, and later bets change nothing."""

import datetime as dt
import random

import pytest

from matchcast.operators.risk_guard import Guard, replay

START = dt.datetime(2025, 3, 1)
BETS = ("bet_id long, account_id long, match_id long, placed_at timestamp_ntz, settled_at timestamp_ntz, stake double, pnl double, "
        "result string")


def _plain(bets, games):
    """Decides each bet by looking through every accepted bet of its account again."""
    accepted, out = {}, {}
    for bet_id, account, match, placed, settled, stake, pnl, result in sorted(bets, key=lambda b: (b[3], b[0])):
        if result == "invalid":
            continue
        mine = accepted.setdefault(account, [])
        live = [b for b in mine if b[4] is None or b[4] > placed]
        run = peak = fall = 0.0
        for b in sorted((b for b in mine if b[4] and b[4] <= placed and b[4].date() == placed.date()), key=lambda b: (b[4], b[0])):
            run += b[6] or 0.0
            peak = max(peak, run)
            fall = max(fall, peak - run)
        cluster = games.get(match)
        if fall > 2000:
            decision = "drawdown"
        elif stake > 1000:
            decision = "single"
        elif len(live) >= 8:
            decision = "concurrent"
        elif cluster and sum(games.get(b[2]) == cluster for b in live) >= 3:
            decision = "cluster"
        else:
            decision = "accepted"
            mine.append((bet_id, account, match, placed, settled, stake, pnl))
        out[bet_id] = (account, decision, len(live))
    return out


@pytest.fixture(scope="module")
def bets():
    draw = random.Random(5)
    rows = []
    for i in range(3000):
        placed = START + dt.timedelta(minutes=draw.randrange(60 * 24 * 12))
        settled = None if draw.random() < 0.004 else placed + dt.timedelta(minutes=draw.choice([-30, 0, 20, 90, 300, 700, 1500]))
        stake = draw.choice([100.0, 400.0, 900.0, 1000.0, 1500.0])
        rows.append((i, draw.choice([1, 1, 1, 2, 3]), draw.randrange(60), placed, settled, stake, draw.choice([None, -stake, -stake, stake]),
                     draw.choice(["won", "lost", "open", "invalid"])))
    return rows


@pytest.fixture(scope="module")
def games():
    return {m: (f"L{m % 4}", START.date() + dt.timedelta(days=m % 3)) for m in range(55)}


def _replayed(spark, bets, games):
    current = spark.createDataFrame([(m, league, dt.datetime.combine(day, dt.time(15))) for m, (league, day) in games.items()],
                                    "match_id long, league_code string, fixture_date_utc timestamp_ntz")
    out = replay(spark.createDataFrame(bets, BETS).repartition(5), current)
    return {r.bet_id: (r.account_id, r.decision, r.n_open) for r in out.collect()}


def test_replay_equals_a_plain_loop(spark, bets, games):
    got = _replayed(spark, bets, games)
    assert got == _plain(bets, games)
    assert {d for _, d, _ in got.values()} == {"accepted", "drawdown", "single", "concurrent", "cluster"}


def test_later_bets_change_no_decision(spark, bets, games):
    whole = _replayed(spark, bets, games)
    early = _replayed(spark, [b for b in bets if b[3] < START + dt.timedelta(days=5)], games)
    assert early and all(whole[b] == decision for b, decision in early.items())


def test_memory_does_not_grow_with_an_accounts_bets():
    guard = Guard(100_000.0)
    for i in range(100_000):
        guard.decide(i, i * 3_600_000_000, i * 3_600_000_000 + 1, 10.0, -1.0, f"cluster {i}")
    assert len(guard.ends) + len(guard.settled) + len(guard.clusters) < 50


def test_empty_table(spark, games):
    assert _replayed(spark, [], games) == {}
