"""Risk guard: accepts or refuses bets one after the other, each on the positions that were accepted before it."""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.bets import DRAWDOWN_STOP, RISK_CLUSTER_SHARE, RISK_MAX_CONCURRENT, RISK_SINGLE_SHARE

GUARD_BANKROLL = 100_000.0
_DAY = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class Guard:
    """The accepted positions of one account: those still open, and what the current day's settlements earned."""

    def __init__(self, bankroll: float) -> None:
        self.bankroll = bankroll
        self.ends: list[tuple] = []
        self.n_open, self.clusters = 0, Counter()
        self.day, self.settled, self.run, self.peak, self.drawdown = None, [], 0.0, 0.0, 0.0

    def _add(self, pnl: float) -> None:
        self.run += pnl
        self.peak = max(self.peak, self.run)
        self.drawdown = max(self.drawdown, self.peak - self.run)

    def _until(self, now: int) -> None:
        """Close the positions settled up to ``now`` and bring the day's drawdown up to date."""
        if now // _DAY != self.day:
            self.day, self.settled = now // _DAY, []
            self.run = self.peak = self.drawdown = 0.0
        while self.ends and self.ends[0][0] <= now:
            end, bet_id, pnl, cluster = heappop(self.ends)
            self.n_open -= 1
            self.clusters[cluster] -= 1
            if not self.clusters[cluster]:
                del self.clusters[cluster]
            if end // _DAY == self.day:
                self._settle((end, bet_id, pnl))

    def _settle(self, bet: tuple[int, int, float]) -> None:
        if not self.settled or bet > self.settled[-1]:
            self.settled.append(bet)
            self._add(bet[2])
        else:  # A bet that was settled before it was placed counts at its earlier place.
            insort(self.settled, bet)
            self.run = self.peak = self.drawdown = 0.0
            for *_, pnl in self.settled:
                self._add(pnl)

    def decide(self, bet_id: int, placed: int, settled: int | None, stake: float, pnl: float, cluster) -> tuple[str, int]:
        """The decision on the next bet, and how many accepted bets were open before it."""
        self._until(placed)
        n_open = self.n_open
        if self.drawdown > DRAWDOWN_STOP * self.bankroll:
            return "drawdown", n_open
        if stake > RISK_SINGLE_SHARE * self.bankroll:
            return "single", n_open
        if n_open >= RISK_MAX_CONCURRENT:
            return "concurrent", n_open
        if cluster is not None and self.clusters[cluster] >= int(RISK_CLUSTER_SHARE * RISK_MAX_CONCURRENT):
            return "cluster", n_open
        self.n_open += 1
        self.clusters[cluster] += 1
        if settled is not None:
            heappush(self.ends, (settled, bet_id, pnl, cluster))
        return "accepted", n_open


def replay(settled: DataFrame, current: DataFrame, bankroll: float = GUARD_BANKROLL) -> DataFrame:
    """Each valid bet in the order of placement: accepted, or refused by the first rule that it breaks.

    Rules: the day's ``drawdown`` of accepted bets exceeds 2% of the bankroll; a ``single`` stake exceeds 1% of it; 8 positions are
    open (``concurrent``); 3 of them are on the same league and kickoff day (``cluster``).  Refused bets count for nothing later.

    An account's decisions build on each other, so its bets pass through one task in order.  They are read as a stream: only open
    positions and the current day's settlements stay in memory, however many bets an account has.
    """
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {c})").alias(c)
    games = current.select("match_id", F.concat_ws("/", "league_code", F.to_date("fixture_date_utc").cast("string")).alias("cluster"))
    bets = (settled.where(F.col("result") != "invalid").join(games, "match_id", "left")
            .select("account_id", "bet_id", micros("placed_at"), micros("settled_at"), F.col("stake").cast("double"),
                    F.coalesce(F.nanvl("pnl", F.lit(0.0)), F.lit(0.0)).alias("pnl"), "cluster")
            .repartition("account_id").sortWithinPartitions("account_id", "placed_at", "bet_id"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, guard = None, None
        for b in batches:
            out = []
            for owner, *bet in zip(*(c.to_pylist() for c in b.columns)):
                if guard is None or owner != account:
                    account, guard = owner, Guard(bankroll)
                out.append(guard.decide(*bet))
            decisions, n_open = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([b["bet_id"], b["account_id"], pa.array(decisions, pa.string()), pa.array(n_open, pa.int32())],
                                             names=["bet_id", "account_id", "decision", "n_open"])

    return bets.mapInArrow(decide, "bet_id bigint, account_id bigint, decision string, n_open int")
