"""Positions: settlement against results, closing line value, risk limits and drawdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.functions.labels import strip_ws
from matchcast.operators.odds import ODDS, valid_quote

SELECTIONS = ("1", "X", "2")
RISK_SINGLE_SHARE = 0.01
RISK_MAX_CONCURRENT = 8
RISK_CLUSTER_SHARE = 0.4
DRAWDOWN_STOP = 0.02
BANKROLL = 10000.0
MAX_SLIPPAGE_BPS = 50.0


def invalid_bet() -> Column:
    """No stake above 0, no selection among 1, X and 2 (cleaned before), or cancelled."""
    return (~F.coalesce(F.col("selection").isin(*SELECTIONS), F.lit(False))
            | F.col("stake").isNull() | (F.col("stake") <= 0) | F.coalesce(F.col("bet_status") == "cancelled", F.lit(False)))


def settle(bets: DataFrame, current: DataFrame) -> DataFrame:
    """Settle each bet: invalid, open, void, won or lost, with profit and loss.

    Rules, first match wins: invalid (selection not 1/X/2, stake null or <= 0, or cancelled);
    open (bet open); void (bet void, or match postponed or cancelled); open (no final score yet);
    else won or lost by the current fixture row's score.  pnl: won stake*(odds-1), lost -stake,
    void 0, otherwise null.
    """
    fx = current.select("match_id", F.col("status").alias("_mstatus"), "home_goals", "away_goals")
    sel = F.upper(strip_ws("selection"))
    b = bets.withColumn("selection", sel).join(fx, "match_id", "left")
    played = F.col("_mstatus").isin("FT", "AET") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    outcome_sel = (F.when(F.col("home_goals") > F.col("away_goals"), "1")
                   .when(F.col("home_goals") == F.col("away_goals"), "X").otherwise("2"))
    result = (F.when(invalid_bet(), "invalid")
              .when(F.col("bet_status") == "open", "open")
              .when((F.col("bet_status") == "void") | F.coalesce(F.col("_mstatus").isin("PST", "CANC"), F.lit(False)),
                    "void")
              .when(~played, "open")
              .when(F.col("selection") == outcome_sel, "won").otherwise("lost"))
    b = b.withColumn("result", result)
    pnl = (F.when(F.col("result") == "won", F.col("stake") * (F.col("odds_taken") - 1.0))
           .when(F.col("result") == "lost", -F.col("stake"))
           .when(F.col("result") == "void", F.lit(0.0)))
    return b.withColumn("pnl", pnl).drop("_mstatus", "home_goals", "away_goals")


def closing_line_value(settled: DataFrame, snap: DataFrame, current: DataFrame) -> DataFrame:
    """Per account: mean odds taken over the last pre-kickoff price of the same selection."""
    fx = current.select("match_id", F.col("fixture_date_utc").alias("kickoff_utc"))
    close = (F.when(F.col("selection") == "1", F.col("odds_1_last"))
             .when(F.col("selection") == "X", F.col("odds_x_last")).otherwise(F.col("odds_2_last")))
    b = (settled.where(F.col("result") != "invalid").join(fx, "match_id")
         .where(F.col("placed_at") < F.col("kickoff_utc"))
         .join(snap.select("match_id", "odds_1_last", "odds_x_last", "odds_2_last"), "match_id")
         .withColumn("clv", F.col("odds_taken") / close))
    return (b.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_bets"), F.avg("clv").alias("avg_clv"),
                 F.avg(F.when(F.col("clv") > 1.0, 1.0).otherwise(0.0)).alias("share_beating_close"))
            .withColumn("meets_target", F.col("avg_clv") >= 1.0))


def _minute(ts: str) -> Column:
    """Minutes since 1970 of a timestamp without time zone, whatever the session's time zone is."""
    return F.unix_date(F.to_date(ts)) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def placed_bets(bets: DataFrame) -> DataFrame:
    """Valid bets in the form ``standing_quotes`` takes: match_id, placed_at and the bet's other columns as ``bet``."""
    return (bets.withColumn("selection", F.upper(strip_ws("selection"))).where(~invalid_bet())
            .select("match_id", "placed_at", F.struct("bet_id", "account_id", "selection", "odds_taken").alias("bet")))


def standing_quotes(placed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``market`` to every bet: the match's latest valid quote, of any bookmaker, when the bet was placed, or null.

    Quotes are first reduced to the last one of each match and minute.  A running maximum over those minutes gives the quote
    that stood when a minute began, and only minutes with bets are then read quote by quote.  So bets and quotes are never paired,
    and a match with a large share of all quotes is dealt out by minute.
    """
    placed = placed.select("match_id", F.col("placed_at").alias("t"), _minute("placed_at").alias("minute"), "bet")
    quoted = (quotes.where(valid_quote() & F.col("match_id").isNotNull() & F.col("quoted_at").isNotNull())
              .select("match_id", F.col("quoted_at").alias("t"), _minute("quoted_at").alias("minute"),
                      F.struct("quoted_at", "quote_id", *ODDS).alias("quote")))

    earlier = Window.partitionBy("match_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (quoted.select("match_id", "minute", "quote", F.lit(False).alias("asked"))
               .unionByName(placed.select("match_id", "minute", F.lit(True).alias("asked")), allowMissingColumns=True)
               .where("match_id is not null and minute is not null")
               .groupBy("match_id", "minute").agg(F.max("quote").alias("latest"), F.max("asked").alias("asked"))
               .withColumn("before", F.max("latest").over(earlier)).where("asked").select("match_id", "minute", "before"))

    so_far = Window.partitionBy("match_id", "minute").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    near = quoted.join(minutes.select("match_id", "minute"), ["match_id", "minute"], "left_semi")
    return (placed.unionByName(near, allowMissingColumns=True).withColumn("within", F.max("quote").over(so_far))
            .where("bet is not null").join(minutes, ["match_id", "minute"], "left")
            .select("match_id", F.col("t").alias("placed_at"), "bet", F.coalesce("within", "before").alias("market")))


def price_slippage(priced: DataFrame, most_bps: float = MAX_SLIPPAGE_BPS) -> DataFrame:
    """Compare the odds taken with those of the ``market`` quote found for each bet."""
    priced = priced.select("match_id", "bet.*", "market")
    market = (F.when(F.col("selection") == "1", F.col("market.odds_1"))
              .when(F.col("selection") == "X", F.col("market.odds_x")).otherwise(F.col("market.odds_2")))
    taken = F.col("odds_taken")
    finite = ~F.isnan(taken) & (F.abs(taken) != F.lit(float("inf")))
    return (priced.withColumn("market_odds", market)
            .withColumn("slippage_bps", F.when(finite, F.round(10000 * (F.col("market_odds") - taken) / F.col("market_odds"), 6)))
            .select("bet_id", "account_id", "match_id", "selection", "odds_taken", F.col("market.quote_id").alias("quote_id"),
                    "market_odds", "slippage_bps", (F.col("slippage_bps") > most_bps).alias("breach")))


def slippage(bets: DataFrame, quotes: DataFrame, most_bps: float = MAX_SLIPPAGE_BPS) -> DataFrame:
    """Each valid bet against the market quote that stood when it was placed.

    ``slippage_bps`` is positive if the bet got a worse price than the market's; ``breach`` marks more than ``most_bps``.
    """
    return price_slippage(standing_quotes(placed_bets(bets), quotes), most_bps)


def iso_week_start(ts) -> F.Column:
    """Monday of the ISO week of a timestamp (UTC), as a date."""
    return F.to_date(F.date_trunc("week", ts))


def open_positions_at_placement(bets: DataFrame) -> DataFrame:
    """For each bet: the account's positions open at its placement time (itself included).

    A position is open from ``placed_at`` until ``settled_at`` (forever when null).  The count is
    a running sum of +1/-1 events, computed in two levels so one busy account is not a single
    task: net events per (account, week) are prefix-summed over weeks (one small row per week),
    then events inside each (account, week) are running-summed by time.
    """
    opens = bets.select("account_id", F.col("placed_at").alias("t"), F.lit(1).alias("d"),
                        F.lit(None).cast("bigint").alias("bet_id"))
    closes = (bets.where(F.col("settled_at").isNotNull() & (F.col("settled_at") > F.col("placed_at")))
              .select("account_id", F.col("settled_at").alias("t"), F.lit(-1).alias("d"),
                      F.lit(None).cast("bigint").alias("bet_id")))
    closes_before = (bets.where(F.col("settled_at").isNotNull() & (F.col("settled_at") <= F.col("placed_at")))
                     .select("account_id", F.col("placed_at").alias("t"), F.lit(-1).alias("d"),
                             F.lit(None).cast("bigint").alias("bet_id")))
    probes = bets.select("account_id", F.col("placed_at").alias("t"), F.lit(0).alias("d"), "bet_id")
    ev = opens.unionByName(closes).unionByName(closes_before).unionByName(probes).withColumn("wk", iso_week_start(F.col("t")))
    weekly = (ev.groupBy("account_id", "wk").agg(F.sum("d").alias("net"))
              .withColumn("before", F.coalesce(F.sum("net").over(
                  Window.partitionBy("account_id").orderBy("wk").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    inside = Window.partitionBy("account_id", "wk").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    running = ev.withColumn("run", F.sum("d").over(inside))
    return (running.where(F.col("bet_id").isNotNull())
            .join(weekly.select("account_id", "wk", "before"), ["account_id", "wk"])
            .select("bet_id", (F.col("before") + F.col("run")).cast("bigint").alias("concurrent")))


def risk_breaches(settled: DataFrame, current: DataFrame) -> DataFrame:
    """Per bet: single-bet share of the week's stake, concurrent open positions and cluster share.

    Week stake and cluster stake are window sums partitioned by (account, week) and by (account,
    week, league, kickoff date); the second reuses the first's shuffle.  A bet whose match has no
    fixture row forms its own null cluster.
    """
    b = (settled.where(F.col("result") != "invalid")
         .select("bet_id", "account_id", "match_id", "stake", "placed_at", "settled_at")
         .withColumn("week", iso_week_start(F.col("placed_at"))))
    fx = current.select("match_id", "league_code", F.to_date("fixture_date_utc").alias("kick_date"))
    b = b.join(fx, "match_id", "left")
    week = Window.partitionBy("account_id", "week")
    cluster = Window.partitionBy("account_id", "week", "league_code", "kick_date")
    shares = (b.withColumn("week_stake", F.sum("stake").over(week))
              .withColumn("cluster_stake", F.sum("stake").over(cluster))
              .select("bet_id", "account_id", (F.col("stake") / F.col("week_stake")).alias("stake_share"),
                      (F.col("cluster_stake") / F.col("week_stake")).alias("cluster_share")))
    conc = open_positions_at_placement(b)
    return shares.join(conc, "bet_id").select(
        "bet_id", "account_id", "stake_share", (F.col("stake_share") > RISK_SINGLE_SHARE).alias("breach_single"),
        "concurrent", (F.col("concurrent") > RISK_MAX_CONCURRENT).alias("breach_concurrent"),
        "cluster_share", (F.col("cluster_share") > RISK_CLUSTER_SHARE).alias("breach_cluster"))


def daily_drawdown(settled: DataFrame, bankroll: float = BANKROLL, stop: float = DRAWDOWN_STOP) -> DataFrame:
    """Per account and UTC day of settlement: settled count, day P&L, largest intraday drawdown, stop flag."""
    s = (settled.where(F.col("result").isin("won", "lost", "void") & F.col("settled_at").isNotNull())
         .withColumn("day", F.to_date("settled_at")))
    w = Window.partitionBy("account_id", "day").orderBy("settled_at", "bet_id").rowsBetween(
        Window.unboundedPreceding, 0)
    s = s.withColumn("run", F.sum("pnl").over(w))
    s = s.withColumn("peak", F.greatest(F.lit(0.0), F.max("run").over(w)))
    return (s.groupBy("account_id", "day")
            .agg(F.count(F.lit(1)).alias("n_settled"), F.sum("pnl").alias("day_pnl"),
                 F.max(F.col("peak") - F.col("run")).alias("max_drawdown"))
            .withColumn("max_drawdown", F.greatest(F.col("max_drawdown"), F.lit(0.0)))
            .withColumn("stop", F.col("max_drawdown") > F.lit(stop * bankroll)))
