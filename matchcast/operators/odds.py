"""Bookmaker quote feed operators: usable quotes, per-bookmaker open/last prices, match snapshot,
margins and market-implied probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.labels import truth_label
from matchcast.functions.probability import inverse
from matchcast.operators.skew import salted_join

ODDS = ("odds_1", "odds_x", "odds_2")


def finite_price(c: Column) -> Column:
    """A decimal price that is a finite number greater than 1 (NaN, infinities and null fail)."""
    return (c > 1.0) & ~F.isnan(c) & (c != F.lit(float("inf")))


def valid_quote() -> Column:
    return finite_price(F.col("odds_1")) & finite_price(F.col("odds_x")) & finite_price(F.col("odds_2"))


def with_inverse_odds(quotes: DataFrame) -> DataFrame:
    """Add ``<odds>_inv = 1 / odds`` when all three price columns exist; 0 gives +inf, NaN stays NaN."""
    if not all(c in quotes.columns for c in ODDS):
        return quotes
    return quotes.withColumns({f"{c}_inv": inverse(c) for c in ODDS})


def usable_quotes(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Pre-kickoff, valid, non-live quotes of matches with a current fixture row.

    Kind and price filters reach the Parquet scan; the join to kickoff times salts the hot
    matches of the quote feed.
    """
    q = quotes.where((F.col("quote_kind") != "live") & valid_quote()).select(
        "quote_id", "match_id", "bookmaker_id", "quoted_at", *ODDS)
    fx = current.select("match_id", F.col("fixture_date_utc").alias("kickoff_utc"))
    return salted_join(q, fx, "match_id", "quote_id").where(F.col("quoted_at") <= F.col("kickoff_utc"))


def _price(prefix: str = "") -> Column:
    return F.struct(*[F.col(c).alias(c) for c in ODDS], F.col("quoted_at"), F.col("quote_id"))


def per_bookmaker(usable: DataFrame) -> DataFrame:
    """Per match and bookmaker: distinct usable quotes, the opening and the last pre-kickoff price.

    Opening is the earliest ``quoted_at`` (ties: smaller quote_id), last the latest (ties: larger
    quote_id).  Redelivered quotes (same quote_id) count once.  Grouping by (match, bookmaker)
    lets the map side combine a hot match's quotes before the shuffle.
    """
    order = F.struct("quoted_at", "quote_id")
    return (usable.dropDuplicates(["match_id", "quote_id"])
            .groupBy("match_id", "bookmaker_id")
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.min_by(_price(), order).alias("open"),
                 F.max_by(_price(), order).alias("last")))


def snapshot(per_book: DataFrame) -> DataFrame:
    """Per match: opening and last pre-kickoff 1X2 odds over all bookmakers, quote and bookmaker counts."""
    g = per_book.groupBy("match_id").agg(
        F.sum("n_quotes").alias("n_quotes"), F.count(F.lit(1)).alias("n_bookmakers"),
        F.min_by("open", F.struct("open.quoted_at", "open.quote_id")).alias("o"),
        F.max_by("last", F.struct("last.quoted_at", "last.quote_id")).alias("l"))
    return g.select(
        "match_id", *[F.col(f"o.{c}").alias(f"{c}_open") for c in ODDS],
        *[F.col(f"l.{c}").alias(f"{c}_last") for c in ODDS],
        F.col("l.quoted_at").alias("last_quoted_at"), F.col("n_quotes").cast("bigint").alias("n_quotes"),
        F.col("n_bookmakers").cast("bigint").alias("n_bookmakers"))


def odds_snapshot(quotes: DataFrame, current: DataFrame) -> DataFrame:
    return snapshot(per_bookmaker(usable_quotes(quotes, current)))


def last_odds(usable: DataFrame) -> DataFrame:
    """Per match: the last pre-kickoff odds alone.  A repeated quote can't change them, so none needs to be found and dropped first."""
    last = F.max_by(F.struct(*ODDS), F.struct("quoted_at", "quote_id")).alias("l")
    return usable.groupBy("match_id").agg(last).select("match_id", *[F.col(f"l.{c}").alias(f"{c}_last") for c in ODDS])


def movement(per_book: DataFrame) -> DataFrame:
    """Per match and bookmaker: opening and last price and the relative move last / open - 1."""
    cols = ["match_id", "bookmaker_id", F.col("n_quotes").cast("bigint").alias("n_quotes")]
    for c in ODDS:
        k = c.split("_")[1]
        cols += [F.col(f"open.{c}").alias(f"odds_{k}_open"), F.col(f"last.{c}").alias(f"odds_{k}_last"),
                 (F.col(f"last.{c}") / F.col(f"open.{c}") - 1.0).alias(f"move_{k}")]
    return per_book.select(*cols)


def closing_accuracy(per_book: DataFrame, current: DataFrame) -> DataFrame:
    """Per bookmaker, league and season: labelled matches and the log loss of its last pre-kickoff implied probabilities."""
    fx = current.select("match_id", "league_code", "season", truth_label("match_outcome").alias("truth")).where("truth is not null")
    inv = {k: F.lit(1.0) / F.col(f"last.odds_{k}") for k in ("1", "x", "2")}
    true_inv = F.when(F.col("truth") == "H", inv["1"]).when(F.col("truth") == "D", inv["x"]).otherwise(inv["2"])
    return (per_book.join(fx, "match_id").groupBy("bookmaker_id", "league_code", "season")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(-F.log(true_inv / (inv["1"] + inv["x"] + inv["2"]))).alias("log_loss")))


def market_probabilities(snap: DataFrame) -> DataFrame:
    """Margin-free implied probabilities from the last odds: (1/o) / sum(1/o); odds 1 is home, 2 away."""
    inv = {k: F.lit(1.0) / F.col(f"odds_{k}_last") for k in ("1", "x", "2")}
    over = inv["1"] + inv["x"] + inv["2"]
    return snap.select("match_id", over.alias("overround"), (inv["2"] / over).alias("mip_A"),
                       (inv["x"] / over).alias("mip_D"), (inv["1"] / over).alias("mip_H"))


def margin_profile(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Per bookmaker and league: distinct quotes, invalid ones, and avg/min/max overround of valid ones.

    Quotes are de-duplicated and reduced per (match, bookmaker) before meeting the fixture table,
    so the join sees one small row per pair instead of the raw (and skewed) quote feed.
    """
    over = F.lit(1.0) / F.col("odds_1") + F.lit(1.0) / F.col("odds_x") + F.lit(1.0) / F.col("odds_2")
    ok = valid_quote()
    per_pair = (quotes.select("quote_id", "match_id", "bookmaker_id", *ODDS)
                .dropDuplicates(["match_id", "quote_id"])
                .groupBy("match_id", "bookmaker_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(~ok | ok.isNull()).alias("bad"),
                     F.sum(F.when(ok, over)).alias("s"), F.count_if(ok).alias("v"),
                     F.min(F.when(ok, over)).alias("lo"), F.max(F.when(ok, over)).alias("hi")))
    fx = current.select("match_id", "league_code")
    return (per_pair.join(fx, "match_id").groupBy("bookmaker_id", "league_code")
            .agg(F.sum("n").cast("bigint").alias("n_quotes"), F.sum("bad").cast("bigint").alias("n_invalid"),
                 (F.sum("s") / F.sum("v")).alias("avg_overround"), F.min("lo").alias("min_overround"),
                 F.max("hi").alias("max_overround")))
