"""Slippage of bets while bets and market quotes arrive side by side.

A bet's market quote is the latest one not after the bet, so it is a maximum over quotes: it can be raised by quotes that
arrive after the bet, in any order, and repeats change nothing.  Every bet has one row from the batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.times import ntz
from matchcast.operators import bets as B
from matchcast.operators.odds import ODDS, valid_quote
from matchcast.streaming import changelog
from matchcast.streaming.jobs import LATE_AFTER_HOURS, read_stream, run_available

_MARKET = "struct<quoted_at:timestamp_ntz,quote_id:bigint,odds_1:double,odds_x:double,odds_2:double>"
POSITIONS_SCHEMA = ("match_id bigint, placed_at timestamp_ntz, "
                    f"bet struct<bet_id:bigint,account_id:bigint,selection:string,odds_taken:double>, market {_MARKET}, bet_id bigint")
QUOTES_SCHEMA = "quote_id bigint, match_id bigint, quoted_at timestamp_ntz, odds_1 double, odds_x double, odds_2 double"
LATE_SCHEMA = "quote_id bigint, match_id bigint, quoted_at timestamp_ntz, received_at timestamp_ntz"

MAX_SENT_MATCHES = 100_000
"""Up to so many matches, a few MB, are sent to every task to pick their quotes from the log."""


def run_bet_slippage(spark: SparkSession, bets: str, quotes: str, table: str, checkpoint: str, files_per_batch: int | None = None,
                     late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Read both feeds as streams, keep each bet's market quote up to date, and return the slippage table.

    Quotes received more than ``late_after_hours`` after their price time are set aside; ``late_quotes`` counts them.

    A batch looks up its own bets among the quotes kept so far, and its own quotes against earlier bets of their matches that
    were placed after the first of them.  With feeds in time order that filter skips all but the latest files of earlier bets.
    """
    bet_rows = read_stream(spark, bets, "bets", files_per_batch)
    quote_rows = read_stream(spark, quotes, "odds_quotes", files_per_batch)
    both = (bet_rows.select(F.struct("*").alias("new_bet"))
            .unionByName(quote_rows.select(F.struct("*").alias("new_quote")), allowMissingColumns=True))
    position_log, quote_log, late_log = f"{table}/positions", f"{table}/quotes", f"{table}/late"
    late = F.col("received_at") > F.col("quoted_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("new_quote is not null").select("new_quote.*")
        changelog.write_batch(arrived.where(late).select("quote_id", "match_id", "quoted_at", "received_at"), late_log, batch_id)
        changelog.write_batch(arrived.where(~F.coalesce(late, F.lit(False)) & valid_quote())
                              .select("quote_id", "match_id", "quoted_at", *ODDS), quote_log, batch_id)
        # From here on quotes are read from the log: in even slices and only the columns asked for, where a cached batch keeps whole files.
        kept = spark.read.schema(f"{QUOTES_SCHEMA}, batch_id bigint").parquet(quote_log).where(F.col("batch_id") <= batch_id)
        on_time = kept.where(F.col("batch_id") == batch_id).drop("batch_id")
        fresh = B.placed_bets(batch.where("new_bet is not null").select("new_bet.*"))
        # Quotes are never shuffled by match alone, as one task would then take all those of a popular match: the matches asked for
        # go to every task, or, if they are too many, the lookup takes the log as it is.
        asked_for = fresh.select("match_id").distinct()
        of_fresh = kept if asked_for.count() > MAX_SENT_MATCHES else kept.join(F.broadcast(asked_for), "match_id", "left_semi")
        found = B.standing_quotes(fresh, of_fresh)

        first = on_time.agg(F.min("quoted_at").alias("t")).first()["t"]
        if first is not None:
            known = changelog.latest(spark, position_log, ["bet_id"], POSITIONS_SCHEMA, on_time.select("match_id").distinct(),
                                     before=batch_id, where=F.col("placed_at") >= ntz(first))
            asked = known.select("match_id", "placed_at", F.struct("bet", "market").alias("bet"))
            raised = (B.standing_quotes(asked, on_time)
                      .where(F.col("market").isNotNull() & (F.col("bet.market").isNull() | (F.col("market") > F.col("bet.market")))))
            found = found.unionByName(raised.select("match_id", "placed_at", F.col("bet.bet").alias("bet"), "market"))
        changelog.write_batch(found.withColumn("bet_id", F.col("bet.bet_id")), position_log, batch_id)

    run_available(both.writeStream.foreachBatch(upsert), checkpoint)
    return slippage_table(spark, table)


def slippage_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per valid bet read so far, against the best market quote read so far."""
    return B.price_slippage(changelog.latest(spark, f"{table}/positions", ["bet_id"], POSITIONS_SCHEMA).drop("bet_id"))


def late_quotes(spark: SparkSession, table: str) -> int:
    """How many different quotes came too late to count."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{table}/late").select("quote_id").distinct().count()
