"""Model-versus-market anomalies: gap and expected value, model health, weekly top cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.operators.gate import week_start

MIN_GAP = 0.06
MIN_CONFIDENCE = 75.0
TOP_K = 3
TARGET_ECE = 0.03
PRECISION_TARGET = 0.6

SELECTION_CLASS = (("1", "H"), ("X", "D"), ("2", "A"))
"""1X2 selection and the outcome class it backs, in selection order."""


def gap_and_ev(used: DataFrame, market: DataFrame, snap: DataFrame) -> DataFrame:
    """Per model, match and selection: model probability, market implied probability, gap and EV."""
    m = market.join(snap.select("match_id", "odds_1_last", "odds_x_last", "odds_2_last"), "match_id")
    j = used.join(m, "match_id")
    cells = [F.struct(F.lit(sel).alias("selection"), F.col(f"odds_{sel.lower()}_last").alias("odds"),
                      F.col(f"p_{cls}").alias("mp"), F.col(f"mip_{cls}").alias("mip"))
             for sel, cls in SELECTION_CLASS]
    out = j.select("model_id", "match_id", "kickoff_utc", "league_code", F.inline(F.array(*cells)))
    return out.withColumn("gap", F.col("mp") - F.col("mip")).withColumn("ev", F.col("mp") * F.col("odds") - 1.0)


def confidence(ece: DataFrame, missing_share: float, target_ece: float = TARGET_ECE) -> DataFrame:
    """Model health 0-100: 100 * min(1, target / ece) * (1 - missing share); a zero ece scores 1."""
    ratio = F.when(F.col("ece") == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.lit(target_ece) / F.col("ece")))
    return ece.select("model_id", "ece", F.lit(missing_share).alias("missing_share"),
                      (F.lit(100.0) * ratio * F.lit(1.0 - missing_share)).alias("confidence"))


def healthy_candidates(cands: DataFrame, conf: DataFrame, min_gap: float = MIN_GAP, min_conf: float = MIN_CONFIDENCE) -> DataFrame:
    """Selections with a large gap (0.06), a positive ev and a healthy model, with the week of their match."""
    return (cands.where((F.col("gap") >= min_gap) & (F.col("ev") > 0))
            .join(F.broadcast(conf.select("model_id", "confidence")), "model_id")
            .where(F.col("confidence") >= min_conf).withColumn("week_start", week_start(F.col("kickoff_utc"))))


def surviving_candidates(cands: DataFrame, conf: DataFrame, min_gap: float = MIN_GAP,
                         min_conf: float = MIN_CONFIDENCE) -> DataFrame:
    """Healthy candidates; per model and match the largest-ev selection."""
    c = healthy_candidates(cands, conf, min_gap, min_conf)
    sel_order = F.when(F.col("selection") == "1", 0).when(F.col("selection") == "X", 1).otherwise(2)
    w = Window.partitionBy("model_id", "match_id").orderBy(F.col("ev").desc(), sel_order)
    return c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def top_k(survivors: DataFrame, by: list[str], k: int = TOP_K) -> DataFrame:
    """Rank survivors per group by ev (ties: smaller match_id) and keep ranks 1..k."""
    w = Window.partitionBy(*by).orderBy(F.col("ev").desc(), F.col("match_id"))
    return survivors.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def card_notes() -> F.Column:
    """Short remarks on a card: how large the gap is, the value, and the closing-line reminder."""
    return F.array(
        F.format_string("model %.1f%% vs market %.1f%%", F.col("mp") * 100, F.col("mip") * 100),
        F.format_string("gap %+.3f, EV %+.3f at odds %.2f", F.col("gap"), F.col("ev"), F.col("odds")),
        F.lit("check closing line value before staking"))


def backtest(cards: DataFrame) -> DataFrame:
    """Profit, return and largest drawdown per model and season of cards at one unit each.

    ``cards`` carry the ``season`` and ``truth`` of their match; those without a result don't count.  The running profit starts at
    0 in each season, takes cards by week and rank, and its drawdown is the largest fall below an earlier peak.
    """
    truth = F.when(F.col("selection") == "1", "H").when(F.col("selection") == "X", "D").otherwise("A")
    so_far = Window.partitionBy("model_id", "season").orderBy("week_start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    played = (cards.where(F.col("truth").isNotNull()).withColumn("won", F.col("truth") == truth)
              .withColumn("gain", F.when(F.col("won"), F.col("odds") - 1.0).otherwise(-1.0))
              .withColumn("run", F.sum("gain").over(so_far))
              .withColumn("peak", F.greatest(F.lit(0.0), F.max("run").over(so_far))))
    return played.groupBy("model_id", "season").agg(
        F.count("*").alias("n_cards"), F.count_if("won").alias("n_won"), F.round(F.sum("gain"), 6).alias("profit"),
        F.round(F.avg("gain"), 6).alias("roi"), F.round(F.max(F.col("peak") - F.col("run")), 6).alias("max_drawdown"))
