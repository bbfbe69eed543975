"""Skew handling for joins whose big side may hold one key with a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import checkpointed

HOT_SHARE = 0.01
"""A key is hot when it holds at least this share of the rows (so there are at most 1 / HOT_SHARE hot keys)."""

SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows.

    One pass over the key column (an aggregate with map-side combine); the per-key counts are
    checkpointed, and the total and the keys over the threshold are read from them.  At most
    ``1 / share`` keys can pass the threshold, so the collected list has a proven bound.
    """
    counts = checkpointed(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def salted_join(big: DataFrame, small: DataFrame, key: str, salt_source: str, how: str = "inner",
                share: float = HOT_SHARE, salts: int = SALTS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key``, spreading hot keys of ``big`` over ``salts`` tasks.

    Rows of a hot key get a salt from a hash of ``salt_source``; the matching ``small`` rows are
    replicated once per salt (only for the bounded set of hot keys).  Other keys join as usual,
    and adaptive execution still chooses broadcast or sort-merge from runtime sizes.
    """
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(*hot)
    b = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts)))
                       .otherwise(F.lit(0)).cast("int"))
    s = small.withColumn("_salt", F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                         .otherwise(F.array(F.lit(0))))
    s = s.withColumn("_salt", F.explode("_salt"))
    return b.join(s, [key, "_salt"], how).drop("_salt")
