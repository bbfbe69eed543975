"""A current-fixtures table kept as Parquet snapshots, one folder per version.

Merging a batch writes a new version only when the batch changes something (a new match, or a
delivery that beats the stored one); a re-delivered batch leaves the table as it is.  Readers
always see a complete version, and earlier versions are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.fixtures import current_fixtures
from matchcast.sources.tables import table_exists


def _versions(spark: SparkSession, path: str) -> list[int]:
    if not table_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("version=") and table_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table, or None when the table does not exist yet."""
    v = _versions(spark, path)
    return spark.read.parquet(f"{path}/version={v[-1]:06d}") if v else None


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge deliveries into the table: per match the latest ``ingested_at`` wins (ties: greater
    ``feed_version``).  Creates the table when absent; returns the current version after the merge."""
    winners = current_fixtures(batch)
    versions = _versions(spark, path)
    cur = read_current(spark, path)
    if cur is None:
        merged = winners.select(*batch.columns)
    else:
        stored = cur.select("match_id", F.struct("ingested_at", "feed_version").alias("_k"))
        beats = (winners.join(stored, "match_id", "left")
                 .where(F.col("_k").isNull() | (F.struct("ingested_at", "feed_version") > F.col("_k"))))
        if beats.isEmpty():
            return cur
        merged = current_fixtures(cur.unionByName(winners.select(*cur.columns))).select(*cur.columns)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/version={nxt:06d}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
