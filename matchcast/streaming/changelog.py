"""A table updated by key, kept as an append-only changelog partitioned by micro-batch id.

``foreachBatch`` may run a batch again after a failure; writing the batch's rows with dynamic
partition overwrite of its own ``batch_id`` partition makes that retry idempotent.  Readers take
the row of the greatest batch id per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchcast.sources.tables import table_exists


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's updated rows (replacing an earlier attempt of the same batch)."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
           only: DataFrame | None = None, before: int | None = None, where: Column | None = None) -> DataFrame | None:
    """Current table: per key the row written by the greatest batch id.

    ``only`` (a small table of key values) restricts the read to those keys before the window, so a
    micro-batch touches the history of its own keys only.  ``before`` gives the table as it was before
    that batch, also if an earlier attempt of the batch has written already.  ``where`` is a condition on
    columns that never change for a key, which reaches the scan.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema) if schema else None
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(path) if schema else spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if where is not None:
        log = log.where(where)
    if only is not None:
        log = log.join(only, only.columns, "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
