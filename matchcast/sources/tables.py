"""Writers for job outputs: JSON records, Parquet tables, appends aligned to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
"""Keep microseconds when timestamps go through JSON."""


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row to a new path and return the written records with ``df``'s schema."""
    df.write.mode("errorifexists").options(**JSON_TIME_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**JSON_TIME_OPTIONS).json(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path (never over an input) and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def align_to(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto a target schema: target column order, missing columns null, extras dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append_aligned(spark, path: str, batch: DataFrame, key: str | None = None,
                   order_by: tuple[str, ...] = ()) -> DataFrame:
    """Append a batch to the Parquet table at ``path`` in the table's column order.

    Missing columns become null and extra ones are dropped.  With ``key``, new rows are numbered
    after the largest existing key (from 1 for an empty or absent table) in ``order_by`` order.
    The table is created from the batch when absent.  Returns the table after the append.
    """
    from matchcast.operators.fixtures import number_new_keys

    if table_exists(spark, path):
        target = spark.read.parquet(path)
        schema = target.schema
    else:
        target, schema = None, batch.schema
    rows = batch
    if key is not None:
        base = target if target is not None else spark.createDataFrame([], schema)
        rows = number_new_keys(base.select(key), batch.drop(key) if key in batch.columns else batch, key, order_by)
    aligned = align_to(rows, schema)
    aligned.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV with a header row to a new path; read it back with the same schema."""
    df.write.mode("errorifexists").option("header", True).options(**JSON_TIME_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).options(**JSON_TIME_OPTIONS).csv(path)


def read_summary_classes(spark, path: str, default=("A", "D", "H")) -> tuple[str, ...]:
    """Class list of a written run summary (its ``classes`` field); the default when none was written."""
    if not table_exists(spark, path):
        return tuple(default)
    rows = spark.read.json(path).select("classes").where(F.col("classes").isNotNull()).limit(1).collect()
    return tuple(rows[0]["classes"]) if rows else tuple(default)
