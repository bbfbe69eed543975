"""Data quality operators over raw feeds: null profiles, manifests, gates and distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.times import hours_between, ntz
from matchcast.operators.features import missing

FRESHNESS_HOURS = 6.0
MAX_MISSING_PCT = 2.0
QUALITY_WARN_PCT = 10.0


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of one table: rows, null count (NaN counted in floating columns), fraction and
    percentage rounded half-even to 2 places.  One aggregate pass over the table."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(f.name, f.dataType)).alias(f"c{i}")
                                                      for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("null_count"))
             for i, f in enumerate(fields)]
    long = wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*cells)))
    frac = F.when(F.col("rows") > 0, F.col("null_count") / F.col("rows"))
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "null_count",
                       frac.alias("null_fraction"), F.bround(frac * 100.0, 2).alias("null_pct"))


def has_repeats(df: DataFrame, column: str) -> DataFrame:
    """One row with one boolean, whether a value of ``column`` occurs more than once.  Nulls don't count.

    Only the column itself is grouped, so a task holds little for each value even if almost all are different."""
    times = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return times.agg(F.coalesce(F.max("n") > 1, F.lit(False)).alias("repeats"))


def table_summary(df: DataFrame, name: str, time_col: str | None) -> DataFrame:
    """One row: name, records, freshness, schema, missing_pct (all cells) and whether the first column
    has a null or repeated value.  The counts take one pass; repeats are looked for apart from them, in the first column alone."""
    fields = df.schema.fields
    first = fields[0].name
    null_cells = sum_cols([F.count_if(missing(f.name, f.dataType)) for f in fields])
    fresh = F.max(time_col) if time_col else F.lit(None).cast("timestamp_ntz")
    row = df.agg(F.count(F.lit(1)).alias("records"), fresh.alias("freshness"), null_cells.alias("_nulls"), F.count(first).alias("_nn"))
    n_cells = F.col("records") * F.lit(len(fields))
    return row.select(
        F.lit(name).alias("name"), "records", F.col("freshness").cast("timestamp_ntz").alias("freshness"),
        F.array(*[F.lit(f.name) for f in fields]).alias("schema"),
        F.when(n_cells > 0, F.col("_nulls") * 100.0 / n_cells).alias("missing_pct"),
        ((F.col("_nn") < F.col("records")) | has_repeats(df, first).scalar()).alias("_key_anomaly"))


def sum_cols(cols):
    out = None
    for c in cols:
        out = c if out is None else out + c
    return out


def manifest_issues(summary: DataFrame, as_of: dt.datetime, freshness_hours: float = FRESHNESS_HOURS) -> DataFrame:
    """Add the sorted issue list: MISSING (no records), STALE (older than as_of - 6 h), ANOMALY (key)."""
    stale_before = ntz(as_of - dt.timedelta(hours=freshness_hours))
    issues = F.array_sort(F.filter(F.array(
        F.when(F.col("records") == 0, F.lit("MISSING")),
        F.when(F.col("freshness").isNotNull() & (F.col("freshness") < stale_before), F.lit("STALE")),
        F.when(F.col("_key_anomaly"), F.lit("ANOMALY"))), lambda x: x.isNotNull()))
    return summary.withColumn("issues", issues)


def quality_gate(manifest: DataFrame, required: dict[str, list[str]], as_of: dt.datetime,
                 freshness_hours: float = FRESHNESS_HOURS, max_missing_pct: float = MAX_MISSING_PCT) -> DataFrame:
    """Pass a source when fresh (<= 6 h, or no time column), missing share < 2% and no required field absent."""
    spark = manifest.sparkSession
    req = spark.createDataFrame([(k, v) for k, v in required.items()], "name string, required array<string>")
    age = hours_between(F.col("freshness"), ntz(as_of))
    g = manifest.join(F.broadcast(req), "name", "left").select(
        "name", age.alias("age_hours"), "missing_pct",
        F.array_sort(F.array_except(F.coalesce(F.col("required"), F.array().cast("array<string>")),
                                    F.col("schema"))).alias("missing_fields"))
    ok = (F.coalesce(F.col("age_hours") <= freshness_hours, F.lit(True)) & (F.col("missing_pct") < max_missing_pct)
          & (F.size("missing_fields") == 0))
    return g.withColumn("status", F.when(ok, F.lit("pass")).otherwise(F.lit("needs_revision")))


def approx_distinct(df: DataFrame, table_name: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++, about 1% error).

    The table is unpivoted to (column, 64-bit hash of the value), so one narrow sketch per column name
    is kept instead of one wide buffer per column.  Columns whose estimate is small are recounted
    exactly (a grouped distinct count, shuffled by column and value) in a second pass.
    """
    cols = df.columns
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h")) for c in cols]
    long = df.select(F.inline(F.array(*cells))).where(F.col("h").isNotNull())
    est = {c: 0 for c in cols}
    est.update({r["column_name"]: r["n"] for r in
                long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("n")).collect()})
    small = [c for c in cols if est[c] < exact_below]
    if small:
        exact = (long.where(F.col("column_name").isin(*small)).groupBy("column_name")
                 .agg(F.count_distinct("h").alias("n")).collect())
        est.update({r["column_name"]: r["n"] for r in exact})
    spark = df.sparkSession
    return spark.createDataFrame([(table_name, c, int(est[c])) for c in cols],
                                 "table_name string, column_name string, approx_distinct bigint")


def readable(spark: SparkSession, loader):
    """Run a loader; return (DataFrame, None) or (None, error text) when the source cannot be read."""
    try:
        df = loader()
        df.count()  # opens every file's footer, so a corrupt file is found here
        return df, None
    except Exception as err:
        return None, str(err)
