"""Raw feed jobs: parsing, label cleaning, null profiles, manifests, quality gates and key retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from matchcast.functions.labels import normalize_outcome
from matchcast.functions.parsing import coerce_key, coerce_number
from matchcast.operators import quality as Q
from matchcast.plans.common import CURRENT_FIXTURES_SQL, STRIP_SQL, current
from matchcast.plans.features import _key, _num
from matchcast.session import checkpointed, new_output_path, output_root
from matchcast.sources.feeds import TIME_COLUMNS, read_feed
from matchcast.sources.tables import write_json_records

RAW_FEEDS = ["fixtures", "match_stats", "weather_obs", "officials", "squad_ratings", "odds_quotes", "forecasts",
             "bets"]
"""The match-keyed raw feeds, in reporting order."""

AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)
"""Run time used by the manifest and gate jobs when none is given."""


def coerce_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather feed's text match keys into nullable 64-bit integers (junk and fractions null)."""
    w = read_feed(spark, data_dir, "weather_obs")
    return w.select(F.col("match_id").alias("raw_key"), coerce_key("match_id").alias("match_id"))


COERCE_MATCH_KEYS_SQL = f"SELECT match_id AS raw_key, {_key('match_id')} AS match_id FROM weather_obs"


def coerce_weather_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather feed's text numbers into finite doubles (junk, NA, -- and empty text null)."""
    w = read_feed(spark, data_dir, "weather_obs")
    nums = ["temperature_celsius", "humidity_percent", "wind_speed_kph"]
    return w.select(F.col("match_id").alias("raw_key"), *[coerce_number(c).alias(c) for c in nums])


COERCE_WEATHER_NUMBERS_SQL = f"""SELECT match_id AS raw_key, {_num('temperature_celsius')} AS temperature_celsius,
       {_num('humidity_percent')} AS humidity_percent, {_num('wind_speed_kph')} AS wind_speed_kph
FROM weather_obs"""


def normalize_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fixture delivery's raw outcome label and its normalised form (strip, null tokens, upper-case)."""
    f = read_feed(spark, data_dir, "fixtures")
    return f.select("match_id", "feed_version", F.col("match_outcome").alias("raw_outcome"),
                    normalize_outcome("match_outcome").alias("match_outcome"))


NORMALIZE_SQL = (f"CASE WHEN {STRIP_SQL.format(x='match_outcome')} IN ('', 'nan', 'NaN', 'None') THEN NULL "
                 f"ELSE upper({STRIP_SQL.format(x='match_outcome')}) END")

NORMALIZE_OUTCOME_LABELS_SQL = f"""SELECT match_id, feed_version, match_outcome AS raw_outcome,
       {NORMALIZE_SQL} AS match_outcome
FROM fixtures"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column of every raw feed (NaN counted as null in floating columns)."""
    parts = [Q.null_profile(read_feed(spark, data_dir, t), t) for t in RAW_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_double in columns:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if is_double else "")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {cond}) AS null_count FROM {table}")
    return "\n  UNION ALL ".join(parts)


def _feed_columns(table: str) -> list[tuple[str, bool]]:
    from matchcast.sources.feeds import FEED_SCHEMAS
    return [(f.name, isinstance(f.dataType, T.DoubleType)) for f in FEED_SCHEMAS[table].fields]


NULL_PROFILE_SQL = "WITH p AS (\n  " + "\n  UNION ALL ".join(_profile_sql(t, _feed_columns(t)) for t in RAW_FEEDS) + """)
SELECT table_name, column_name, rows, null_count, null_count / rows AS null_fraction,
       round_even(100.0 * null_count / rows, 2) AS null_pct
FROM p"""

QUALITY_SOURCES = RAW_FEEDS + ["teams"]


def raw_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw source: rows, mean of the rounded per-column missing percentages, OK / WARNING / ERROR.

    The per-source lines are also appended to a run log table in the shared output folder.
    """
    rows, schema = [], "source string, rows bigint, mean_missing_pct double, status string"
    profiles = []
    for t in QUALITY_SOURCES:
        df, err = Q.readable(spark, lambda t=t: read_feed(spark, data_dir, t))
        if err is not None:
            rows.append((t, 0, None, "ERROR"))
            continue
        profiles.append(Q.null_profile(df, t))
    out = spark.createDataFrame(rows, schema)
    if profiles:
        union = profiles[0]
        for p in profiles[1:]:
            union = union.unionByName(p)
        agg = (union.groupBy(F.col("table_name").alias("source"))
               .agg(F.max("rows").alias("rows"), F.avg("null_pct").alias("mean_missing_pct"))
               .withColumn("status", F.when(F.col("mean_missing_pct") < Q.QUALITY_WARN_PCT, "OK").otherwise("WARNING")))
        out = agg.unionByName(out)
    out = checkpointed(out)
    log = out.withColumn("data_dir", F.lit(data_dir))
    log.write.mode("append").parquet(f"{output_root(spark)}/run_log/source_quality")
    return out


RAW_SOURCE_QUALITY_SQL = "WITH p AS (\n  " + "\n  UNION ALL ".join(
    _profile_sql(t, _feed_columns(t)) for t in QUALITY_SOURCES) + """)
SELECT table_name AS source, max(rows) AS rows, avg(round_even(100.0 * null_count / rows, 2)) AS mean_missing_pct,
       CASE WHEN avg(round_even(100.0 * null_count / rows, 2)) < 10 THEN 'OK' ELSE 'WARNING' END AS status
FROM p GROUP BY table_name"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current matches per normalised outcome label (one row for missing labels) and their share."""
    cur = current(spark, data_dir, ["match_outcome"]).select(normalize_outcome("match_outcome").alias("label"))
    g = cur.groupBy("label").agg(F.count(F.lit(1)).alias("n_matches"))
    total = F.sum("n_matches").over(Window.partitionBy())
    return g.withColumn("share", F.col("n_matches") / total)


LABEL_DISTRIBUTION_SQL = "WITH " + CURRENT_FIXTURES_SQL + f"""
SELECT {NORMALIZE_SQL} AS label, count(*) AS n_matches, count(*) / sum(count(*)) OVER () AS share
FROM cf GROUP BY ALL"""


def unlabeled_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five current matches (by match_id) whose normalised outcome label is missing."""
    cur = current(spark, data_dir, ["fixture_date_utc", "status", "match_outcome"])
    return (cur.where(normalize_outcome("match_outcome").isNull())
            .select("match_id", "fixture_date_utc", "status", F.col("match_outcome").alias("raw_outcome"))
            .orderBy("match_id").limit(5))


UNLABELED_SAMPLE_SQL = "WITH " + CURRENT_FIXTURES_SQL + f"""
SELECT match_id, fixture_date_utc, status, match_outcome AS raw_outcome
FROM cf WHERE ({NORMALIZE_SQL}) IS NULL ORDER BY match_id LIMIT 5"""


def _manifest(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    parts = [Q.table_summary(read_feed(spark, data_dir, t), t, TIME_COLUMNS[t]) for t in RAW_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Q.manifest_issues(out, as_of)


def dataset_manifest(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per source: records, freshness, schema, missing percentage and MISSING / STALE / ANOMALY issues.

    The manifest is written for the run together with up to 50 sample rows per source.
    """
    path = new_output_path(spark, "manifest")
    man = write_json_records(_manifest(spark, data_dir, as_of).drop("_key_anomaly"), f"{path}/sources")
    for t in RAW_FEEDS:
        sample = read_feed(spark, data_dir, t).limit(50)
        sample.select(F.lit(t).alias("name"), F.to_json(F.struct("*")).alias("row")).write.json(f"{path}/samples/{t}")
    return man


def _manifest_sql() -> str:
    parts = []
    for t in RAW_FEEDS:
        cols = _feed_columns(t)
        nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if d else ''})" for c, d in cols)
        tc = TIME_COLUMNS[t]
        fresh = f"max({tc})" if tc else "NULL::TIMESTAMP"
        first = cols[0][0]
        names = ", ".join(f"'{c}'" for c, _ in cols)
        parts.append(f"""SELECT '{t}' AS name, count(*) AS records, {fresh} AS freshness, [{names}] AS schema,
         CASE WHEN count(*) > 0 THEN ({nulls}) * 100.0 / (count(*) * {len(cols)}) END AS missing_pct,
         count({first}) < count(*) OR count(DISTINCT {first}) < count({first}) AS key_anomaly
  FROM {t}""")
    return "m AS (\n  " + "\n  UNION ALL ".join(parts) + ")"


MANIFEST_SQL = _manifest_sql()

DATASET_MANIFEST_SQL = "WITH " + MANIFEST_SQL + """
SELECT name, records, freshness, schema, missing_pct,
       list_sort(list_filter([CASE WHEN records = 0 THEN 'MISSING' END,
                              CASE WHEN freshness < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 6 HOUR THEN 'STALE' END,
                              CASE WHEN key_anomaly THEN 'ANOMALY' END], lambda x: x IS NOT NULL)) AS issues
FROM m"""

REQUIRED_FIELDS = {t: ["match_id"] for t in RAW_FEEDS}
REQUIRED_FIELDS["fixtures"] = ["match_id", "kickoff_utc", "match_outcome"]


def data_quality_gate(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                      required: dict[str, list[str]] | None = None) -> DataFrame:
    """Pass each source, or send it back for revision, on freshness, missing share and required fields."""
    man = _manifest(spark, data_dir, as_of)
    return Q.quality_gate(man, required or REQUIRED_FIELDS, as_of)


DATA_QUALITY_GATE_SQL = "WITH " + MANIFEST_SQL + """,
req AS (SELECT * FROM (VALUES """ + ", ".join(
    f"('{t}', [{', '.join(repr(c) for c in cols)}])" for t, cols in REQUIRED_FIELDS.items()) + """) v(name, required)),
g AS (
  SELECT m.name, date_diff('microsecond', m.freshness, TIMESTAMP '2026-03-01 00:00:00') / 3.6e9 AS age_hours,
         m.missing_pct, list_sort(list_filter(req.required, lambda x: NOT list_contains(m.schema, x))) AS missing_fields
  FROM m JOIN req ON m.name = req.name)
SELECT *, CASE WHEN coalesce(age_hours <= 6, true) AND missing_pct < 2 AND len(missing_fields) = 0 THEN 'pass'
               ELSE 'needs_revision' END AS status
FROM g"""

DISTINCT_PROFILE_TABLES = ["odds_quotes", "bets", "forecasts", "fixtures"]


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null values per column of the large feeds (exact for small counts)."""
    parts = [Q.approx_distinct(read_feed(spark, data_dir, t), t) for t in DISTINCT_PROFILE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RETAIN_CUTOFF = 10001002000
"""Largest match key kept by the retention job when none is given."""


def retain_by_key_cleanup(spark: SparkSession, data_dir: str, cutoff: int = RETAIN_CUTOFF) -> DataFrame:
    """Keep rows with a match key at most ``cutoff`` in every match-keyed feed, writing each filtered
    feed to a new path; report rows before and after (counted while writing, in the same pass)."""
    path = new_output_path(spark, "retained")
    rows = []
    for t in RAW_FEEDS:
        df = read_feed(spark, data_dir, t)
        if "match_id" not in df.columns:
            continue
        key = coerce_key("match_id") if t == "weather_obs" else F.col("match_id")
        keep = key.isNotNull() & (key <= F.lit(cutoff))
        obs = Observation(f"retain_{t}")
        (df.observe(obs, F.count(F.lit(1)).alias("before"), F.count_if(keep).alias("after"))
         .where(keep).write.parquet(f"{path}/{t}"))
        m = obs.get
        rows.append((t, int(m["before"]), int(m["after"])))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


RETAIN_BY_KEY_CLEANUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {(_key('match_id') if t == 'weather_obs' else 'match_id')} <= 10001002000) AS rows_after "
    f"FROM {t}" for t in RAW_FEEDS)
