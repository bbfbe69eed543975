"""Feature table jobs: build, repair, and the column-level checks run on the built table."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.labels import normalize_outcome
from matchcast.operators import drift
from matchcast.operators import features as FT
from matchcast.operators.form import team_form
from matchcast.operators.quantiles import exact_quantiles, long_values
from matchcast.plans.common import CURRENT_FIXTURES_SQL, STRIP_SQL, current
from matchcast.plans.market import SNAPSHOT_SQL
from matchcast.session import new_output_path
from matchcast.sources.feeds import read_feed, read_feed_or_empty
from matchcast.sources.tables import write_parquet


def features(spark: SparkSession, data_dir: str, snap: DataFrame | None = None) -> DataFrame:
    """The feature table as a lazy plan (nothing written); fails when fixtures are missing or empty.

    ``snap`` reuses an odds snapshot the caller already built from the same feeds."""
    fixtures = read_feed(spark, data_dir, "fixtures")
    if fixtures.isEmpty():
        raise ValueError("the fixtures feed is empty: nothing to build features for")
    cur = FT.FIXTURE_COLUMNS + ["feed_version", "ingested_at"]
    cur_fx = current(spark, data_dir, [c for c in cur if c not in ("feed_version", "ingested_at")])
    side = {n: read_feed_or_empty(spark, data_dir, n)
            for n in ("odds_quotes", "weather_obs", "match_stats", "officials", "squad_ratings")}
    return FT.feature_table(cur_fx, side["odds_quotes"], side["weather_obs"], side["match_stats"],
                            side["officials"], side["squad_ratings"], snap)


def pre_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last odds, their inverses and squad ratings of every match: the feature table's columns known before kickoff, one row each."""
    cur = current(spark, data_dir, ["fixture_date_utc"])
    return (cur.select("match_id").join(FT.odds_side(read_feed_or_empty(spark, data_dir, "odds_quotes"), cur), "match_id", "left")
            .join(FT.ratings_side(read_feed_or_empty(spark, data_dir, "squad_ratings")), "match_id", "left"))


def written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, write it to a new path and return the written table."""
    return write_parquet(features(spark, data_dir), new_output_path(spark, "features"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per current match (officials fan out): fixture columns, last pre-kickoff odds and
    inverses, parsed weather, latest expected goals and ratings, officials; written to a new path."""
    return written_features(spark, data_dir)


def _num(x: str) -> str:
    s = STRIP_SQL.format(x=x)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")


def _key(x: str) -> str:
    s = STRIP_SQL.format(x=x)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)(\\.0*)?$', 1) AS BIGINT) END")


_COND = STRIP_SQL.format(x="conditions")

FEATURE_CHAIN_SQL = f"""wx_raw AS (
  SELECT {_key("match_id")} AS match_id, {_num("temperature_celsius")} AS temperature_celsius,
         {_num("humidity_percent")} AS humidity_percent, {_num("wind_speed_kph")} AS wind_speed_kph,
         upper(substr({_COND}, 1, 1)) || lower(substr({_COND}, 2)) AS conditions, observed_at
  FROM weather_obs),
wx AS (
  SELECT * FROM wx_raw WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY observed_at DESC NULLS LAST,
          temperature_celsius DESC NULLS LAST, humidity_percent DESC NULLS LAST, wind_speed_kph DESC NULLS LAST,
          conditions DESC NULLS LAST) = 1),
xg AS (
  SELECT * FROM match_stats
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
offi AS (SELECT DISTINCT match_id, referee_id, yellow_cards, red_cards FROM officials),
rt_raw AS (
  SELECT match_id, rated_at, CASE WHEN NOT isnan(home_overall_rating) THEN home_overall_rating END AS home_overall_rating,
         CASE WHEN NOT isnan(away_overall_rating) THEN away_overall_rating END AS away_overall_rating
  FROM squad_ratings),
rt AS (
  SELECT * FROM rt_raw
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY rated_at DESC, home_overall_rating DESC NULLS LAST,
          away_overall_rating DESC NULLS LAST) = 1),
feat AS (
  SELECT cf.match_id, cf.league_code, cf.season, cf.home_team_id, cf.away_team_id, cf.fixture_date_utc, cf.status,
         cf.home_goals, cf.away_goals, cf.match_outcome, cf.home_team_name, cf.away_team_name, cf.venue_name,
         snap.odds_1_last, snap.odds_x_last, snap.odds_2_last,
         1 / snap.odds_1_last AS odds_1_last_inv, 1 / snap.odds_x_last AS odds_x_last_inv,
         1 / snap.odds_2_last AS odds_2_last_inv,
         wx.temperature_celsius, wx.humidity_percent, wx.wind_speed_kph, wx.conditions,
         xg.home_xg, xg.away_xg, xg.home_shots, xg.away_shots, xg.home_shots_on_target, xg.away_shots_on_target,
         offi.referee_id, offi.yellow_cards, offi.red_cards, rt.home_overall_rating, rt.away_overall_rating
  FROM cf LEFT JOIN snap ON cf.match_id = snap.match_id LEFT JOIN wx ON cf.match_id = wx.match_id
          LEFT JOIN xg ON cf.match_id = xg.match_id LEFT JOIN offi ON cf.match_id = offi.match_id
          LEFT JOIN rt ON cf.match_id = rt.match_id)"""

FEATURES_SQL = SNAPSHOT_SQL + ",\n" + FEATURE_CHAIN_SQL

BUILD_FEATURE_TABLE_SQL = "WITH " + FEATURES_SQL + "\nSELECT * FROM feat"

FEATURE_NUMERIC = ["match_id", "home_team_id", "away_team_id", "home_goals", "away_goals", "odds_1_last",
                   "odds_x_last", "odds_2_last", "odds_1_last_inv", "odds_x_last_inv", "odds_2_last_inv",
                   "temperature_celsius", "humidity_percent", "wind_speed_kph", "home_xg", "away_xg", "home_shots",
                   "away_shots", "home_shots_on_target", "away_shots_on_target", "referee_id", "yellow_cards",
                   "red_cards", "home_overall_rating", "away_overall_rating"]
"""Numeric columns of the feature table, in table order (used by the reference SQL)."""


def _long_sql(source: str, columns: list[str]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM {source}" for c in columns)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: null share, whether it is filled (0 < share < 0.95) and its exact median."""
    plan = FT.median_fill_plan(written_features(spark, data_dir))
    return spark.createDataFrame(plan, "column_name string, null_fraction double, filled boolean, fill_value double")


IMPUTE_MEDIAN_SQL = "WITH " + FEATURES_SQL + f""",
lv AS ({_long_sql("feat", FEATURE_NUMERIC)}),
p AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS null_fraction,
         median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS med
  FROM lv GROUP BY column_name)
SELECT column_name, null_fraction, null_fraction > 0 AND null_fraction < 0.95 AS filled,
       CASE WHEN null_fraction > 0 AND null_fraction < 0.95 THEN med END AS fill_value
FROM p"""


def repair_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the built table: labels normalised, inverse odds repaired, empty columns dropped,
    partly missing numeric columns filled with exact medians; written to a new path."""
    return write_parquet(FT.repair(written_features(spark, data_dir)), new_output_path(spark, "features_repaired"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the expected-goals (rounded to 3 places) and inverse-odds columns are missing after the join."""
    groups = [(c, "xg") for c in FT.XG_COLUMNS] + [(f"{c}_inv", "odds") for c in FT.ODDS_LAST]
    prof = FT.column_profile(features(spark, data_dir), [c for c, _ in groups])
    grp = F.create_map(*[x for c, g in groups for x in (F.lit(c), F.lit(g))])
    rate = F.col("null_count") / F.col("rows")
    return prof.select("column_name", grp[F.col("column_name")].alias("column_group"),
                       F.when(grp[F.col("column_name")] == "xg", F.bround(rate, 3)).otherwise(rate).alias("null_rate"))


JOIN_COVERAGE_SQL = "WITH " + FEATURES_SQL + f""",
lv AS ({_long_sql("feat", FT.XG_COLUMNS + [c + "_inv" for c in FT.ODDS_LAST])}),
p AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS r FROM lv GROUP BY column_name)
SELECT column_name, CASE WHEN column_name LIKE '%_inv' THEN 'odds' ELSE 'xg' END AS column_group,
       CASE WHEN column_name LIKE '%_inv' THEN r ELSE round_even(r, 3) END AS null_rate
FROM p"""

XG_PREFIXES = ("home_xg", "away_xg", "home_shots", "away_shots")


def xg_preflight(feat: DataFrame) -> DataFrame:
    """Gate on the completeness of expected-goals and shots columns: OK, WARN or FAIL (one row)."""
    checked = sorted(c for c in feat.columns if c.startswith(XG_PREFIXES))
    schema = "n_columns int, max_null_rate double, all_null_columns array<string>, status string"
    spark = feat.sparkSession
    if not checked:
        return spark.createDataFrame([(0, None, [], "WARN")], schema)
    prof = FT.column_profile(feat, checked).collect()
    rates = {r["column_name"]: (r["null_count"] / r["rows"] if r["rows"] else 1.0) for r in prof}
    all_null = sorted(c for c, r in rates.items() if r == 1.0)
    worst = round(max(rates.values()), 3)
    status = "FAIL" if all_null else ("WARN" if worst > 0.20 else "OK")
    return spark.createDataFrame([(len(checked), worst, all_null, status)], schema)


class PreflightFailed(RuntimeError):
    """Raised by :func:`require_preflight` so that training does not start on incomplete features."""


def require_preflight(feat: DataFrame) -> DataFrame:
    """Run the preflight gate and raise :class:`PreflightFailed` on FAIL; returns the gate row otherwise."""
    gate = xg_preflight(feat)
    row = gate.first()
    if row["status"] == "FAIL":
        raise PreflightFailed(f"expected-goals preflight failed: wholly null {row['all_null_columns']}")
    return gate


def xg_preflight_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness gate on the expected-goals and shots columns of the feature table; FAIL if it cannot be read."""
    try:
        return xg_preflight(features(spark, data_dir))
    except (PySparkException, Py4JJavaError):
        return spark.createDataFrame([(0, None, [], "FAIL")], "n_columns int, max_null_rate double, all_null_columns array<string>, status string")


_XG_CHECKED = sorted(c for c in FEATURE_NUMERIC if c.startswith(XG_PREFIXES))

XG_PREFLIGHT_GATE_SQL = "WITH " + FEATURES_SQL + f""",
lv AS ({_long_sql("feat", _XG_CHECKED)}),
p AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS r FROM lv GROUP BY column_name)
SELECT count(*)::INTEGER AS n_columns, round(max(r), 3) AS max_null_rate,
       coalesce(list_sort(list(column_name) FILTER (WHERE r = 1)), []::VARCHAR[]) AS all_null_columns,
       CASE WHEN count(*) FILTER (WHERE r = 1) > 0 THEN 'FAIL' WHEN round(max(r), 3) > 0.2 THEN 'WARN' ELSE 'OK' END AS status
FROM p"""


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the pre-match feature rows (status NS): non-null count and whether it is dropped."""
    feat = features(spark, data_dir).where(F.col("status") == "NS")
    _, report = FT.drop_all_null(feat)
    return spark.createDataFrame(report, "column_name string, non_null_count bigint, dropped boolean")


def robust_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: null share, all finite, constant, and whether it is kept for training."""
    feat = features(spark, data_dir)
    num = FT.numeric_columns(feat)
    types = {f.name: f.dataType for f in feat.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in num:
        finite = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            finite = finite & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
        aggs += [F.count_if(FT.missing(c, types[c])).alias(f"{c}__miss"), F.count_if(~finite).alias(f"{c}__bad"),
                 F.min(F.when(finite, F.col(c).cast("double"))).alias(f"{c}__lo"),
                 F.max(F.when(finite, F.col(c).cast("double"))).alias(f"{c}__hi")]
    wide = feat.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), (F.col(f"{c}__miss") / F.col("_rows")).alias("null_fraction"),
                      (F.col(f"{c}__bad") == 0).alias("all_finite"),
                      F.coalesce(F.col(f"{c}__lo") == F.col(f"{c}__hi"), F.lit(True)).alias("constant"))
             for c in num]
    out = wide.select(F.inline(F.array(*cells)))
    return out.withColumn("kept", (F.col("null_fraction") <= 0.20) & F.col("all_finite") & ~F.col("constant"))


ROBUST_FEATURE_COLUMNS_SQL = "WITH " + FEATURES_SQL + f""",
lv AS ({_long_sql("feat", FEATURE_NUMERIC)}),
p AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS null_fraction,
         count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) = 0 AS all_finite,
         coalesce(min(value) FILTER (WHERE isfinite(value)) = max(value) FILTER (WHERE isfinite(value)), true) AS constant
  FROM lv GROUP BY column_name)
SELECT *, null_fraction <= 0.2 AND all_finite AND NOT constant AS kept FROM p"""


def labelled_features(feat: DataFrame) -> DataFrame:
    return feat.where(normalize_outcome("match_outcome").isin("A", "D", "H"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score parameters per numeric column on labelled rows: mean, population std, scale (1 if std is 0)."""
    feat = labelled_features(features(spark, data_dir))
    num = FT.numeric_columns(feat, exclude=("match_id",))
    return standardizer_stats(feat, num)


def standardizer_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and population standard deviation of each column's non-null, non-NaN values (one aggregate)."""
    def val(c):
        return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    aggs = []
    for c in columns:
        aggs += [F.avg(val(c)).alias(f"{c}__m"), F.stddev_pop(val(c)).alias(f"{c}__s")]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("mean"), F.col(f"{c}__s").alias("std_pop"))
             for c in columns]
    return wide.select(F.inline(F.array(*cells))).withColumn(
        "scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))


_LABEL_NORM_SQL = STRIP_SQL.format(x="match_outcome")
LABELLED_FEATURES_SQL = FEATURES_SQL + f""",
lf AS (SELECT * FROM feat WHERE upper({_LABEL_NORM_SQL}) IN ('A', 'D', 'H'))"""

STANDARDIZE_FEATURES_SQL = "WITH " + LABELLED_FEATURES_SQL + f""",
lv AS ({_long_sql("lf", FEATURE_NUMERIC[1:])}),
p AS (SELECT column_name, avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
             stddev_pop(value) FILTER (WHERE NOT isnan(value)) AS std_pop FROM lv GROUP BY column_name)
SELECT column_name, mean, std_pop, CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS scale FROM p"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every numeric feature column (rank error well under 1%), for drift baselines."""
    feat = features(spark, data_dir)
    num = FT.numeric_columns(feat)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    long = long_values(feat, num)
    q = (long.groupBy("column_name")
         .agg(F.percentile_approx("value", probs, 10000).alias("qs")))
    out = q.select("column_name", F.posexplode("qs").alias("i", "value")).select(
        "column_name", ((F.col("i") + 1) / 10.0).alias("q"), "value")
    return _complete_quantiles(spark, out, num, probs)


def _complete_quantiles(spark, found: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Add null-valued rows for columns with no values, so every column has a row per q."""
    grid = spark.createDataFrame([(c, p) for c in columns for p in probs], "column_name string, q double")
    return grid.join(found.withColumn("q", F.round("q", 1)), ["column_name", "q"], "left")


PSI_BASELINE = "2023/24"
PSI_CURRENT = "2024/25"
PSI_EXCLUDE = ("match_id", "home_team_id", "away_team_id", "referee_id")
PSI_FLOOR = 1e-6
PSI_LIMIT = 0.20


def psi(df: DataFrame, columns: list[str], baseline: F.Column, current_rows: F.Column, n_bins: int = 10,
        floor: float = PSI_FLOOR) -> DataFrame:
    """Population stability index per column between baseline and current rows.

    Edges are the baseline's exact interpolated deciles (computed distributedly); both sides are
    binned by counting edges below each value, counted per (column, side, bin) in one aggregate,
    and shares are floored before summing (a - e) * ln(a / e).
    """
    spark = df.sparkSession
    side = F.when(baseline, F.lit("e")).when(current_rows, F.lit("a"))
    sided = df.withColumn("_side", side).where(F.col("_side").isNotNull())
    long = long_values(sided.select("_side", *columns).where(F.col("_side") == "e"), columns)
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = exact_quantiles(long, probs)
    edge_df = spark.createDataFrame([(c, [edges[c][q] for q in probs]) for c in edges],
                                    "column_name string, edges array<double>")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    vals = (sided.select("_side", F.inline(F.array(*cells)))
            .where(F.col("value").isNotNull() & ~F.isnan("value"))
            .join(F.broadcast(edge_df), "column_name")
            .withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("value")))))
    counts = vals.groupBy("column_name", "_side", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(c, s, b) for c in edges for s in ("e", "a") for b in range(n_bins)],
                                 "column_name string, _side string, bin int")
    full = grid.join(counts, ["column_name", "_side", "bin"], "left").fillna(0, ["n"])
    tot = full.groupBy("column_name", "_side").agg(F.sum("n").alias("t"))
    shares = (full.join(tot, ["column_name", "_side"])
              .withColumn("share", F.greatest(F.when(F.col("t") > 0, F.col("n") / F.col("t")), F.lit(floor))))
    piv = (shares.groupBy("column_name", "bin")
           .agg(F.max(F.when(F.col("_side") == "e", F.col("share"))).alias("e"),
                F.max(F.when(F.col("_side") == "a", F.col("share"))).alias("a"),
                F.max(F.when(F.col("_side") == "a", F.col("t"))).alias("ta")))
    out = piv.groupBy("column_name").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"), F.max("ta").alias("ta"))
    out = out.withColumn("psi", F.when(F.col("ta") > 0, F.col("psi")))
    all_cols = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (all_cols.join(out, "column_name", "left")
            .select("column_name", "psi",
                    F.when(F.col("psi").isNull(), F.lit(None).cast("string"))
                    .when(F.col("psi") <= PSI_LIMIT, F.lit("OK")).otherwise(F.lit("DRIFT")).alias("status")))


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each numeric feature between the 2023/24 (baseline) and 2024/25 seasons."""
    feat = written_features(spark, data_dir)
    cols = FT.numeric_columns(feat, exclude=PSI_EXCLUDE)
    return psi(feat, cols, F.col("season") == PSI_BASELINE, F.col("season") == PSI_CURRENT)


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week's drift of each numeric feature: its last three weeks against the year before, from saved weekly summaries."""
    feat = features(spark, data_dir)
    summaries = drift.weekly_summaries(feat, FT.numeric_columns(feat, exclude=PSI_EXCLUDE))
    return drift.weekly_drift(write_parquet(summaries, new_output_path(spark, "feature_summaries")))


_PSI_COLS = [c for c in FEATURE_NUMERIC if c not in PSI_EXCLUDE]

FEATURE_PSI_SQL = "WITH " + FEATURES_SQL + f""",
base AS ({_long_sql("(SELECT * FROM feat WHERE season = '2023/24')", _PSI_COLS)}),
cur AS ({_long_sql("(SELECT * FROM feat WHERE season = '2024/25')", _PSI_COLS)}),
edges AS (
  SELECT column_name, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM base WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name),
vals AS (
  SELECT 'e' AS side, * FROM base WHERE value IS NOT NULL AND NOT isnan(value)
  UNION ALL SELECT 'a', * FROM cur WHERE value IS NOT NULL AND NOT isnan(value)),
binned AS (
  SELECT v.side, v.column_name, len(list_filter(edges.e, lambda x: x < v.value)) AS bin
  FROM vals v JOIN edges ON v.column_name = edges.column_name),
grid AS (
  SELECT c.column_name, s.side, b.bin FROM edges c, (VALUES ('e'), ('a')) s(side), range(10) b(bin)),
cnt AS (
  SELECT g.column_name, g.side, g.bin, count(x.bin) AS n
  FROM grid g LEFT JOIN binned x ON g.column_name = x.column_name AND g.side = x.side AND g.bin = x.bin
  GROUP BY ALL),
sh AS (SELECT *, sum(n) OVER (PARTITION BY column_name, side) AS t FROM cnt),
fl AS (SELECT *, greatest(CASE WHEN t > 0 THEN n / t END, 1e-6) AS share FROM sh),
pv AS (
  SELECT column_name, bin, max(share) FILTER (WHERE side = 'e') AS e, max(share) FILTER (WHERE side = 'a') AS a,
         max(t) FILTER (WHERE side = 'a') AS ta
  FROM fl GROUP BY column_name, bin),
ps AS (SELECT column_name, CASE WHEN max(ta) > 0 THEN sum((a - e) * ln(a / e)) END AS psi FROM pv GROUP BY column_name),
allc AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _PSI_COLS)}) v(column_name))
SELECT allc.column_name, ps.psi, CASE WHEN ps.psi IS NULL THEN NULL WHEN ps.psi <= 0.2 THEN 'OK' ELSE 'DRIFT' END AS status
FROM allc LEFT JOIN ps ON allc.column_name = ps.column_name"""

LEAKAGE_CORR = 0.5


def feature_leakage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feature columns that leak the result: declared post-match columns, or |corr| >= 0.5 with an outcome."""
    feat = labelled_features(features(spark, data_dir)).withColumn("_label", normalize_outcome("match_outcome"))
    cols = FT.numeric_columns(feat, exclude=("match_id",))
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        for k in ("A", "D", "H"):
            ind = F.when(v.isNotNull(), F.when(F.col("_label") == k, 1.0).otherwise(0.0))
            aggs.append(F.corr(v, ind).alias(f"{c}__{k}"))
    row = feat.agg(*aggs)
    cells = []
    for c in cols:
        rs = [F.when(~F.isnan(F.col(f"{c}__{k}")), F.abs(F.col(f"{c}__{k}"))) for k in ("A", "D", "H")]
        cells.append(F.struct(F.lit(c).alias("column_name"), F.greatest(*rs).alias("abs_corr"),
                              F.lit(c in FT.POST_MATCH_COLUMNS).alias("post_match")))
    out = row.select(F.inline(F.array(*cells)))
    return out.withColumn("leak", F.col("post_match") | F.coalesce(F.col("abs_corr") >= LEAKAGE_CORR, F.lit(False)))


FEATURE_LEAKAGE_STATUS_SQL = "WITH " + LABELLED_FEATURES_SQL + f""",
lv AS (SELECT *, upper({_LABEL_NORM_SQL}) AS label FROM lf),
lng AS ({_long_sql("lv", FEATURE_NUMERIC[1:]).replace("AS value FROM lv", "AS value, label FROM lv")}),
cr AS (
  SELECT column_name,
         corr(value, CASE WHEN label = 'A' THEN 1.0 ELSE 0.0 END) AS ca,
         corr(value, CASE WHEN label = 'D' THEN 1.0 ELSE 0.0 END) AS cd,
         corr(value, CASE WHEN label = 'H' THEN 1.0 ELSE 0.0 END) AS ch
  FROM lng WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name),
ab AS (
  SELECT column_name,
         greatest(CASE WHEN NOT isnan(ca) THEN abs(ca) END, CASE WHEN NOT isnan(cd) THEN abs(cd) END,
                  CASE WHEN NOT isnan(ch) THEN abs(ch) END) AS abs_corr
  FROM cr),
allc AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in FEATURE_NUMERIC[1:])}) v(column_name))
SELECT allc.column_name, ab.abs_corr,
       allc.column_name IN ({", ".join(f"'{c}'" for c in FT.POST_MATCH_COLUMNS)}) AS post_match,
       allc.column_name IN ({", ".join(f"'{c}'" for c in FT.POST_MATCH_COLUMNS)}) OR coalesce(ab.abs_corr >= 0.5, false) AS leak
FROM allc LEFT JOIN ab ON allc.column_name = ab.column_name"""


def _drop_empty_sql() -> str:
    cols = ["match_id", "league_code", "season", "home_team_id", "away_team_id", "fixture_date_utc", "status",
            "home_goals", "away_goals", "match_outcome", "home_team_name", "away_team_name", "venue_name",
            "odds_1_last", "odds_x_last", "odds_2_last", "odds_1_last_inv", "odds_x_last_inv", "odds_2_last_inv",
            "temperature_celsius", "humidity_percent", "wind_speed_kph", "conditions", "home_xg", "away_xg",
            "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target", "referee_id",
            "yellow_cards", "red_cards", "home_overall_rating", "away_overall_rating"]
    doubles = {"odds_1_last", "odds_x_last", "odds_2_last", "odds_1_last_inv", "odds_x_last_inv", "odds_2_last_inv",
               "temperature_celsius", "humidity_percent", "wind_speed_kph", "home_xg", "away_xg",
               "home_overall_rating", "away_overall_rating"}
    parts = []
    for c in cols:
        cond = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS non_null_count FROM ns")
    return "WITH " + FEATURES_SQL + ",\nns AS (SELECT * FROM feat WHERE status = 'NS'),\nc AS (\n  " + \
        "\n  UNION ALL ".join(parts) + ")\nSELECT column_name, non_null_count, non_null_count = 0 AS dropped FROM c"


DROP_EMPTY_COLUMNS_SQL = _drop_empty_sql()


def team_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' results, goals and expected goals over the three weeks before every match, upcoming ones included."""
    cur = current(spark, data_dir, ["home_team_id", "away_team_id", "fixture_date_utc", "status", "home_goals", "away_goals"])
    return team_form(cur, read_feed(spark, data_dir, "match_stats"))


TEAM_FORM_FEATURES_SQL = "WITH " + CURRENT_FIXTURES_SQL + """,
xg AS (
  SELECT match_id, CASE WHEN NOT isnan(home_xg) THEN home_xg END AS home_xg, CASE WHEN NOT isnan(away_xg) THEN away_xg END AS away_xg
  FROM match_stats QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1),
sides AS (
  SELECT match_id, is_home, fixture_date_utc::DATE AS day, CASE WHEN is_home THEN home_team_id ELSE away_team_id END AS team_id,
         status IN ('FT', 'AET') AND home_goals IS NOT NULL AND away_goals IS NOT NULL AS played,
         CASE WHEN is_home THEN home_goals ELSE away_goals END AS gf, CASE WHEN is_home THEN away_goals ELSE home_goals END AS ga,
         CASE WHEN is_home THEN home_xg ELSE away_xg END AS xf, CASE WHEN is_home THEN away_xg ELSE home_xg END AS xa
  FROM cf LEFT JOIN xg USING (match_id) CROSS JOIN (VALUES (true), (false)) v(is_home))
SELECT m.match_id, m.is_home, m.team_id, count(f.match_id) AS n_form,
       avg(CASE WHEN f.gf > f.ga THEN 3 WHEN f.gf = f.ga THEN 1 WHEN f.gf < f.ga THEN 0 END) AS points_avg, avg(f.gf) AS goals_for_avg,
       avg(f.ga) AS goals_against_avg, avg(f.xf) AS xg_for_avg, avg(f.xa) AS xg_against_avg
FROM sides m LEFT JOIN sides f ON f.team_id = m.team_id AND f.played AND m.day - f.day BETWEEN 1 AND 21
GROUP BY m.match_id, m.is_home, m.team_id"""
