"""The wide per-match feature table: fixtures left-joined with odds, weather, expected goals,
officials and squad ratings, and its repair (labels, inverse odds, empty columns, medians).

Every side feed is reduced to one row per match (officials excepted) by an aggregation on
``match_id``, so each input is shuffled once on the join key and the left-join chain reuses that
partitioning instead of re-shuffling the growing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.labels import normalize_outcome, strip_ws
from matchcast.functions.parsing import coerce_key, coerce_number
from matchcast.functions.probability import nan_to_null, positive_inverse
from matchcast.operators import odds as O
from matchcast.operators.quantiles import exact_quantiles, long_values

FIXTURE_COLUMNS = ["match_id", "league_code", "season", "home_team_id", "away_team_id", "fixture_date_utc",
                   "status", "home_goals", "away_goals", "match_outcome", "home_team_name", "away_team_name",
                   "venue_name"]
WEATHER_NUMBERS = ["temperature_celsius", "humidity_percent", "wind_speed_kph"]
XG_COLUMNS = ["home_xg", "away_xg", "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target"]
OFFICIAL_COLUMNS = ["referee_id", "yellow_cards", "red_cards"]
RATING_COLUMNS = ["home_overall_rating", "away_overall_rating"]
ODDS_LAST = ["odds_1_last", "odds_x_last", "odds_2_last"]
POST_MATCH_COLUMNS = ["home_goals", "away_goals", *XG_COLUMNS, "yellow_cards", "red_cards"]
"""Columns known only after the final whistle: using them to forecast leaks the result."""


def _latest(df: DataFrame, order_col: str, value_cols: list[str]) -> DataFrame:
    """Per match, the row with the latest ``order_col`` (nulls last); remaining ties by the values."""
    order = F.struct(F.col(order_col).isNotNull(), F.col(order_col), *[F.col(c) for c in value_cols])
    return (df.groupBy("match_id").agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
            .select("match_id", *[F.col(f"_v.{c}").alias(c) for c in value_cols]))


def weather_side(weather: DataFrame) -> DataFrame:
    """Parsed weather per match: keys and numbers parsed, conditions tidied, latest observation."""
    cond = strip_ws("conditions")
    parsed = weather.select(
        coerce_key("match_id").alias("match_id"), *[coerce_number(c).alias(c) for c in WEATHER_NUMBERS],
        F.concat(F.upper(F.substring(cond, 1, 1)), F.lower(F.substring(cond, 2, 1 << 30))).alias("conditions"),
        "observed_at").where(F.col("match_id").isNotNull())
    return _latest(parsed, "observed_at", [*WEATHER_NUMBERS, "conditions"])


def xg_side(stats: DataFrame) -> DataFrame:
    return _latest(stats.select("match_id", "updated_at", *XG_COLUMNS), "updated_at", XG_COLUMNS)


def ratings_side(ratings: DataFrame) -> DataFrame:
    clean = ratings.select("match_id", "rated_at", *[nan_to_null(c).alias(c) for c in RATING_COLUMNS])
    return _latest(clean, "rated_at", RATING_COLUMNS)


def officials_side(officials: DataFrame) -> DataFrame:
    """Every distinct officials row: a match with two different rows fans out to two feature rows."""
    return officials.select("match_id", *OFFICIAL_COLUMNS).distinct()


def odds_side(quotes: DataFrame, current: DataFrame, snap: DataFrame | None = None) -> DataFrame:
    snap = O.last_odds(O.usable_quotes(quotes, current)) if snap is None else snap
    return snap.select("match_id", *ODDS_LAST,
                       *[(F.lit(1.0) / F.col(c)).alias(f"{c}_inv") for c in ODDS_LAST])


def feature_table(current: DataFrame, quotes: DataFrame, weather: DataFrame, stats: DataFrame,
                  officials: DataFrame, ratings: DataFrame, snap: DataFrame | None = None) -> DataFrame:
    """Left-join the five side feeds onto the current fixture rows (one row per match, officials fan out).

    ``snap`` is an odds snapshot already computed from ``quotes``, to reuse instead of recomputing.
    """
    base = current.select(*FIXTURE_COLUMNS)
    return (base.join(odds_side(quotes, current, snap), "match_id", "left")
            .join(weather_side(weather), "match_id", "left")
            .join(xg_side(stats), "match_id", "left")
            .join(officials_side(officials), "match_id", "left")
            .join(ratings_side(ratings), "match_id", "left"))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def missing(c: str, dtype: T.DataType):
    """Null, or NaN for floating columns."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One aggregate over the table: rows, and per column the missing count (NaN counted), as a long table."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(missing(f.name, f.dataType)).alias(f.name)
                                                  for f in fields]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("null_count")) for f in fields]
    return wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*cells)))


def median_fill_plan(df: DataFrame, max_null_share: float = 0.95, exclude=()) -> list[dict]:
    """For each numeric column: null share, whether it is filled (0 < share < max) and the exact median."""
    num = numeric_columns(df, exclude)
    prof = {r["column_name"]: (r["rows"], r["null_count"]) for r in column_profile(df, num).collect()}
    fill = [c for c in num if prof[c][0] > 0 and 0 < prof[c][1] / prof[c][0] < max_null_share]
    med = exact_quantiles(long_values(df, fill), [0.5]) if fill else {}
    out = []
    for c in num:
        rows, nulls = prof[c]
        share = nulls / rows if rows else None
        out.append({"column_name": c, "null_fraction": share, "filled": c in fill,
                    "fill_value": med.get(c, {}).get(0.5) if c in fill else None})
    return out


def apply_fill(df: DataFrame, plan: list[dict]) -> DataFrame:
    """Replace nulls (and NaN) of filled columns by their fill value; everything else unchanged.

    A whole-number column becomes double if its fill value is not whole, such as a median of 12.5."""
    types = {f.name: f.dataType for f in df.schema.fields}
    repl = {}
    for p in plan:
        if p["filled"] and p["fill_value"] is not None:
            c, value = p["column_name"], p["fill_value"]
            kind = types[c] if float(value).is_integer() else T.DoubleType()
            repl[c] = F.when(missing(c, types[c]), F.lit(value).cast(kind)).otherwise(F.col(c).cast(kind))
    return df.withColumns(repl) if repl else df


def repair_inverse_odds(df: DataFrame) -> DataFrame:
    """Rebuild ``<odds>_inv`` as 1/odds where odds > 0, unless the inverse is already partly filled.

    A wholly null odds column nulls its inverse; an absent or wholly null inverse is rebuilt; a
    partly filled inverse is kept.  One aggregate decides all three columns.
    """
    present = [c for c in ODDS_LAST if c in df.columns]
    if not present:
        return df
    aggs = []
    for c in present:
        aggs.append(F.count(F.col(c)).alias(c))
        if f"{c}_inv" in df.columns:
            aggs.append(F.count(F.col(f"{c}_inv")).alias(f"{c}_inv"))
    counts = df.agg(*aggs).first().asDict()
    repl = {}
    for c in present:
        inv = f"{c}_inv"
        if counts[c] == 0:
            repl[inv] = F.lit(None).cast("double")
        elif inv not in df.columns or counts[inv] == 0:
            repl[inv] = positive_inverse(c)
    return df.withColumns(repl) if repl else df


def drop_all_null(df: DataFrame) -> tuple[DataFrame, list[dict]]:
    """Drop columns null (or NaN) in every row; returns the table and the per-column counts."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(~missing(f.name, f.dataType)).alias(f.name) for f in fields]).first()
    report = [{"column_name": f.name, "non_null_count": row[f.name], "dropped": row[f.name] == 0} for f in fields]
    return df.drop(*[r["column_name"] for r in report if r["dropped"]]), report


def repair(df: DataFrame, with_plan: bool = False):
    """Normalise labels, repair inverse odds, drop all-null columns, fill partly missing numerics with medians.

    With ``with_plan`` also returns the fill plan, so that the same filling can be applied to new rows.
    """
    out = df.withColumn("match_outcome", normalize_outcome("match_outcome")) if "match_outcome" in df.columns else df
    out = repair_inverse_odds(out)
    out, _ = drop_all_null(out)
    plan = median_fill_plan(out)
    filled = apply_fill(out, plan)
    return (filled, plan) if with_plan else filled


def robust_columns(df: DataFrame, exclude=(), max_null_share: float = 0.20, allow_nulls: bool = False) -> list[str]:
    """Numeric columns usable for training: at most ``max_null_share`` missing, all values finite and not
    constant, decided in one aggregate.  Finite means no null, NaN or infinity, so by default any gap
    rejects a column; ``allow_nulls`` applies the finiteness test to non-null values only."""
    num = numeric_columns(df, exclude)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in num:
        x = F.col(c).cast("double")
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        bad = ~finite if not allow_nulls else (x.isNotNull() & ~finite)
        aggs += [F.count_if(missing(c, types[c])).alias(f"{c}__m"), F.count_if(bad).alias(f"{c}__b"),
                 F.min(F.when(finite, x)).alias(f"{c}__lo"), F.max(F.when(finite, x)).alias(f"{c}__hi")]
    r = df.agg(*aggs).first()
    n = r["_rows"]
    keep = []
    for c in num:
        if n and r[f"{c}__m"] / n <= max_null_share and r[f"{c}__b"] == 0 and r[f"{c}__lo"] is not None \
                and r[f"{c}__lo"] < r[f"{c}__hi"]:
            keep.append(c)
    return keep
