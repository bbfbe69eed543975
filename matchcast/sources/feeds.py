"""Declared schemas of the raw feeds and a reader that applies them.

Reading with a declared schema keeps types stable across deliveries (no inference pass
over the data) and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(("team_id", _L), ("team_name", _S), ("short_code", _S), ("league_code", _S),
                     ("country_code", _S), ("home_venue", _S), ("founded_year", _I)),
    "fixtures": _schema(("match_id", _L), ("league_code", _S), ("season", _S), ("home_team_id", _L),
                        ("away_team_id", _L), ("fixture_date_utc", _TS), ("status", _S), ("home_goals", _I),
                        ("away_goals", _I), ("match_outcome", _S), ("home_team_name", _S),
                        ("away_team_name", _S), ("venue_name", _S), ("feed_version", _I), ("ingested_at", _TS)),
    "match_stats": _schema(("match_id", _L), ("provider", _S), ("home_xg", _D), ("away_xg", _D),
                           ("home_shots", _L), ("away_shots", _L), ("home_shots_on_target", _L),
                           ("away_shots_on_target", _L), ("updated_at", _TS)),
    "weather_obs": _schema(("match_id", _S), ("temperature_celsius", _S), ("humidity_percent", _S),
                           ("wind_speed_kph", _S), ("conditions", _S), ("observed_at", _TS)),
    "officials": _schema(("match_id", _L), ("referee_id", _L), ("yellow_cards", _L), ("red_cards", _L)),
    "squad_ratings": _schema(("match_id", _L), ("home_overall_rating", _D), ("away_overall_rating", _D),
                             ("source", _S), ("rated_at", _TS)),
    "odds_quotes": _schema(("quote_id", _L), ("match_id", _L), ("bookmaker_id", _L), ("quote_kind", _S),
                           ("quoted_at", _TS), ("received_at", _TS), ("odds_1", _D), ("odds_x", _D),
                           ("odds_2", _D)),
    "forecasts": _schema(("forecast_id", _L), ("model_id", _S), ("match_id", _L), ("issued_at", _TS),
                         ("proba_a", _D), ("proba_d", _D), ("proba_h", _D)),
    "bets": _schema(("bet_id", _L), ("account_id", _L), ("match_id", _L), ("selection", _S), ("stake", _D),
                    ("odds_taken", _D), ("placed_at", _TS), ("bet_status", _S), ("settled_at", _TS)),
    "run_audit": _schema(("event_id", _L), ("run_id", _S), ("who", _S), ("what", _S), ("ref", _S), ("status", _S), ("ts", _TS)),
}

SIDE_FEEDS = ("odds_quotes", "weather_obs", "match_stats", "officials", "squad_ratings")
"""Feeds joined onto fixtures by the feature build."""

TIME_COLUMNS = {
    "fixtures": "ingested_at", "match_stats": "updated_at", "weather_obs": "observed_at",
    "squad_ratings": "rated_at", "odds_quotes": "received_at", "forecasts": "issued_at",
    "bets": "placed_at", "officials": None,
}
"""Column that tells how fresh each feed is (officials carries none)."""


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the feed's schema, standing in for a missing side source."""
    return spark.createDataFrame([], FEED_SCHEMAS[name])


def read_feed_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a side feed; a missing source becomes an empty table (so its columns join as nulls)."""
    try:
        df = read_feed(spark, data_dir, name)
        df.schema  # resolve the path now so that a missing file is detected here
        return df
    except Exception as err:  # the path is absent or unreadable
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return empty_feed(spark, name)
        raise


CSV_MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
"""Cell texts read as missing in CSV feeds before typing."""


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV feed with a header row into the feed's declared schema.

    Every cell is read as text first, the usual missing-value tokens become null, and each column is
    then cast with ``try_cast`` to its declared type, so a stray token nulls one cell instead of
    turning the whole column into text.  Columns absent from the file are added as nulls, extra ones
    are dropped, and a byte-order mark before the first header is ignored.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    raw = raw.toDF(*[c.lstrip("﻿").strip() for c in raw.columns])
    have = set(raw.columns)
    cols = []
    for f in FEED_SCHEMAS[name].fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        txt = F.trim(F.col(f.name))
        cell = F.when(~txt.isin(*CSV_MISSING_TOKENS), F.col(f.name))
        cols.append((cell if isinstance(f.dataType, T.StringType) else cell.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
