"""Refresh of a stored feature table from the rows delivered since it was built."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.parsing import coerce_key
from matchcast.functions.times import ntz
from matchcast.operators import features as FT
from matchcast.operators.fixtures import current_fixtures
from matchcast.sources.feeds import SIDE_FEEDS, TIME_COLUMNS

FEATURE_FEEDS = ("fixtures", *SIDE_FEEDS)


def _is_new(feed: str, since: dt.datetime) -> Column:
    """Delivered at or after ``since``; rows and feeds without a delivery time count as old."""
    time = TIME_COLUMNS[feed]
    return F.coalesce(F.col(time) >= ntz(since), F.lit(False)) if time else F.lit(False)


def delivered_before(feeds: dict[str, DataFrame], since: dt.datetime) -> dict[str, DataFrame]:
    return {name: rows.where(~_is_new(name, since)) for name, rows in feeds.items()}


def build(feeds: dict[str, DataFrame]) -> DataFrame:
    current = current_fixtures(feeds["fixtures"], FT.FIXTURE_COLUMNS)
    return FT.feature_table(current, *[feeds[name] for name in SIDE_FEEDS])


def _key(feed: str) -> Column:
    return coerce_key("match_id") if feed == "weather_obs" else F.col("match_id")


def touched_matches(feeds: dict[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Each match that any feed has delivered a row for since then, once."""
    ids = None
    for name, rows in feeds.items():
        new = rows.where(_is_new(name, since)).select(_key(name).alias("touched_id"))
        ids = new if ids is None else ids.unionAll(new)
    return ids.where("touched_id is not null").distinct()


def refreshed(stored: DataFrame, feeds: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """The stored table with the touched matches built anew; all other rows are taken over as they are."""
    of_touched = {name: rows.join(touched, _key(name) == F.col("touched_id"), "left_semi") for name, rows in feeds.items()}
    return stored.join(touched, F.col("match_id") == F.col("touched_id"), "left_anti").unionByName(build(of_touched))


def changes(stored: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """One row per touched match that is new or differs: match_id, change and the sorted names of its changed columns.

    A match has several rows only if it has several officials rows.  These carry no delivery time, so both tables hold the same
    ones, and all other columns are equal in a match's rows: one row of each is compared.
    """
    compared = [c for c in fresh.columns if c not in ("match_id", *FT.OFFICIAL_COLUMNS)]
    one = lambda table, name: (table.join(touched, F.col("match_id") == F.col("touched_id"), "left_semi").groupBy("match_id")
                               .agg(F.first(F.struct(*compared)).alias(name)))
    both = one(fresh, "new").join(one(stored, "old"), "match_id", "left")
    differs = lambda name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    names = F.array_compact(F.array(*[F.when(differs(name), F.lit(name)) for name in sorted(compared)]))
    is_new = F.col("old").isNull()
    return (both.select("match_id", F.when(is_new, "new").otherwise("changed").alias("change"),
                        F.when(is_new, F.array().cast("array<string>")).otherwise(names).alias("changed_columns"))
            .where("change = 'new' or size(changed_columns) > 0"))
