"""The daily refresh of the stored feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import refresh as R
from matchcast.session import checkpointed, new_output_path
from matchcast.sources.feeds import read_feed_or_empty
from matchcast.sources.tables import write_parquet

LAST_RUN = dt.datetime(2026, 2, 28)


def refresh(stored: DataFrame, feeds: dict[str, DataFrame], last_run: dt.datetime, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the refreshed table to the new ``path``; return it and the matches that are new or changed."""
    touched = checkpointed(R.touched_matches(feeds, last_run))
    fresh = write_parquet(R.refreshed(stored, feeds, touched), path)
    return fresh, R.changes(stored, fresh, touched)


def feature_table_refresh(spark: SparkSession, data_dir: str, last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """Which matches are new or changed, and in which columns, after bringing the feature table of the last run up to date."""
    feeds = {name: read_feed_or_empty(spark, data_dir, name) for name in R.FEATURE_FEEDS}
    stored = write_parquet(R.build(R.delivered_before(feeds, last_run)), new_output_path(spark, "features"))
    return refresh(stored, feeds, last_run, new_output_path(spark, "features"))[1]
