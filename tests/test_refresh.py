"""A refreshed feature table equals a full build, and only real changes are reported."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from matchcast.operators import refresh as R
from matchcast.plans.features import features
from matchcast.plans.refresh import LAST_RUN, feature_table_refresh, refresh
from matchcast.sources.feeds import read_feed
from tests.conftest import data_root


def _rounded(df):
    cells = [F.round(f.name, 9).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields]
    return sorted(map(repr, df.select(sorted(df.columns)).select(*sorted(cells, key=str)).collect()))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_two_steps_equal_a_full_build(spark, data):
    data_dir, root = f"{data_root()}/{data}", tempfile.mkdtemp(prefix="refresh-test-")
    feeds = {name: read_feed(spark, data_dir, name) for name in R.FEATURE_FEEDS}
    first, second = dt.datetime(2025, 10, 1), LAST_RUN
    stored = R.build(R.delivered_before(feeds, first)).checkpoint()
    half, _ = refresh(stored, R.delivered_before(feeds, second), first, f"{root}/half")
    whole, changed = refresh(half, feeds, second, f"{root}/whole")
    assert _rounded(whole) == _rounded(features(spark, data_dir))
    assert refresh(whole, feeds, second, f"{root}/again")[1].isEmpty()

    fields = [c for c in whole.columns if c not in ("match_id", *R.FT.OFFICIAL_COLUMNS)]
    by_match = lambda df: {r["match_id"]: [round(r[c], 9) if isinstance(r[c], float) else r[c] for c in fields] for r in df.collect()}
    old, new = by_match(half), by_match(whole)
    want = {m: ("new", []) if m not in old else ("changed", sorted(c for c, a, b in zip(fields, old[m], row) if repr(a) != repr(b)))
            for m, row in new.items() if m not in old or repr(old[m]) != repr(row)}
    assert {r["match_id"]: (r["change"], r["changed_columns"]) for r in changed.collect()} == want
    assert {r["match_id"] for r in feature_table_refresh(spark, data_dir).collect()} == set(want)
