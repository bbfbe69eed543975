"""Taking in accepted rows again accepts them all, and no delivered row is lost."""

import tempfile

from matchcast.plans.intake import accepted_rows, quarantined_rows, take_in
from matchcast.plans.quality import RAW_FEEDS
from matchcast.sources.feeds import feed_path, read_feed


def test_no_row_is_lost_and_clean_rows_stay_clean(spark, odd):
    root = tempfile.mkdtemp(prefix="intake-test-")
    counts = take_in(spark, odd, f"{root}/first").collect()
    assert {r["verdict"] for r in counts} >= {"accepted", "repeat", "unknown", "bad_value"}
    read_feed(spark, odd, "teams").write.parquet(feed_path(f"{root}/clean", "teams"))
    for feed in RAW_FEEDS:
        clean, rest = accepted_rows(spark, f"{root}/first", feed), quarantined_rows(spark, f"{root}/first", feed)
        delivered = read_feed(spark, odd, feed)
        assert clean.unionAll(rest.drop("verdict")).exceptAll(delivered).isEmpty()
        assert clean.count() + rest.count() == delivered.count() == sum(r["n_rows"] for r in counts if r["source"] == feed)
        clean.write.parquet(feed_path(f"{root}/clean", feed))
    assert {r["verdict"] for r in take_in(spark, f"{root}/clean", f"{root}/second").collect()} == {"accepted"}
