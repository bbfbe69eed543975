"""What jobs do with unreadable sources, what the picks jobs write, and which rows a forecast may depend on."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from matchcast.plans import features, picks, quality


@pytest.fixture
def corrupt(tmp_path, sf001):
    """A folder of feeds in which two files are not Parquet; their content is made up for the test."""
    for path in glob.glob(f"{sf001}/*.parquet"):
        os.symlink(path, tmp_path / os.path.basename(path))
    for name in ("officials", "match_stats"):
        (tmp_path / f"{name}.parquet").unlink()
        (tmp_path / f"{name}.parquet").write_bytes(b"not a parquet file")
    return str(tmp_path)


def test_corrupt_sources_are_reported_not_raised(spark, corrupt):
    found = {r["source"]: r for r in quality.raw_source_quality(spark, corrupt).collect()}
    assert (found["officials"]["rows"], found["officials"]["status"]) == (0, "ERROR")
    assert found["fixtures"]["status"] != "ERROR"
    assert features.xg_preflight_gate(spark, corrupt).first()["status"] == "FAIL"


def test_picks_report_writes_nine_cells_for_each_model(spark, sf0001, monkeypatch):
    written = []
    write = picks.write_parquet
    monkeypatch.setattr(picks, "write_parquet", lambda df, path: written.append(write(df, path)) or written[-1])
    report = {r["model_id"]: r["n"] for r in picks.picks_report(spark, sf0001).collect()}
    cells = written[0].groupBy("model_id").agg(F.count("*").alias("cells"), F.sum("n").alias("n")).collect()
    assert {r["model_id"]: r["n"] for r in cells} == report
    assert all(r["cells"] == 9 for r in cells)
