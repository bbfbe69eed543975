"""Physical plans of the core jobs stay in the JVM and never funnel row-level data into one partition."""

import pytest

from matchcast.plans import evaluation, market, picks, positions, sampling
from tests.conftest import data_root

JOBS = [(evaluation, "league_calibration_summary"), (evaluation, "confusion_matrix"), (picks, "draw_rule_picks"),
        (market, "odds_snapshot"), (market, "bookmaker_margin_profile"), (positions, "risk_limit_breaches"),
        (positions, "daily_drawdown"), (sampling, "stratified_fold_assignment")]


@pytest.mark.parametrize("module,job", JOBS)
def test_core_plans_have_no_python_udf_or_single_partition(spark, module, job):
    df = getattr(module, job)(spark, f"{data_root()}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "SinglePartition"):
        assert marker not in plan, (job, marker)
