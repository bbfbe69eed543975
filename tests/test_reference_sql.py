"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same feeds."""

import importlib

import pytest

from tests.conftest import assert_matches_sql

JOBS = {
    "evaluation": ["evaluation_summary", "accuracy_by_group", "log_loss_by_group", "brier_scores",
                   "expected_calibration_error", "reliability_table", "confusion_matrix", "classification_report",
                   "macro_f1", "league_calibration_summary"],
    "picks": ["argmax_predictions", "clip_renormalize", "softmax_scores", "price_fair_odds", "draw_rule_picks",
              "threshold_picks", "picks_report", "make_picks_run"],
    "market": ["inverse_odds", "odds_snapshot", "odds_movement", "bookmaker_margin_profile", "market_probabilities",
               "bookmaker_closing_accuracy"],
    "positions": ["bet_settlement", "closing_line_value", "risk_limit_breaches", "daily_drawdown", "bet_slippage"],
    "features": ["build_feature_table", "impute_median", "join_coverage", "xg_preflight_gate",
                 "robust_feature_columns", "standardize_features", "feature_psi", "feature_leakage_status",
                 "drop_empty_columns", "team_form_features"],
    "intake": ["raw_feed_intake"],
    "scorecard": ["period_scorecard"],
    "fixtures": ["fixtures_upsert", "recent_window"],
    "streams": ["streaming_forecast_picks", "streaming_odds_snapshot", "streaming_calibration_drift",
                "streaming_bet_slippage", "streaming_calibration_gate"],
    "quality": ["coerce_match_keys", "coerce_weather_numbers", "normalize_outcome_labels", "null_profile",
                "raw_source_quality", "label_distribution", "unlabeled_sample", "dataset_manifest",
                "data_quality_gate", "retain_by_key_cleanup"],
    "sampling": ["encode_outcome_labels", "balanced_class_weights", "stratified_holdout_split",
                 "stratified_fold_assignment", "rolling_weekly_splits"],
    "monitoring": ["calibration_gate", "calibration_gate_run", "gap_and_ev", "model_vs_market_scores",
                   "weighted_ensemble", "confidence_score", "anomaly_precision", "weekly_anomaly_cards",
                   "rolling_calibration_drift", "weekly_gate_audit_history", "anomaly_card_backtest"],
}

CASES = [(m, j) for m, jobs in JOBS.items() for j in jobs]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_reference_sql(spark, module, job, data):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{data}"
    mod = importlib.import_module(f"matchcast.plans.{module}")
    df = getattr(mod, job)(spark, data_dir)
    assert_matches_sql(df, getattr(mod, f"{job.upper()}_SQL"), data_dir)
