"""Anomaly cards follow the gate week before their own; the backtest counts cards in order.  Reports on saved runs use their classes."""

import datetime as dt


from matchcast.operators.anomalies import backtest
from matchcast.operators.features import apply_fill, median_fill_plan
from matchcast.operators.gate import states_before
from matchcast.plans.runs import save_runs, saved_run_report
from matchcast.session import new_output_path

WEEK = [dt.date(2025, 3, 3) + dt.timedelta(weeks=i) for i in range(9)]


def test_cards_follow_the_latest_earlier_gate_week(spark):
    gate = spark.createDataFrame([("A", WEEK[1], "HALT"), ("A", WEEK[2], "OK"), ("A", WEEK[4], "THROTTLE"), ("B", WEEK[3], "HALT")],
                                 "league_code string, week_start date, state string")
    weeks = spark.createDataFrame([("A", WEEK[i]) for i in (0, 1, 2, 3, 8)] + [("B", WEEK[3]), ("C", WEEK[5])],
                                  "league_code string, week_start date")
    got = {(r.league_code, r.week_start): r.gate_state for r in states_before(weeks, gate, ["league_code"]).collect()}
    assert got == {("A", WEEK[0]): "OK", ("A", WEEK[1]): "OK", ("A", WEEK[2]): "HALT", ("A", WEEK[3]): "OK", ("A", WEEK[8]): "THROTTLE",
                   ("B", WEEK[3]): "OK", ("C", WEEK[5]): "OK"}


def test_backtest_by_hand(spark):
    cards = spark.createDataFrame([("m", "s", WEEK[0], 1, "1", 3.0, "H"), ("m", "s", WEEK[0], 2, "X", 4.0, "H"), ("m", "s", WEEK[1], 1, "2", 5.0, "D"),
                                   ("m", "s", WEEK[2], 1, "2", 2.5, "A"), ("m", "s", WEEK[3], 1, "2", 9.0, None), ("m", "t", WEEK[4], 1, "1", 2.0, "A")],
                                  "model_id string, season string, week_start date, rank int, selection string, odds double, truth string")
    got = {r.season: tuple(r)[2:] for r in backtest(cards).collect()}
    assert got == {"s": (4, 2, 1.5, 0.375, 2.0), "t": (1, 0, -1.0, -1.0, 1.0)}


def test_whole_numbers_take_a_median_between_two_of_them(spark):
    df = spark.createDataFrame([(12, 1, 5), (13, 3, 6), (None, None, 7)], "half int, whole long, full int")
    filled = apply_fill(df, median_fill_plan(df))
    assert sorted(tuple(r) for r in filled.collect()) == [(12.0, 1, 5), (12.5, 2, 7), (13.0, 3, 6)]
    assert dict(filled.dtypes) == {"half": "double", "whole": "bigint", "full": "int"}


def _report(spark, order, summary=True):
    outcomes = [("A", "A"), ("A", "D"), ("D", "D"), ("H", "H"), ("H", "H"), ("H", "A"), ("D", "H")]
    rows = [("007", i, order.index(t), order.index(p)) for i, (t, p) in enumerate(outcomes)] + [("007", 99, 7, 0), ("007", 100, None, 0)]
    path = new_output_path(spark, "test-runs")
    predictions = spark.createDataFrame(rows, "model_id string, match_id long, y_true int, y_pred int")
    summaries = spark.createDataFrame([("007", list(order))] if summary else [], "model_id string, classes array<string>")
    save_runs(predictions, summaries, path)
    return saved_run_report(spark, path).collect()


def test_a_runs_class_order_does_not_change_its_report(spark):
    plain = _report(spark, "ADH", summary=False)
    assert plain == _report(spark, "HDA") == _report(spark, "DHA")
    (run,) = plain
    assert (run.model_id, run.n_samples, run.n_draw_preds, run.confusion) == ("007", 7, 2, [[1, 1, 0], [0, 1, 1], [1, 0, 2]])
    assert abs(run.accuracy - 4 / 7) < 1e-12 and [c.label for c in run.class_report] == ["A", "D", "H"]
