"""Golden cases for the column functions: label cleaning, key and number parsing, pick rules, metrics."""

import math

import pytest
from pyspark.sql import functions as F

from matchcast.functions.labels import normalize_outcome
from matchcast.functions.parsing import coerce_key, coerce_number
from matchcast.functions.picks import draw_rule_pick, threshold_pick
from matchcast.functions.probability import clip_renormalize, fair_odds, floored_softmax, inverse
from matchcast.operators import metrics as M


def test_normalize_outcome_tokens(spark):
    raw = [" h ", "\tD", "", "nan", "NaN", "None", "none", "NAN", None, "a b"]
    df = spark.createDataFrame([(r,) for r in raw], "x string")
    got = [r[0] for r in df.select(normalize_outcome("x")).collect()]
    assert got == ["H", "D", None, None, None, None, "NONE", "NAN", None, "A B"]


def test_coerce_key_edge_cases(spark):
    raw = ["7", "7.0", " 7 ", "7.5", "abc", None, "", "n/a", "#REF!", "9007199254740993", "-12", "+5",
           "99999999999999999999", "007.000"]
    df = spark.createDataFrame([(r,) for r in raw], "x string")
    got = [r[0] for r in df.select(coerce_key("x")).collect()]
    assert got == [7, 7, 7, None, None, None, None, None, None, 9007199254740993, -12, 5, None, 7]


def test_coerce_number_edge_cases(spark):
    raw = ["16.4", "-3.0", "1.640e+01", "NA", "--", "", None, "Infinity", "NaN", "1e999", " 2.5 ", "abc"]
    df = spark.createDataFrame([(r,) for r in raw], "x string")
    got = [r[0] for r in df.select(coerce_number("x")).collect()]
    assert got == [16.4, -3.0, 16.4, None, None, None, None, None, None, None, 2.5, None]


SIX = [  # truth, pA, pD, pH, argmax, bin, draw-rule pick, conf, threshold pick
    ("H", 0.10, 0.20, 0.70, "H", 10, "H", 0.70, "H"),
    ("D", 0.35, 0.30, 0.35, "A", 5, "D", 0.30, "D"),
    ("A", 0.50, 0.25, 0.25, "A", 7, "A", 0.50, "D"),
    ("H", 1.00, 0.00, 0.00, "A", 14, "A", 1.00, "A"),
    ("D", 0.20, 0.50, 0.30, "D", 7, "D", 0.50, "D"),
    ("A", 0.45, 0.15, 0.40, "A", 6, "D", 0.15, "D"),
]


@pytest.fixture
def six(spark):
    return spark.createDataFrame([(i, r[0], r[1], r[2], r[3]) for i, r in enumerate(SIX)],
                                 "id int, truth string, p_A double, p_D double, p_H double")


def test_six_predictions_picks_and_bins(six):
    label, conf = draw_rule_pick(F.col("p_A"), F.col("p_D"), F.col("p_H"))
    th = threshold_pick(F.col("p_A"), F.col("p_D"), F.col("p_H"))
    rows = M.with_prediction(six).select("id", "pred", "bin", label.alias("pick"), conf.alias("pc"),
                                         th.alias("th")).orderBy("id").collect()
    for r, want in zip(rows, SIX):
        assert (r["pred"], r["bin"], r["pick"], r["th"]) == (want[4], want[5], want[6], want[8])
        assert r["pc"] == pytest.approx(want[7])


def test_six_predictions_metrics(six):
    s = M.calibration_summary(M.with_prediction(six).withColumn("g", F.lit(1)), ["g"], with_open=True).first()
    assert s["accuracy"] == pytest.approx(0.666667, abs=1e-6)
    assert s["brier_sum"] == pytest.approx(0.685833, abs=1e-6)
    assert s["brier_mean"] == pytest.approx(0.228611, abs=1e-6)
    assert s["ece"] == pytest.approx(0.533333, abs=1e-6)
    assert s["ece_open"] == pytest.approx(0.366667, abs=1e-6)
    clipped = clip_renormalize(["p_A", "p_D", "p_H"])
    c = six.select("truth", *[x.alias(n) for x, n in zip(clipped, ["p_A", "p_D", "p_H"])])
    ll = M.calibration_summary(M.with_prediction(c).withColumn("g", F.lit(1)), ["g"]).first()["log_loss"]
    assert ll == pytest.approx(2.926827, abs=1e-6)


def test_six_predictions_macro_f1(six):
    pred = M.with_prediction(six).withColumn("g", F.lit(1))
    assert M.macro_f1(M.confusion_counts(pred, ["g"]), ["g"]).first()["macro_f1"] == pytest.approx(0.666667, abs=1e-6)
    label, _ = draw_rule_pick(F.col("p_A"), F.col("p_D"), F.col("p_H"))
    picks = pred.withColumn("pick", label)
    f1 = M.macro_f1(M.confusion_counts(picks, ["g"], predicted="pick"), ["g"]).first()["macro_f1"]
    assert f1 == pytest.approx(0.655556, abs=1e-6)


def test_edges_with_ten_bins(spark):
    df = spark.createDataFrame([(0.6,), (0.7,), (0.3,), (1.0,)], "c double")
    got = [r[0] for r in df.select(M.confidence_bin(F.col("c"), 10)).collect()]
    assert got == [5, 6, 2, 9]


def test_probability_transforms(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (0.0, 0.0, 0.0), (None, 0.2, 0.3)], "a double, d double, h double")
    sm = df.select(*floored_softmax(["a", "d", "h"])).collect()
    assert sum(sm[0]) == pytest.approx(1.0)
    assert sm[1][0] == pytest.approx(1 / 3)
    cr = df.select(*clip_renormalize(["a", "d", "h"])).collect()
    assert cr[2] == (None, None, None) and sum(cr[0]) == pytest.approx(1.0)
    odds = spark.createDataFrame([(0.0,), (0.5,), (0.95,), (-0.2,)], "p double").select(fair_odds("p")).collect()
    assert [r[0] for r in odds] == [15.0, pytest.approx(2.12), 1.15, 1.15]
    inv = spark.createDataFrame([(0.0,), (-2.0,), (float("nan"),), (None,)], "o double").select(inverse("o")).collect()
    assert inv[0][0] == math.inf and inv[1][0] == -0.5 and math.isnan(inv[2][0]) and inv[3][0] is None
