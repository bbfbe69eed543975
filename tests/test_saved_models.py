"""Jobs around saved models, calibration and feature repair, run as whole jobs over small feeds."""

import math
import statistics

import pytest

from matchcast import CLASSES
from matchcast.plans import features, monitoring, poisson

PROBS = [f"proba_{c}" for c in CLASSES]


def _proper(rows):
    assert rows and all(abs(sum(r[p] for p in PROBS) - 1) < 1e-6 and min(r[p] for p in PROBS) >= 0 for r in rows)


def test_repaired_features_have_medians_for_gaps(spark, sf001):
    built = [r.asDict() for r in features.build_feature_table(spark, sf001).collect()]
    repaired = features.repair_feature_table(spark, sf001)
    table = repaired.collect()
    assert len(table) == len(built)
    known = [r["home_overall_rating"] for r in built if r["home_overall_rating"] is not None]
    gaps = {r["match_id"] for r in built if r["home_overall_rating"] is None}
    assert gaps and all(r.home_overall_rating == pytest.approx(statistics.median(known)) for r in table if r.match_id in gaps)
    assert {r.match_outcome for r in table} <= {"A", "D", "H", "NONE", None}


def test_poisson_probabilities_follow_from_the_ratings(spark, sf001):
    ratings = {r.team_id: r for r in poisson.team_strength_ratings(spark, sf001).collect()}
    teams = {r.match_id: r for r in features.features(spark, sf001).select("match_id", "home_team_id", "away_team_id").distinct().collect()}
    rows = poisson.poisson_outcome_probabilities(spark, sf001).collect()
    _proper(rows)
    for r in rows:
        home, away = (ratings[teams[r.match_id][side]] for side in ("home_team_id", "away_team_id"))
        assert r.lambda_home == pytest.approx(math.exp(home.mu + home.home_adv + home.attack - away.defence))


def test_top_anomalies_are_ranked_within_a_week(spark, sf001):
    cards = monitoring.top_anomalies(spark, sf001).collect()
    weeks = {}
    for c in sorted(cards, key=lambda c: c.rank):
        assert c.gap >= 0.06 and c.ev > 0 and c.confidence >= 75 and c.week_start.weekday() == 0
        weeks.setdefault((c.model_id, c.week_start), []).append(c)
    assert all([c.rank for c in w] == list(range(1, len(w) + 1)) and len(w) <= 3 and len({c.match_id for c in w}) == len(w) for w in weeks.values())
    assert all(a.ev >= b.ev for w in weeks.values() for a, b in zip(w, w[1:]))
