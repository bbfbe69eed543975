"""The week's best set of cards equals an exhaustive search over all candidates."""

import datetime as dt
import random
from itertools import combinations

from matchcast.operators.portfolio import SELECTIONS, portfolios

MONDAY = dt.date(2025, 3, 3)
CARDS = ("model_id string, week_start date, match_id long, selection string, odds double, mp double, mip double, gap double, ev double, "
         "league_code string, day date, home_team_id long, away_team_id long")


def _rivals(a, b):
    return a[2] == b[2] or a[9:11] == b[9:11] or bool({*a[11:13]} & {*b[11:13]})


def _exhaustive(cards):
    sets = [s for n in (1, 2, 3) for s in combinations(cards, n) if not any(_rivals(a, b) for a, b in combinations(s, 2))]
    in_order = lambda s: sorted(s, key=lambda c: c[2])
    best = min(sets, key=lambda s: (-round(sum(c[8] for c in s), 9), [c[2] for c in in_order(s)], [SELECTIONS.index(c[3]) for c in in_order(s)]))
    return [(c[2], c[3]) for c in sorted(best, key=lambda c: (-c[8], c[2]))]


def test_chosen_cards_equal_an_exhaustive_search(spark):
    draw, rows = random.Random(3), []
    for week in range(60):
        monday = MONDAY + dt.timedelta(weeks=week)
        for match in range(draw.randrange(1, 22)):
            league = draw.choice("AAB")
            home, away = draw.sample(range(8), 2)
            game = (league, monday + dt.timedelta(days=draw.randrange(2 + week % 5)), ord(league) * 10 + home, ord(league) * 10 + away)
            for selection in draw.sample(SELECTIONS, draw.randrange(1, 3)):
                rows.append(("m", monday, week * 100 + match, selection, 2.0, 0.6, 0.5, 0.1, draw.choice([0.1, 0.2, 0.25, 0.3, draw.random()]), *game))
    got = {}
    for r in sorted(portfolios(spark.createDataFrame(rows, CARDS).repartition(6)).collect(), key=lambda r: (r.week_start, r.rank)):
        got.setdefault(r.week_start, []).append((r.match_id, r.selection))
    for monday in {r[1] for r in rows}:
        assert got[monday] == _exhaustive([r for r in rows if r[1] == monday])
