"""matchcast: Spark-native analytics for probabilistic football match forecasts.

The library turns raw match feeds (fixtures, odds quotes, weather, expected goals,
officials, squad ratings, model forecasts and bets) into feature tables, quality
reports, calibrated outcome models, evaluation metrics, picks, market anomaly cards
and risk checks.  Every operator is a DataFrame-in, DataFrame-out function so that
one call covers many leagues, seasons and models at once.
"""

CLASSES = ("A", "D", "H")
"""Outcome classes in their canonical (alphabetical) order: away win, draw, home win."""

__all__ = ["CLASSES"]
