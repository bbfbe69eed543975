"""Gradient-boosted trees for one binary target, fitted on binned columns with NumPy."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in arrays: an inner node sends rows with a value above its threshold right, missing values left."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the target for each row of ``x``."""
        x = np.where(np.isnan(x), -np.inf, x)
        rows, out = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out

    def to_json(self) -> str:
        return json.dumps([self.start, self.feature.tolist(), self.threshold.tolist(), self.leaf.tolist()])

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        start, feature, threshold, leaf = json.loads(text)
        return cls(start, np.array(feature, np.int64), np.array(threshold, float), np.array(leaf, float))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int, rate: float, depth: int, subsample: float,
              seed: int) -> BoostedTrees:
    """Boost log loss: each round fits one tree to the gradients of a random share of the rows, with Newton leaves."""
    x = np.where(np.isnan(x), -np.inf, x)
    n, d = x.shape
    edges = [np.unique(np.quantile(c[np.isfinite(c)], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) if np.isfinite(c).any()
             else np.zeros(1) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    columns = np.arange(d) * BINS
    rng = np.random.default_rng(seed)
    share = np.clip(np.average(y, weights=weight), 1e-6, 1 - 1e-6)
    start, inner, leaves = float(np.log(share / (1 - share))), 2**depth - 1, 2**depth
    score = np.full(n, start)
    features, thresholds = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf)
    values = np.zeros((rounds, leaves))
    for r in range(rounds):
        p = 1 / (1 + np.exp(-score))
        used = weight * (rng.random(n) < subsample)
        slope, bend = used * (y - p), used * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (d * BINS) + columns + bins).ravel()
            g, h = (np.bincount(cell, np.repeat(v, d), count * d * BINS).reshape(count, d, BINS).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1e-6) + (all_g - g) ** 2 / (all_h - h + 1e-6) - all_g**2 / (all_h + 1e-6)
            gain[(h < 1e-6) | (all_h - h < 1e-6)] = -1
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, at in enumerate(best):
                column, cut = divmod(int(at), BINS)
                if gain[i, column, cut] > 0 and cut < len(edges[column]):
                    features[r, first + i], thresholds[r, first + i] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(n), features[r][node]] > thresholds[r][node])
        g, h = (np.bincount(node - inner, v, leaves) for v in (slope, bend))
        values[r] = rate * g / (h + 1e-6)
        score += values[r][node - inner]
    return BoostedTrees(start, features, thresholds, values)
