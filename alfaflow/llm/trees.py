"""Gradient-boosted trees on a few numeric features, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
DEPTH = 4
TREES = 60
RATE = 0.3
PULL = 1.0  # pulls the values of small leaves toward 0


class Tree(NamedTuple):
    """One question a level, the same for all its branches; then a value a leaf."""

    features: list[int]
    bounds: list[float]
    values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), np.int64)
        for feature, bound in zip(self.features, self.bounds):
            leaf = 2 * leaf + (x[:, feature] > bound)
        return self.values[leaf]


class Trees(NamedTuple):
    """Boosted trees whose sum is the log-odds of label 1."""

    start: float
    trees: list[Tree]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((t.predict(x) for t in self.trees), np.zeros(len(x)))


def _best_question(binned: np.ndarray, leaf: np.ndarray, leaves: int, slope: np.ndarray,
                   bend: np.ndarray) -> tuple[int, int]:
    """Feature and bin whose split of all leaves lowers the loss most."""
    best = (-np.inf, 0, 0)
    for feature in range(binned.shape[1]):
        cell = leaf * BINS + binned[:, feature]
        g, h = (np.bincount(cell, w, leaves * BINS).reshape(leaves, BINS).cumsum(1) for w in (slope, bend))
        right = (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PULL)
        gain = (g ** 2 / (h + PULL) + right).sum(0)[:-1]
        best = max(best, (gain.max(), feature, int(gain.argmax())))
    return best[1:]


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to rows ``x`` and labels 0 and 1; both must occur."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
    start = float(np.log(y.mean() / (1 - y.mean())))
    odds, trees = np.full(len(x), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        leaf, features, bounds = np.zeros(len(x), np.int64), [], []
        for level in range(DEPTH):
            feature, cut = _best_question(binned, leaf, 1 << level, slope, bend)
            features.append(feature)
            bounds.append(float(cuts[feature][min(cut, len(cuts[feature]) - 1)]))
            leaf = 2 * leaf + (x[:, feature] > bounds[-1])
        g, h = (np.bincount(leaf, w, 1 << DEPTH) for w in (slope, bend))
        trees.append(Tree(features, bounds, RATE * g / (h + PULL)))
        odds += trees[-1].values[leaf]
    return Trees(start, trees)
