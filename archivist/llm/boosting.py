"""Gradient-boosted trees for two classes, on a numeric table that fits one machine.

All nodes of a tree's level test the same feature against the same threshold,
so a row's leaf is a binary number, and scoring is a few vector operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
#: Weight of a leaf's prior, so that a leaf with few rows says little.
PRIOR = 1.0


@dataclass(frozen=True)
class Trees:
    """`features` and `thresholds` have a row for each tree, `leaves` its log-odds by leaf number."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(table))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            leaf = np.zeros(len(table), np.int64)
            for feature, threshold in zip(features, thresholds):
                leaf = 2 * leaf + (table[:, feature] > threshold)
            total += leaves[leaf]
        return total


def fit(table: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.3) -> Trees:
    """Trees that predict `labels` (0 or 1) from the rows of `table`. The same input gives the same trees."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in table.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, table.T)]
    total = np.zeros(len(table))
    found = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        leaf, tests = np.zeros(len(table), np.int64), []
        for level in range(depth):
            best = (-1.0, 0, 0.0, 0)
            for feature, bins in enumerate(binned):
                if not len(cuts[feature]):
                    continue
                cell = leaf * BINS + bins
                low_s, low_c = (np.bincount(cell, w, BINS << level).reshape(-1, BINS).cumsum(1) for w in (slope, curve))
                high_s, high_c = low_s[:, -1:] - low_s, low_c[:, -1:] - low_c
                gain = (low_s ** 2 / (low_c + PRIOR) + high_s ** 2 / (high_c + PRIOR)).sum(0)[:len(cuts[feature])]
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), -feature, float(cuts[feature][k]), k))
            _, feature, threshold, k = best
            tests.append((-feature, threshold))
            leaf = 2 * leaf + (binned[-feature] > k)
        leaves = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, curve, 1 << depth) + PRIOR)
        total += leaves[leaf]
        found.append((*zip(*tests), leaves))
    features, thresholds, leaves = zip(*found)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves))
