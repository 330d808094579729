"""Small gradient-boosted trees on numeric features, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees; row t of each array holds tree t, children of node i being 2i+1 and 2i+2."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += values[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32) -> BoostedTrees:
    """Fit log loss with second-order steps; splits lie between quantiles of each feature."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner, leaves = 2**depth - 1, 2**depth
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    levels = np.stack([np.searchsorted(np.unique(c), column) for c, column in zip(cuts.T, x.T, strict=True)], axis=1)
    edges = [np.append(np.unique(c), np.inf) for c in cuts.T]
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), dtype=np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, leaves)),
    )
    margins = np.full(len(x), model.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margins))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            gains, splits = np.full(size, 1e-6), [(0, np.inf)] * size
            for feature in range(x.shape[1]):
                place = (node - first) * bins + levels[:, feature]
                g, h = (np.bincount(place, v, size * bins).reshape(size, bins).cumsum(axis=1) for v in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                best = gain.argmax(axis=1)
                for i in np.flatnonzero(gain.max(axis=1) > gains):
                    if best[i] < len(edges[feature]):
                        gains[i], splits[i] = gain[i, best[i]], (feature, edges[feature][best[i]])
            for i, (feature, threshold) in enumerate(splits):
                model.features[t, first + i], model.thresholds[t, first + i] = feature, threshold
            node = 2 * node + 1 + (x[np.arange(len(x)), model.features[t, node]] > model.thresholds[t, node])
        leaf = node - inner
        model.values[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        margins += model.values[t][leaf]
    return model
