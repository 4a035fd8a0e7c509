"""Gradient-boosted decision trees for yes-or-no labels, small enough to send to every task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of one depth on binned features, fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.n_trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fits the trees; ``rows`` must be a sample that fits in memory."""
        levels = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, levels)) for column in rows.T]
        binned = self._binned(rows)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = np.log(share / (1 - share))
        scores, self.trees = np.full(len(rows), self.start), []
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-scores))
            tree, leaf = self._grow(binned, chance - labels, chance * (1 - chance))
            self.trees.append(tree)
            scores += tree[2][leaf]
        return self

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, rows.T)], axis=1)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple:
        """Splits all nodes of a level at once, each where the loss falls most."""
        features, cuts = [], []
        node = np.zeros(len(binned), int)
        for level in range(self.depth):
            n, best = 2**level, None
            for feature in range(binned.shape[1]):
                cell = node * self.bins + binned[:, feature]
                g, h = (np.bincount(cell, w, n * self.bins).reshape(n, -1).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                cut = gain.argmax(1)
                found = np.stack([gain[np.arange(n), cut], np.full(n, feature), cut])
                best = found if best is None else np.where(found[0] > best[0], found, best)
            features.append(best[1].astype(int))
            cuts.append(best[2].astype(int))
            node = node * 2 + (binned[np.arange(len(binned)), features[-1][node]] > cuts[-1][node])
        leaves = 2**self.depth
        values = -self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
        return (features, cuts, values), node

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of a yes for each row."""
        binned, at = self._binned(rows), np.arange(len(rows))
        total = np.full(len(rows), self.start)
        for features, cuts, values in self.trees:
            node = np.zeros(len(rows), int)
            for feature, cut in zip(features, cuts):
                node = node * 2 + (binned[at, feature[node]] > cut[node])
            total += values[node]
        return total
