"""Gradient-boosted decision trees for a yes-or-no question, for models that fit on one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of equal depth, fitted to log loss on binned features."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, least: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.features = np.zeros((0, 2**depth - 1), int)
        self.cuts = np.zeros((0, 2**depth - 1))
        self.leaves = np.zeros((0, 2**depth))
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0)
        binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])])
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.start)
        grown = [self._grow(binned, edges, y, margin) for _ in range(self.trees)]
        self.features, self.cuts, self.leaves = (np.stack(part) for part in zip(*grown, strict=True))
        return self

    def _grow(self, binned: np.ndarray, edges: np.ndarray, y: np.ndarray, margin: np.ndarray):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = y - chance, chance * (1 - chance)
        count, width = binned.shape[1], self.bins
        features, cuts = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
        node = np.zeros(len(y), int)
        for level in range(self.depth):
            nodes = 2**level
            slot = ((node[:, None] * count + np.arange(count)) * width + binned).ravel()
            sums = [
                np.bincount(slot, np.repeat(part, count), nodes * count * width).reshape(nodes, count, width).cumsum(axis=2)
                for part in (slope, bend)
            ]
            (left, left_bend), (total, total_bend) = (s[:, :, :-1] for s in sums), (s[:, :, -1:] for s in sums)
            gain = left**2 / (left_bend + 1) + (total - left) ** 2 / (total_bend - left_bend + 1) - total**2 / (total_bend + 1)
            gain[(left_bend < self.least) | (total_bend - left_bend < self.least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, place = np.divmod(best, width - 1)
            split = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            features[nodes - 1 : 2 * nodes - 1] = feature
            cuts[nodes - 1 : 2 * nodes - 1] = np.where(split, edges[np.minimum(place, len(edges) - 1), feature], np.inf)
            right = split[node] & (binned[np.arange(len(y)), feature[node]] > place[node])
            node = 2 * node + right
        leaves = np.bincount(node, slope, 2**self.depth) / (np.bincount(node, bend, 2**self.depth) + 1)
        leaves *= self.rate
        margin += leaves[node]
        return features, cuts, leaves

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of yes."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            out += leaves[node - 2**self.depth + 1]
        return out
