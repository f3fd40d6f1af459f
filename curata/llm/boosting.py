"""A small gradient-boosted tree classifier for tables that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth over binned features; ``features`` and ``bins`` are (tree, inner node)."""

    edges: list[np.ndarray]
    features: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        binned = _binned(rows, self.edges)
        out, all_rows = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.bins, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[all_rows, feature[node]] > cut[node])
            out += leaf[node - len(feature)]
        return out


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
              bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Boost the logistic loss; each split takes the largest gain over all features and bins."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = _binned(rows, edges)
    inner, wide = 2 ** depth - 1, rows.shape[1]
    model = BoostedTrees(edges, np.zeros((trees, inner), np.int64), np.full((trees, inner), bins), np.zeros((trees, inner + 1)), depth)
    odds = np.zeros(len(rows))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            for f in range(wide):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (slope, bend))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g ** 2 / (total_h + ridge))
                at = gain.argmax(axis=1)
                value = gain[np.arange(count), at]
                better = value > best
                best = np.where(better, value, best)
                model.features[t, first:first + count][better] = f
                model.bins[t, first:first + count][better] = at[better]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), model.features[t, node]] > model.bins[t, node])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += model.leaves[t, leaf]
    return model
