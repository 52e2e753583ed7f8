"""Gradient-boosted trees for two classes, trained and scored with numpy.

The trained model is a set of flat node arrays, so a batch of rows walks all trees with a few
array look-ups per level.  A feature may be declared monotonic: the score then never rises
(-1) or never falls (+1) as the feature grows, whatever the training rows say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Perfect binary trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray    # (trees, inner nodes) column to compare
    threshold: np.ndarray  # (trees, inner nodes) go right when the value is above it
    leaf: np.ndarray       # (trees, leaves) what the tree adds to the log odds
    base: float
    depth: int

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _best_split(bins, grad, hess, low, high, monotone, n_bins, l2):
    """The split with the largest gain whose two leaf values keep to the column's direction."""
    best = (1e-6, None, None)
    g_all, h_all = grad.sum(), hess.sum()
    for f, direction in enumerate(monotone):
        g = np.bincount(bins[:, f], grad, n_bins).cumsum()[:-1]
        h = np.bincount(bins[:, f], hess, n_bins).cumsum()[:-1]
        left = np.clip(-g / (h + l2), low, high)
        right = np.clip(-(g_all - g) / (h_all - h + l2), low, high)
        gain = g * g / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
        allowed = (h > 1) & (h_all - h > 1) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], f, at)
    return best[1], best[2]


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 40, depth: int = 3,
        rate: float = 0.2, n_bins: int = 64, l2: float = 1.0) -> BoostedTrees:
    """Fit ``y`` (0 or 1) by logistic loss.  No rows, or one class only, give a constant score."""
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    model = BoostedTrees(feature, threshold, leaf, base, depth)
    if not len(y) or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    odds = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        grad, hess = p - y, p * (1 - p)
        open_nodes = {0: (np.arange(len(y)), -4.0, 4.0)}
        for node in range(2 * inner + 1):
            rows, low, high = open_nodes.pop(node)
            value = float(np.clip(-grad[rows].sum() / (hess[rows].sum() + l2), low, high))
            if node >= inner:
                leaf[t, node - inner] = rate * value
                odds[rows] += rate * value
                continue
            f, at = _best_split(bins[rows], grad[rows], hess[rows], low, high, monotone, n_bins, l2)
            if f is None:  # all rows go left
                open_nodes[2 * node + 1], open_nodes[2 * node + 2] = (rows, low, high), (rows[:0], low, high)
                continue
            feature[t, node], threshold[t, node] = f, cuts[f][at]
            right = bins[rows, f] > at
            parts = rows[~right], rows[right]
            values = [np.clip(-grad[r].sum() / (hess[r].sum() + l2), low, high) for r in parts]
            middle = float(sum(values)) / 2
            bounds = {0: ((low, high),) * 2, 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            for side in (0, 1):
                open_nodes[2 * node + 1 + side] = (parts[side], *bounds[monotone[f]][side])
    return model
