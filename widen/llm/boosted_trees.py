"""Histogram gradient-boosted trees for a yes/no label, held as flat arrays.

Values are replaced by the number of the histogram bin they fall in. A tree grows level by
level: for every node, gradients and weights are summed per feature and bin, and the cut with
the largest gain splits it. All trees of a model have the same depth, so node ``i`` has the
children ``2i + 1`` and ``2i + 2`` and a batch of rows descends all trees with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``cut`` by tree and inner node, ``leaf`` by tree and leaf, and the log-odds to start from."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, node - inner].sum(1))))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        smooth: float = 1.0, least_weight: float = 1.0) -> Forest:
    """Fit a forest to ``x`` (rows by features) and labels ``y`` (0 or 1). Without rows, every score is one half."""
    n, width = x.shape
    inner = 2 ** depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not n:
        return Forest(feature, cut, leaf, 0.0)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], axis=1)
    odds = (y.sum() + 0.5) / (n - y.sum() + 0.5)
    start = float(np.log(odds))
    margin = np.full(n, start)
    offset = np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, here = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * width * bins + offset + binned).ravel()
            sums = [np.bincount(slot, np.repeat(v, width), here * width * bins).reshape(here, width, bins).cumsum(2)
                    for v in (gradient, weight)]
            g, h = sums
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all ** 2 / (h_all + smooth)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(here, -1).argmax(1)
            f, b = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(here), f, b] > 1e-9
            at = first + np.arange(here)
            feature[t, at] = f
            cut[t, at] = np.where(useful, edges[b, f], np.inf)
            own = node - first
            right = useful[own] & (binned[np.arange(n), f[own]] > b[own])
            node = 2 * node + 1 + right
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + smooth)
        margin += leaf[t][node - inner]
    return Forest(feature, cut, leaf, start)
