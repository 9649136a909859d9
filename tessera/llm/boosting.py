"""Histogram gradient-boosted trees for small numeric feature tables, kept as flat arrays.

Features are cut into at most 64 bins at training quantiles; each tree grows level by level from
gradient histograms.  A fitted model is a handful of arrays, so it is cheap to send to executors, and
scoring walks all rows of a batch through a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` (-1 at leaves), ``cut`` and ``value`` have one row per tree and 2**(depth+1) - 1 nodes;
    the children of node n are 2n + 1 (value <= cut) and 2n + 2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (x[rows, f] > cut[node]))
            total += value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
        leaf: float = 3.0, penalty: float = 1.0) -> Trees:
    """Fit to rows ``x`` (finite floats) and labels ``y`` (0 or 1) by logistic loss.

    ``leaf`` is the least sum of second derivatives on either side of a cut.  With no rows, or one
    label only, the model is a constant.
    """
    n, d = x.shape
    nodes = 2 ** (depth + 1) - 1
    rate_of_ones = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    feature, cut, value = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    if n == 0 or y.min() == y.max():
        return Trees(feature[:0], cut[:0], value[:0], base, depth)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for j in range(d)]
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1)
    flat = binned + np.arange(d) * bins
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth + 1):
            first, count = 2**level - 1, 2**level
            local = node - first
            live = np.flatnonzero((local >= 0) & (local < count))
            if not len(live):
                break
            sum_g = np.bincount(local[live], g[live], count)
            sum_h = np.bincount(local[live], h[live], count)
            value[t, first : first + count] = -rate * sum_g / (sum_h + penalty)
            if level == depth:
                break
            key = (local[live, None] * (d * bins) + flat[live]).ravel()
            hist_g = np.bincount(key, np.repeat(g[live], d), count * d * bins).reshape(count, d, bins).cumsum(2)
            hist_h = np.bincount(key, np.repeat(h[live], d), count * d * bins).reshape(count, d, bins).cumsum(2)
            right_g, right_h = sum_g[:, None, None] - hist_g, sum_h[:, None, None] - hist_h
            gain = hist_g**2 / (hist_h + penalty) + right_g**2 / (right_h + penalty) \
                - (sum_g**2 / (sum_h + penalty))[:, None, None]
            gain[(hist_h < leaf) | (right_h < leaf)] = 0
            gain[:, np.arange(bins)[None] >= np.array([len(e) for e in edges])[:, None]] = 0
            best = gain.reshape(count, -1).argmax(1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            for k in np.flatnonzero(split):
                j, b = divmod(int(best[k]), bins)
                feature[t, first + k], cut[t, first + k] = j, edges[j][b]
            go = live[split[local[live]]]
            j, b = np.divmod(best[node[go] - first], bins)
            node[go] = 2 * node[go] + 1 + (binned[go, j] > b)
        total += value[t, node]
    return Trees(feature, cut, value, base, depth)
