"""Gradient-boosted trees over binned values, for telling two classes apart."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass(frozen=True)
class Forest:
    """Complete trees of equal depth, flattened: node k has the children 2k + 1 and 2k + 2.

    ``feature`` and ``threshold`` have a row for each tree and a column for each inner
    node, ``value`` a column for each leaf."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``; all rows walk down all trees together."""
        trees, inner = self.feature.shape
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)
        at = np.zeros((len(x), trees), np.int64)
        while inner and at.size and at[0, 0] < inner:
            at = 2 * at + 1 + (x[rows, self.feature[tree, at]] > self.threshold[tree, at])
        return _sigmoid(self.start + self.value[tree, at - inner].sum(1))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 100, depth: int = 4, rate: float = 0.2,
        least: float = 1.0, shrink: float = 1.0) -> Forest:
    """Trees for the classes ``y`` (0 or 1) of the rows of ``x``.

    Each level of a tree sums gradients by node, feature and bin, and takes the
    split of each node that lowers the logistic loss most. Neither side of it may
    weigh under ``least``. Rows of one class only, or none, give a constant."""
    inner = 2 ** depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Forest(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T  # a row for each feature
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    n, width = x.shape
    cells = bins + np.arange(width) * BINS
    score, found = np.full(n, start), []
    for _ in range(trees):
        p = _sigmoid(score)
        slopes, bends = p - y, p * (1 - p)
        feature, threshold, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(n, int)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            where = (cells + (at - first)[:, None] * width * BINS).ravel()
            g, h = (np.bincount(where, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for v in (slopes, bends))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g ** 2 / (all_h + shrink)
            gain[(h < least) | (all_h - h < least)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            split = gain[np.arange(nodes), best] > 1e-9
            feature[first:first + nodes][split], cut = np.divmod(best[split], BINS - 1)
            threshold[first:first + nodes][split] = edges[feature[first:first + nodes][split], cut]
            at = 2 * at + 1 + (x[np.arange(n), feature[at]] > threshold[at])
        leaf = at - inner
        value = -rate * np.bincount(leaf, slopes, inner + 1) / (np.bincount(leaf, bends, inner + 1) + shrink)
        score += value[leaf]
        found.append((feature, threshold, value))
    return Forest(start, *map(np.array, zip(*found)))
