"""Small gradient-boosted trees over binned features."""

from __future__ import annotations

import numpy as np

BINS = 32
#: Quantiles of a column that part its bins.
CUTS = np.linspace(0, 1, BINS + 1)[1:-1]
_SMOOTH = 1.0


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """For each column the inner quantiles that cut it into up to :data:`BINS` bins."""
    return [np.unique(np.quantile(column, CUTS)) for column in values.T]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, "right") for e, column in zip(edges, values.T)], axis=1).astype(np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tree:
    """A shallow regression tree on the gradients ``g`` and curvatures ``h`` of the logistic loss."""

    def __init__(self, bins: np.ndarray, g: np.ndarray, h: np.ndarray, columns: list[int], depth: int):
        total_g, total_h = g.sum(), h.sum()
        self.value = -total_g / (total_h + _SMOOTH)
        self.column = None
        if depth == 0 or len(g) < 2:
            return
        best = 1e-6
        for c in columns:
            left_g = np.bincount(bins[:, c], g, BINS).cumsum()[:-1]
            left_h = np.bincount(bins[:, c], h, BINS).cumsum()[:-1]
            gain = (left_g ** 2 / (left_h + _SMOOTH) + (total_g - left_g) ** 2 / (total_h - left_h + _SMOOTH)
                    - total_g ** 2 / (total_h + _SMOOTH))
            at = int(gain.argmax())
            if gain[at] > best:
                best, self.column, self.at = gain[at], c, at
        if self.column is not None:
            low = bins[:, self.column] <= self.at
            self.low, self.high = (Tree(bins[side], g[side], h[side], columns, depth - 1) for side in (low, ~low))

    def predict(self, bins: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(bins), self.value)
        return np.where(bins[:, self.column] <= self.at, self.low.predict(bins), self.high.predict(bins))


def boosted_trees(bins: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3,
                  counts: np.ndarray | float = 1.0) -> list[Tree]:
    """Trees whose predictions, times ``rate`` and added up, are the log-odds of label 1. A row stands for ``counts`` equal ones."""
    trees, score = [], np.zeros(len(labels))
    for _ in range(rounds):
        p = sigmoid(score)
        trees.append(Tree(bins, counts * (p - labels), counts * p * (1 - p), list(range(bins.shape[1])), depth))
        score += rate * trees[-1].predict(bins)
    return trees
