"""Gradient-boosted trees for small tables of numeric features, in numpy.

Spark tasks score their own rows with a fitted model; fitting is for a bounded
sample of labelled rows.  Each tree splits binned features by the gain in
logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Binary classifier; ``predict`` gives the logit of class 1."""

    trees: int = 50
    depth: int = 3
    rate: float = 0.3
    ridge: float = 1.0
    edges: np.ndarray | None = None
    base: float = 0.0
    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        self.edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
        binned, n, width = self._binned(x), len(y), x.shape[1]
        p = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(p / (1 - p)))
        score, columns = np.full(n, self.base), np.arange(width) * BINS
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            grad, curve = y - p, p * (1 - p)
            # complete binary tree: node i has the children 2i+1 and 2i+2
            feature = np.zeros(2 ** self.depth - 1, int)
            cut = np.full(2 ** self.depth - 1, BINS)
            at = np.zeros(n, int)
            for node in range(len(feature)):
                rows = np.flatnonzero(at == node)
                if len(rows) > 1:
                    cells = (binned[rows] + columns).ravel()
                    g, h = (np.bincount(cells, np.repeat(v[rows], width), width * BINS)
                            .reshape(width, BINS).cumsum(1) for v in (grad, curve))
                    gain = (g ** 2 / (h + self.ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.ridge)
                            - g[:, -1:] ** 2 / (h[:, -1:] + self.ridge))
                    best = int(gain.argmax())
                    if gain.flat[best] > 1e-6:
                        feature[node], cut[node] = divmod(best, BINS)
                at[rows] = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            leaf, leaves = at - len(feature), 2 ** self.depth
            value = self.rate * (np.bincount(leaf, grad, leaves) / (np.bincount(leaf, curve, leaves) + self.ridge))
            self.nodes.append((feature, cut, value))
            score += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        binned, rows = self._binned(x), np.arange(len(x))
        score = np.full(len(x), self.base)
        for feature, cut, value in self.nodes:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (binned[rows, feature[at]] > cut[at])
            score += value[at - len(feature)]
        return score
