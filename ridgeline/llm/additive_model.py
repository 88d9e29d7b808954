"""Generalised additive model with pairwise interactions, for two classes.

The model is a sum of lookup tables: one value for each bin of each feature,
and one for each cell of a few feature pairs. Boosting goes through the
features in turn and adds a small tree over one feature's bins each time, so
no feature takes over another one's share. Pairs are fitted afterwards, on
what the single features leave open.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
TURNS = 120
PAIR_TURNS = 40
PAIRS = 6
RATE = 0.15
#: Keeps leaves with little evidence near zero.
PRIOR = 2.0


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` is a probability of class 1."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for table, column in zip(self.tables, _binned(features, self.edges)):
            total += table[column]
        if self.pairs:
            coarse = _binned(features, self.pair_edges)
            for (i, j), table in self.pairs.items():
                total += table[coarse[i], coarse[j]]
        return _probability(total)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(features: np.ndarray, bins: int) -> list[np.ndarray]:
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, inner)) for column in features.T]


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + PRIOR)


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """Value per bin of a tree that cuts the bins ``splits`` times deep."""
    if splits and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (w[:-1] + PRIOR) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + PRIOR)
        cut = int(np.argmax(gain)) + 1
        return np.concatenate(
            [_tree(gradient[:cut], weight[:cut], splits - 1), _tree(gradient[cut:], weight[cut:], splits - 1)]
        )
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four parts: its gain, and a value per cell."""
    best, values = -1.0, np.zeros_like(gradient)
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            parts = [(slice(*a), slice(*b)) for a in ((0, i), (i, None)) for b in ((0, j), (j, None))]
            sums = [(gradient[p].sum(), weight[p].sum()) for p in parts]
            gain = sum(g * g / (w + PRIOR) for g, w in sums)
            if gain > best:
                best, values = gain, np.empty_like(gradient)
                for part, (g, w) in zip(parts, sums):
                    values[part] = _leaf(g, w)
    return best, values


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to rows of finite features and labels of 0 and 1.

    Row order does not matter. Without rows every score is 0.5; with one class
    only, scores lean to that class.
    """
    n = len(labels)
    share = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not n:
        return model
    order = np.lexsort([labels, *features.T])
    features, labels = features[order], labels[order]
    model.edges, model.pair_edges = _edges(features, BINS), _edges(features, PAIR_BINS)
    columns = _binned(features, model.edges)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(n, model.base)
    for _ in range(TURNS):
        for table, column in zip(model.tables, columns):
            p = _probability(total)
            gradient = np.bincount(column, labels - p, len(table))
            step = RATE * _tree(gradient, np.bincount(column, p * (1 - p), len(table)), 2)
            table += step
            total += step[column]
    coarse = _binned(features, model.pair_edges)

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        cell, p = coarse[i] * shape[1] + coarse[j], _probability(total)
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (labels - p, p * (1 - p))]
        return _quadrants(*sums)

    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda pair: -grid(*pair)[0])
    model.pairs = {(i, j): np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)) for i, j in ranked[:PAIRS]}
    for _ in range(PAIR_TURNS):
        for (i, j), table in model.pairs.items():
            step = RATE * grid(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model
