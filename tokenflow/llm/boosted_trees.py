"""Small gradient-boosted trees with monotonic constraints, kept as node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
DAMPING = 1.0


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: inner node ``i`` has the children
    ``2i + 1`` and ``2i + 2``; ``values`` holds one score per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows a level at a time."""
        total, inner = np.full(len(rows), self.prior), self.features.shape[1]
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_split(bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, signs: np.ndarray, low: float, high: float):
    """The feature, bin and child values with the largest gain, or None."""
    best = (1e-6, None)
    whole = grad.sum() ** 2 / (hess.sum() + DAMPING)
    for feature, sign in enumerate(signs):
        g, h = (np.cumsum(np.bincount(bins[:, feature], x, BINS))[:-1] for x in (grad, hess))
        g2, h2 = grad.sum() - g, hess.sum() - h
        left, right = (np.clip(-a / (b + DAMPING), low, high) for a, b in ((g, h), (g2, h2)))
        gain = g**2 / (h + DAMPING) + g2**2 / (h2 + DAMPING) - whole
        gain[(h < 1) | (h2 < 1) | (sign * (right - left) < 0)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], (feature, at, left[at], right[at]))
    return best[1]


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3,
                      rate: float = 0.2) -> BoostedTrees:
    """Fit to 0/1 ``labels``.  ``signs`` says for each feature whether the score
    may only rise (1), only fall (-1) or do either (0) as the feature grows.

    Without rows, or with one label only, the result is constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1) / (len(labels) + 1.5)
    model = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), model.prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        grad, hess = chance - labels, chance * (1 - chance)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        guess = {0: 0.0}
        for node in range(inner):
            own, (low, high) = members[node], bounds[node]
            split = _best_split(bins[own], grad[own], hess[own], signs, low, high) if len(own) else None
            if split is None:
                goes_right, left, right, sign = np.zeros(len(own), dtype=bool), guess[node], guess[node], 0
            else:
                feature, at, left, right = split
                model.features[tree, node], model.thresholds[tree, node] = feature, edges[feature][at]
                goes_right, sign = bins[own, feature] > at, signs[feature]
            middle = (left + right) / 2
            limits = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(sign)]
            for child, part, value, limit in zip((2 * node + 1, 2 * node + 2), (own[~goes_right], own[goes_right]), (left, right), limits):
                members[child], guess[child], bounds[child] = part, value, limit
        for leaf in range(leaves):
            model.values[tree, leaf] = rate * guess[inner + leaf]
            total[members[inner + leaf]] += model.values[tree, leaf]
    return model
