"""Small gradient-boosted classification trees in numpy, for features of few values."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH = 3
RATE = 0.3


@dataclass
class BoostedTrees:
    """Sum of trees; each is a list of (feature, cut, value at the leaf) by node number."""

    start: float = -8.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for features, cuts, values in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
            total += values[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def _best_cut(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """From weighted slopes and curvatures, the feature and cut that lower the logistic loss most (none: everything left)."""
    best, choice = (slope.sum() ** 2) / (curve.sum() + 1) + 1e-9, (0, np.inf)
    for feature in range(rows.shape[1]):
        column = rows[:, feature]
        for cut in np.unique(column)[:-1]:
            right = column > cut
            gain = sum(slope[side].sum() ** 2 / (curve[side].sum() + 1) for side in (right, ~right))
            if gain > best:
                best, choice = gain, (feature, float(cut))
    return choice


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 25) -> BoostedTrees:
    """Trees for labels 0 and 1, where each row counts ``weights`` times.  Labels of one
    class alone give a constant model."""
    share = np.clip(np.average(labels, weights=weights) if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return model
    inner, margin = 2**DEPTH - 1, model.margin(rows)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        values, node = np.zeros(2 * inner + 1), np.zeros(len(rows), np.int64)
        for at in range(inner):
            here = node == at
            if here.any():
                features[at], cuts[at] = _best_cut(rows[here], slope[here], curve[here])
                node[here] = 2 * at + 1 + (rows[here, features[at]] > cuts[at])
        for leaf in range(inner, 2 * inner + 1):
            here = node == leaf
            values[leaf] = RATE * slope[here].sum() / (curve[here].sum() + 1)
        model.trees.append((features, cuts, values))
        margin += values[node]
    return model
