"""Gradient-boosted decision trees over binned features, for yes-or-no labels.

Trees are complete binary trees of one depth, stored as flat arrays: the children of node
i are 2i + 1 and 2i + 2. All rows then walk down a tree together, one array operation a
level, in training and in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """`feature` and `above` (go right if greater) per tree and inner node; `leaf` per tree and leaf; `base` log-odds."""

    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for feature, above, leaf in zip(self.feature, self.above, self.leaf, strict=True):
            total += leaf[_walk(features, feature, above) - len(feature)]
        return 1 / (1 + np.exp(-total))


def _walk(values: np.ndarray, feature: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The node below the inner nodes that each row ends in."""
    rows, node = np.arange(len(values)), np.zeros(len(values), np.int64)
    while len(rows) and node[0] < len(feature):
        node = 2 * node + 1 + (values[rows, feature[node]] > above[node])
    return node if len(rows) else node + len(feature)


def fit(
    features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Fit trees by second-order boosting on the logistic loss.

    Each feature is cut into at most `bins` bins at its quantiles; a split is chosen from
    histograms of gradients per node, feature and bin. Without rows, or with one label
    only, the trees change little and the scores stay near the smoothed share of label 1.
    """
    inner, kinds = (1 << depth) - 1, features.shape[1]
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, base = np.zeros((trees, inner + 1)), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return Trees(feature, above, leaf, base)
    cuts = np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, k], features[:, k]) for k in range(kinds)], axis=1)
    columns, score, rows = np.arange(kinds) * bins, np.full(len(labels), base), np.arange(len(labels))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * kinds * bins + columns + binned).ravel()
            sums = [
                np.bincount(cell, np.repeat(x, kinds), count * kinds * bins).reshape(count, kinds, bins).cumsum(axis=2)
                for x in (slope, bend)
            ]
            g, h = sums
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            chosen, bin_ = np.divmod(best, bins - 1)
            feature[tree, first : first + count] = chosen
            above[tree, first : first + count] = cuts[bin_, chosen]
            node = 2 * node + 1 + (binned[rows, chosen[node - first]] > bin_[node - first])
        node -= inner
        g, h = (np.bincount(node, x, inner + 1) for x in (slope, bend))
        leaf[tree] = rate * g / (h + 1)
        score += leaf[tree][node]
    return Trees(feature, above, leaf, base)
