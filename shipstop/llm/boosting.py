"""Gradient-boosted trees for a yes-or-no label, small enough to be applied inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_REGULARISATION = 2.0
_MIN_SPLIT_GAIN = 1.0


class Tree(NamedTuple):
    """A complete binary tree. Node n has the children 2n and 2n + 1, and the root is node 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The leaf value of each example; ``features`` has a row per feature."""
        count = features.shape[1]
        flat = features.ravel()
        examples = np.arange(count)
        node = np.ones(count, np.intp)
        starts = self.feature * count
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (flat[starts[node] + examples] > self.threshold[node])
        return self.leaves[node - len(self.leaves)]


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """The log odds of a yes for each example."""
    return sum(tree.predict(features) for tree in trees)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 100,
    depth: int = 5,
    rate: float = 0.3,
    examples_per_tree: int = 3000,
) -> list[Tree]:
    """Newton boosting of the logistic loss on binned features, repeatable for the same input.

    Each tree sees examples drawn by the size of their gradients and weighted back, so it spends
    its splits on those that are still wrong.
    """
    levels = np.linspace(0, 1, _NUM_BINS - 1)
    edges = [np.unique(np.quantile(row, levels, method="lower")) for row in features]
    bins = np.array([np.searchsorted(*each) for each in zip(edges, features)], np.uint8)
    random = np.random.default_rng(0)
    odds = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        chance = 1 / (1 + np.exp(-odds))
        gradient, curvature = chance - labels, chance * (1 - chance)
        drawn = np.minimum(
            np.abs(gradient) / np.abs(gradient).sum() * examples_per_tree, 1
        )
        some = np.flatnonzero(random.random(len(labels)) < drawn)
        weighted = (each[some] / drawn[some] for each in (gradient, curvature))
        tree = _grow_tree(bins[:, some], edges, *weighted, depth)
        trees.append(tree._replace(leaves=rate * tree.leaves))
        odds += trees[-1].predict(features)
    return trees


def _grow_tree(
    bins: np.ndarray,
    edges: list,
    gradient: np.ndarray,
    curvature: np.ndarray,
    depth: int,
):
    features, count = bins.shape
    feature = np.zeros(2**depth, np.intp)
    threshold = np.full(2**depth, np.inf, np.float32)
    cells = np.arange(features)[:, None] * _NUM_BINS + bins
    weights = [np.tile(each, features) for each in (gradient, curvature)]
    node = np.zeros(count, np.intp)
    for width in (2**level for level in range(depth)):
        places = (node * features * _NUM_BINS + cells).ravel()
        shape = (width, features, _NUM_BINS)
        sums = (np.bincount(places, each, np.prod(shape)) for each in weights)
        left = [each.reshape(shape).cumsum(axis=2) for each in sums]
        whole = [each[:, :, -1:] for each in left]
        right = [total - each for total, each in zip(whole, left)]
        gains = (
            _structure_score(*left)
            + _structure_score(*right)
            - _structure_score(*whole)
        ).reshape(width, -1)
        best, last_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        splits = gains.max(axis=1) > _MIN_SPLIT_GAIN
        for each in np.flatnonzero(splits):
            feature[width + each] = best[each]
            threshold[width + each] = edges[best[each]][last_bin[each]]
        node = 2 * node + (
            splits[node] & (bins[best[node], np.arange(count)] > last_bin[node])
        )
    slope, bend = (np.bincount(node, each, 2**depth) for each in (gradient, curvature))
    return Tree(feature, threshold, -slope / (bend + _L2_REGULARISATION))


def _structure_score(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + _L2_REGULARISATION)
