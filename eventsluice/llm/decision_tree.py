"""A binary decision tree (CART, by Gini impurity) for a small table, in a form that can travel with a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


def fit(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """The tree, or just the majority's label. A branch is pruned unless each added leaf puts several rows right."""
    return _grow_tree(features, labels, max_depth, min_leaf)[0]


def predict(tree: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> tuple[Split | bool, float]:
    """A subtree and its cost: the rows that it gets wrong, and half of ``min_leaf`` for each leaf."""
    size, positives = len(labels), int(labels.sum())
    leaf = 2 * positives >= size, min(positives, size - positives) + min_leaf / 2
    if not max_depth or leaf[1] <= min_leaf or size < 2 * min_leaf:
        return leaf
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_below = np.arange(1, size)[:, None]
    positives_below = np.cumsum(labels[order], axis=0)[:-1]
    n_above = size - n_below
    positives_above = positives - positives_below
    impurity = positives_below * (1 - positives_below / n_below) + positives_above * (
        1 - positives_above / n_above
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_below, n_above) < min_leaf)
    ] = np.inf
    row, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[row, feature] >= positives * (1 - positives / size):
        return leaf
    threshold = float(values[row, feature] + values[row + 1, feature]) / 2
    is_below = features[:, feature] <= threshold
    below, above = (
        _grow_tree(features[side], labels[side], max_depth - 1, min_leaf)
        for side in (is_below, ~is_below)
    )
    cost = below[1] + above[1]
    return (
        (Split(int(feature), threshold, below[0], above[0]), cost)
        if cost < leaf[1]
        else leaf
    )
