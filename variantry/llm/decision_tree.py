"""A small classification tree, grown by Gini impurity, for use inside tasks."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go on to ``low``, and the others to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> Tree:
    """Fit a tree to a matrix of features and its boolean ``labels``. A leaf that is tied or empty says false.

    A branch is pruned unless it puts at least ``min_leaf_rows`` rows right for each of its splits.
    """
    n_rows, n_true = len(labels), int(labels.sum())
    majority = 2 * n_true > n_rows
    if max_depth == 0 or n_true in (0, n_rows):
        return majority
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    n_low = np.arange(1, n_rows)[:, None]
    true_low = labels[order].cumsum(axis=0)[:-1]
    n_high = n_rows - n_low
    true_high = n_true - true_low
    impurity = true_low * (1 - true_low / n_low) + true_high * (1 - true_high / n_high)
    is_possible = (values[1:] > values[:-1]) & (
        np.minimum(n_low, n_high) >= min_leaf_rows
    )
    if not is_possible.any():
        return majority
    cut, feature = np.unravel_index(
        np.where(is_possible, impurity, np.inf).argmin(), impurity.shape
    )
    threshold = float(values[cut : cut + 2, feature].mean())
    is_low = rows[:, feature] <= threshold
    low, high = (
        fit_tree(rows[side], labels[side], max_depth - 1, min_leaf_rows)
        for side in (is_low, ~is_low)
    )
    branch = Split(int(feature), threshold, low, high)
    gain = np.sum(predict(branch, rows) == labels) - np.sum(labels == majority)
    return branch if gain >= min_leaf_rows * _count_splits(branch) else majority


def predict(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The label of each row of a matrix of features."""
    if isinstance(tree, bool) or not len(rows):
        return np.full(len(rows), tree is True)
    is_low = rows[:, tree.feature] <= tree.threshold
    labels = np.empty(len(rows), bool)
    labels[is_low], labels[~is_low] = predict(tree.low, rows[is_low]), predict(
        tree.high, rows[~is_low]
    )
    return labels


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )
